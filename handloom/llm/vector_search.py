"""Nearest vectors by a forest of random-projection trees.

A tree splits the vectors again and again at the median of a bounded sample. The directions of its
levels are random but at right angles, so the squared distances to the borders that lie between a
query and a branch add up to how far the branch is at least. Each query walks all trees through one
priority queue: it always opens the nearest branch, of any tree, until the leaves that it has reached
hold enough vectors. Vectors and queries then meet leaf by leaf, in blocks of bounded size, and the
candidates are ranked by their exact inner product.

Vectors without any structure have no near neighbours that stand out, and a query must look at a fair
part of them to find the nearest; ``reach`` and ``growth`` set how much. Clustered vectors need far less.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from handloom.llm.tables import sampled, written
from handloom.llm.vectors import chunks, matrix, same_length, usable

SAMPLE_ROWS = 20_000
BLOCK_ROWS = 4096
LEAVES_OPENED = 128
LEAST_LEAF = 128


class Forest:
    """Complete binary trees; node n has the children 2n+1 and 2n+2, leaves are counted through."""

    def __init__(self, sample: np.ndarray, trees: int, depth: int, seed: int):
        random, wide = np.random.default_rng(seed), sample.shape[1]
        self.trees, self.depth, inner = trees, depth, (1 << depth) - 1
        self.direction = np.zeros((trees, depth, wide))
        self.border = np.zeros((trees, inner))
        for tree in range(trees):
            for level in range(0, depth, wide):
                crossed = np.linalg.qr(random.normal(size=(wide, min(wide, depth - level))))[0].T
                self.direction[tree, level:level + len(crossed)] = crossed
            at = np.zeros(len(sample), np.int64)
            for level in range(depth):
                side = sample @ self.direction[tree, level]
                for node in range((1 << level) - 1, (2 << level) - 1):
                    here = side[at == node]
                    self.border[tree, node] = np.median(here) if len(here) else 0.0
                at = 2 * at + 1 + (side > self.border[tree, at])

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        found = np.zeros((len(vectors), self.trees), np.int64)
        for tree in range(self.trees):
            at = np.zeros(len(vectors), np.int64)
            for direction in self.direction[tree]:
                at = 2 * at + 1 + (vectors @ direction > self.border[tree, at])
            found[:, tree] = at - self.border.shape[1] + (tree << self.depth)
        return found

    def search(self, query: np.ndarray, leaves: int) -> list[int]:
        """The first ``leaves`` leaves that a shared priority queue reaches."""
        side, border, inner = (self.direction @ query).tolist(), self.border.tolist(), self.border.shape[1]
        queue, found = [(0.0, tree, 0, 0) for tree in range(self.trees)], []
        while queue and len(found) < leaves:
            far, tree, level, node = heapq.heappop(queue)
            while level < self.depth:
                beyond = side[tree][level] - border[tree][node]
                level += 1
                heapq.heappush(queue, (far + beyond * beyond, tree, level, 2 * node + 1 + (beyond <= 0)))
                node = 2 * node + 1 + (beyond > 0)
            found.append(node - inner + (tree << self.depth))
        return found


def _plant(sample: np.ndarray, total: int, trees: int, reach: float, growth: float, seed: int) -> tuple[Forest, int]:
    """A forest for ``total`` vectors, and how many leaves a query opens to see ``reach * total ** growth`` of them."""
    seen = reach * total ** growth
    wanted = min(LEAVES_OPENED * total / seen, total / LEAST_LEAF, len(sample) / 16)
    depth = int(np.log2(max(wanted, 1)))
    return Forest(sample, trees, depth, seed), int(np.ceil(seen / total * (1 << depth)))


def _nearest(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The ``k`` best rows of a block for each query, the query's own row left out."""
    rows = rows.sort_by("id")
    ids, vectors, asked = rows["id"].combine_chunks(), matrix(rows["vec"]), matrix(queries["vec"])
    owner, found, score = [], [], []
    rough = asked @ vectors.T if len(rows) and len(queries) else np.zeros((0, 0))
    position = {value: i for i, value in enumerate(ids.to_pylist())}
    for i, own in enumerate(queries["id"].to_pylist()[:len(rough)]):
        if own in position:
            rough[i, position[own]] = -np.inf
        least = np.partition(rough[i], -k)[-k] if k < len(ids) else np.finfo(float).min
        best = np.flatnonzero(rough[i] >= max(least - 1e-9 * abs(least), np.finfo(float).min))
        exact = (vectors[best] * asked[i]).sum(axis=1)
        order = np.argsort(-exact, kind="stable")[:k]
        owner.append(np.full(len(order), i))
        found.append(best[order])
        score.append(exact[order])
    gather = lambda parts: np.concatenate([np.zeros(0, np.int64), *parts])
    return pa.table([queries["id"].combine_chunks().take(pa.array(gather(owner).astype(np.int64))),
                     ids.take(pa.array(gather(found).astype(np.int64))), pa.array(gather(score).astype(np.float64))],
                    names=["query_id", "id", "score"])


def nearest_vectors(rows: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                    k: int = 20, trees: int = 4, reach: float = 2.4, growth: float = 0.9, seed: int = 11) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each row that ``is_query`` selects.

    Of n vectors, a query is compared with about ``reach * n ** growth``, counted once for each tree;
    a table that fits one leaf is searched whole. Returns ``query_id``, ``rank`` (from 1), the id and
    ``score``; ties go to the smaller id. A query with fewer candidates than ``k`` gets all it found.
    Candidates have as many components as the query. Vectors that can't be compared take no part:
    NULL, zero, or with NULL or non-finite components. The trees are fitted on at most SAMPLE_ROWS
    vectors, those with the smallest hashes of their ids. Ids must be unique; other columns are ignored.
    """
    asked = rows.filter(is_query).select(F.col(id_col).alias("id"))
    vectors = written(usable(rows, id_col, vector_col), "vectors")
    id_type = rows.schema[id_col].dataType.simpleString()
    drawn = {length: matrix(part.column(0)) for length, part in same_length(
        sampled(vectors, "id", SAMPLE_ROWS).select("vec").toArrow().combine_chunks().to_batches(), 0)}
    forests = {length: _plant(drawn.get(length, np.zeros((0, length))), total, trees, reach, growth, seed)
               for length, total in vectors.groupBy(F.size("vec")).count().collect()}

    def visit(batches: Iterator[pa.RecordBatch], find) -> Iterator[pa.RecordBatch]:
        for length, batch in same_length(batches, 1):
            found = np.array(find(matrix(batch.column(1)), *forests[length]), np.int64) + (length << 32)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found.tolist(), pa.list_(pa.int64()))],
                                             names=["id", "vec", "leaf"])

    def in_leaves(df: DataFrame, find) -> DataFrame:
        vec = df.schema["vec"].dataType.simpleString()
        return df.select("id", "vec").mapInArrow(lambda b: visit(b, find), f"id {id_type}, vec {vec}, leaf array<bigint>"
                                                 ).withColumn("leaf", F.explode("leaf"))

    homes = written(in_leaves(vectors, lambda m, forest, opened: forest.leaves(m)), "leaf_rows")
    visits = written(in_leaves(vectors.join(asked, "id", "left_semi"),
                               lambda m, forest, opened: [forest.search(q, opened) for q in m]), "leaf_queries")
    sizes = chunks(homes, "leaf", BLOCK_ROWS, "row_chunks").join(chunks(visits, "leaf", BLOCK_ROWS, "query_chunks"), "leaf")

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        return (df.join(sizes, "leaf").withColumn(own, F.pmod(F.xxhash64("id"), F.col(own)))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
                .groupBy("leaf", "row_chunks", "query_chunks"))

    found = dealt(visits, "query_chunks", "row_chunks").cogroup(dealt(homes, "row_chunks", "query_chunks")).applyInArrow(
        lambda q, r: _nearest(q, r, k), f"query_id {id_type}, id {id_type}, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
