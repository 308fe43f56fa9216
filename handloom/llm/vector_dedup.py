"""Near-duplicate vectors by lattice hashing.

Each table projects a vector at random onto a few groups of eight dimensions and decodes each group
to its nearest point of the E8 lattice; the points together name a cell. E8 cells are nearly round,
so close vectors share one more often than in a grid. A vector also enters the neighbouring cells
that take, in some groups, the nearest point of the lattice's other half. Vectors that meet in a cell
are compared by their exact cosine.

Equal vectors are one row throughout. Cells yield only as many links as tie their members together.
Then the direct links of each vector are counted within its component, in blocks of bounded size,
so pairs are never rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from handloom.llm.tables import written
from handloom.llm.vectors import same_length, self_blocks, unit_matrix, usable
from handloom.operators.graph import components

BLOCK_ROWS = 2048
FEW = 16


def _decode(x: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray]:
    """The nearest whole-number points with an even sum, shifted; and their squared distances."""
    point = np.rint(x - shift)
    error = x - shift - point
    worst = np.abs(error).argmax(-1)[..., None]
    step = np.where(np.take_along_axis(error, worst, -1) >= 0, 1, -1) * (point.sum(-1, keepdims=True) % 2)
    np.put_along_axis(point, worst, np.take_along_axis(point, worst, -1) + step, -1)
    point += shift
    return point, ((x - point) ** 2).sum(-1)


class LatticeTables:
    """Cells of unit vectors in several hash tables."""

    def __init__(self, dimension: int, tables: int, groups: int, scale: float, seed: int):
        random = np.random.default_rng(seed)
        self.tables, self.groups = tables, groups
        self.project = random.normal(size=(dimension, tables * groups * 8)) * scale / np.sqrt(8)
        self.mix = random.integers(1, 1 << 62, size=(tables, groups, 8), dtype=np.int64) | 1

    def cells(self, unit: np.ndarray) -> np.ndarray:
        """A row per vector: the hashed names of its own and its neighbouring cells in all tables."""
        x = (unit @ self.project).reshape(len(unit), self.tables, self.groups, 8)
        (whole, near), (half, other) = _decode(x, 0.0), _decode(x, 0.5)
        names = [((2 * p).astype(np.int64) * self.mix).sum(-1) for p in (whole, half)]
        first = np.where(near <= other, *names)
        second = names[0] + names[1] - first
        choices = [np.where(np.array([c >> g & 1 for g in range(self.groups)], bool), second, first).sum(-1)
                   for c in range(1 << self.groups)]
        return np.concatenate(choices, axis=1)


def _tree(unit: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Links that tie together all vectors of a block that are connected."""
    links, waiting, reached = [], np.arange(len(unit)), []
    while len(waiting):
        if not reached:
            reached, waiting = [waiting[0]], waiting[1:]
        at = reached.pop()
        near = unit[waiting] @ unit[at] >= least
        links += [(at, other) for other in waiting[near]]
        reached += waiting[near].tolist()
        waiting = waiting[~near]
    return links


def _link_cells(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Verified links of the vectors in each block; rows (block, id, vec) are of one length, sorted by block."""
    block, ids, unit = np.zeros(0, np.int64), None, None
    for batch in chain(batches, [None]):
        if batch is not None:
            vectors = unit_matrix(batch.column(2))
            block = np.concatenate([block, batch.column(0).to_numpy()])
            ids = batch.column(1) if ids is None else pa.concat_arrays([ids, batch.column(1)])
            unit = vectors if unit is None else np.concatenate([unit, vectors])
        if ids is None:
            return
        starts = np.flatnonzero(np.diff(block)) + 1
        bounds = np.concatenate([[0], starts, [len(block)] if batch is None else []]).astype(np.int64)
        sizes, first = np.diff(bounds), bounds[:-1]
        end = np.repeat(np.where(sizes <= FEW, bounds[1:], 0), sizes)
        a, b = [], []
        for apart in range(1, FEW):
            one = np.flatnonzero(np.arange(len(end)) + apart < end)
            one = one[np.einsum("nd,nd->n", unit[one], unit[one + apart]) >= least]
            a.append(one)
            b.append(one + apart)
        for at, size in zip(first[sizes > FEW], sizes[sizes > FEW]):
            links = np.array(_tree(unit[at:at + size], least), np.int64).reshape(-1, 2) + at
            a.append(links[:, 0])
            b.append(links[:, 1])
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(np.concatenate(side))) for side in (a, b)], names=["a", "b"])
        block, ids, unit = block[bounds[-1]:], ids.slice(bounds[-1]), unit[bounds[-1]:]


def _count_links(block: pa.Table, least: float) -> pa.Table:
    """How many vectors each vector of a block links with; copies count each."""
    chunk, weight = block["chunk"].to_numpy(), block["copies"].to_numpy()
    unit = unit_matrix(block["vec"])
    low = chunk == chunk.min()
    links = np.zeros(len(chunk), np.int64)
    if low.all():
        links = (unit @ unit.T >= least) @ weight - weight
    else:
        near = unit[low] @ unit[~low].T >= least
        links[low], links[~low] = near @ weight[~low], weight[low] @ near
    return pa.table({"id": block["id"], "links": pa.array(links)})


def near_duplicate_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least: float = 0.9,
                           tables: int = 15, groups: int = 2, scale: float = 1.3, seed: int = 7) -> DataFrame:
    """Link vectors whose cosine is at least ``least`` and group what is linked.

    Returns one row per input row: the id, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest id reachable) and ``kept`` (whether that is its own). With the
    default tables, a pair with a cosine of 0.9 shares a cell with a chance of 99.5 percent, a closer
    one more surely. Vectors link only with others of as many components. Those that can't be compared
    link with nothing: NULL, zero, or with NULL or non-finite components. Other columns are ignored.
    """
    vectors = usable(rows, id_col, vector_col)
    id_type = rows.schema[id_col].dataType.simpleString()
    classes = written(vectors.groupBy("vec").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "classes")

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattices = {}
        for length, batch in same_length(batches, 1):
            if length not in lattices:
                lattices[length] = LatticeTables(length, tables, groups, scale, seed)
            unit = unit_matrix(batch.column(1))
            for at in range(0, len(unit), 4096):
                cells = lattices[length].cells(unit[at:at + 4096])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.repeat(np.arange(len(cells)) + at, cells.shape[1]))),
                     pa.array(cells.ravel())], names=["id", "cell"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, alike in groupby(same_length(batches, 2), key=itemgetter(0)):
            yield from _link_cells(map(itemgetter(1), alike), least)

    entered = written(classes.select("id", "vec").mapInArrow(enter, f"id {id_type}, cell bigint"), "cells")
    met = self_blocks(entered, "cell", BLOCK_ROWS).select("id", F.xxhash64("block").alias("block"))
    links = (met.join(classes.select("id", "vec"), "id").select("block", "id", "vec")
             .repartition("block").sortWithinPartitions(F.size("vec"), "block")
             .mapInArrow(link, f"a {id_type}, b {id_type}"))
    joined = written(components(links, "a", "b"), "components").withColumnRenamed("node", "id")
    counted = (self_blocks(joined, "component", BLOCK_ROWS).join(classes, "id")
               .select("id", "vec", "copies", "chunk", "block").groupBy("block")
               .applyInArrow(lambda block: _count_links(block, least), f"id {id_type}, links bigint")
               .groupBy("id").agg(F.sum("links").alias("links")))
    found = written(classes.join(counted, "id", "left").join(joined, "id", "left").select(
        F.col("vec"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id")), "vector_groups")
    known = vectors.join(found, "vec").select("id", "n_links", "component_id")
    left_out = rows.select(F.col(id_col).alias("id")).join(vectors.select("id"), "id", "left_anti")
    return known.unionByName(left_out.select("id", F.lit(0).cast("bigint").alias("n_links"),
                                             F.col("id").alias("component_id"))).select(
        F.col("id").alias(id_col), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
