"""Hard negatives for contrastive training, by the threshold algorithm.

For each anchor, the positives are the nearest rows of its own label. The negatives of a positive are the
nearest rows of other labels whose score lies in a window below that of the positive: near enough to
teach something, and not so near that they may be mislabelled.

Rows are dealt to shards of bounded size, and a shard keeps one sorted list per dimension. An anchor
reads all lists at once, each from the end that its component's sign favours, and scores every row it
meets. What the lists hold next bounds the score of all rows not met yet; once that bound is strictly
below the k-th score of every window, no other row can enter one. Scores are exact integers, however
large the components; only those that don't fit in 64 bits are brought to the nearest number that does.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from handloom.llm.tables import written

SHARD_ROWS = 1 << 13
ANCHOR_ROWS = 1 << 8
FIRST_READ = 16
_UNSEEN = np.iinfo(np.int64).min


def _in_64_bits(score: int) -> int:
    return min(max(score, _UNSEEN + 1), -_UNSEEN - 1)


def _product(a: np.ndarray, b: np.ndarray) -> int:
    """The inner product of whole numbers of any size."""
    return _in_64_bits(sum(int(x) * int(y) for x, y in zip(a, b)))


class SortedLists:
    """The rows of a shard (vectors of whole numbers), with one sorted list of row numbers per dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        by_id = np.argsort(ids, kind="stable")
        self.ids, self.labels, vectors = ids[by_id], labels[by_id], vectors[by_id]
        self.vectors = vectors.astype(np.float64)
        with np.errstate(over="ignore"):
            self.sizes = np.abs(self.vectors).sum(axis=1)
        self.rising = np.argsort(vectors, axis=0, kind="stable").T.astype(np.int32)
        self.falling = np.ascontiguousarray(self.rising[:, ::-1])

    def scores(self, anchor: np.ndarray, rows: np.ndarray | slice) -> np.ndarray:
        vectors = self.vectors[rows]
        with np.errstate(over="ignore"):
            reach = self.sizes[rows] * np.abs(anchor).max(initial=0)
        # Doubles hold integers up to 2^53 exactly, and multiply much faster.
        small, large = reach < 1 << 52, reach >= 1 << 62
        if small.all():
            return (vectors @ anchor.astype(np.float64)).astype(np.int64)
        score, middle = np.zeros(len(vectors), np.int64), ~small & ~large
        score[small] = vectors[small] @ anchor.astype(np.float64)
        if middle.any():
            score[middle] = vectors[middle].astype(np.int64) @ anchor.astype(np.int64)
        score[large] = [_product(vector, anchor) for vector in vectors[large]]
        return score

    def search(self, anchor: np.ndarray, allowed: np.ndarray, windows: Sequence[tuple[int, int]], k: int
               ) -> list[tuple[np.ndarray, np.ndarray]]:
        """The first ``k`` (ids, scores) of the ``allowed`` rows in each window of scores (lowest, highest).

        Higher scores come first, then smaller ids.
        """
        size, dimensions = len(self.ids), np.flatnonzero(anchor)
        lists = np.where((anchor[dimensions] > 0)[:, None], self.falling[dimensions], self.rising[dimensions])
        score, seen, depth = np.full(size, _UNSEEN), ~allowed, 0
        while not seen.all():
            until = min(max(4 * depth, FIRST_READ), size)
            met = np.zeros(size, bool)
            met[lists[:, depth:until].ravel()] = True
            # With most rows met, or no dimension to sort by, the rest is scored as well.
            if not len(dimensions) or 2 * np.count_nonzero(met | seen) > size:
                met[:] = True
            met &= ~seen
            seen |= met
            rows = np.flatnonzero(met)
            score[rows] = self.scores(anchor, rows)
            depth = until
            if seen.all():
                break
            bound = _product(anchor[dimensions], self.vectors[lists[:, depth - 1], dimensions])
            if all(bound < max(lowest, self._last(score, lowest, highest, k)) for lowest, highest in windows):
                break
        found = []
        for lowest, highest in windows:
            inside = np.flatnonzero((score >= lowest) & (score <= highest) & (score != _UNSEEN))
            best = inside[np.argsort(-score[inside], kind="stable")[:k]]
            found.append((self.ids[best], score[best]))
        return found

    @staticmethod
    def _last(score: np.ndarray, lowest: int, highest: int, k: int) -> int:
        """The ``k``-th score in a window so far."""
        inside = score[(score >= lowest) & (score <= highest) & (score != _UNSEEN)]
        return int(np.partition(inside, -k)[-k]) if len(inside) >= k else _UNSEEN


def _vectors(column: pa.ChunkedArray, dimension: int) -> np.ndarray:
    """256 times the vectors, each component rounded down."""
    with np.errstate(over="ignore"):
        return np.nan_to_num(np.floor(256 * np.asarray(column.combine_chunks().flatten(), np.float64))).reshape(-1, dimension)


def _usable(rows: DataFrame, id_col: str, vector_col: str, label: Column) -> DataFrame:
    """Rows (id, label, vec) that take part; of rows that share an id, the smallest."""
    vec = F.col("vec")
    given = rows.select(F.col(id_col).alias("id"), label.alias("label"), F.col(vector_col).cast("array<double>").alias("vec"))
    fine = given.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & vec.isNotNull()
                        & F.forall(vec, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    return fine.groupBy("id").agg(F.min(F.struct("label", "vec")).alias("row")).select("id", "row.label", "row.vec")


def hard_negatives(rows: DataFrame, is_anchor: Column, label: Column, id_col: str = "vec_id",
                   vector_col: str = "embedding", positives: int = 5, negatives: int = 10,
                   window: tuple[int, int] = (30, 90)) -> DataFrame:
    """Negatives for each anchor (a row that ``is_anchor`` selects) and each of its positives.

    A row's score is the inner product of 256 times the vectors, each component rounded down. The
    positives are the first ``positives`` other rows of the anchor's label; the negatives the first
    ``negatives`` rows of other labels that score within ``window`` percent of the positive. Higher
    scores come first, ties go to the smaller id. Returns anchor_id, positive_id, rank (from 1),
    negative_id, positive_score and negative_score; a positive with no row in its window has none.

    Rows with a NULL id, label or vector, or with NULL or non-finite components take no
    part. Missing last components of shorter vectors count as zero. Every anchor meets every
    shard, so the work grows with the number of anchors times that of rows.
    """
    lowest, highest = window
    table = written(_usable(rows, id_col, vector_col, label), "negative_rows")
    dimension = max(table.agg(F.max(F.size("vec"))).first()[0] or 1, 1)
    full = F.concat("vec", F.array_repeat(F.lit(0.0), F.lit(dimension) - F.size("vec")))
    shards = max(-(-table.count() // SHARD_ROWS), 1)
    table = table.withColumn("vec", full).withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    id_type = table.schema["id"].dataType.simpleString()
    chosen = rows.filter(is_anchor).select(F.col(id_col).alias("id"))
    anchors = written(table.drop("shard").join(chosen, "id", "left_semi"), "negative_anchors")
    blocks = max(-(-anchors.count() // ANCHOR_ROWS), 1)
    anchors = anchors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))

    def search(asked: DataFrame, same_label: bool, k: int) -> DataFrame:
        """Search all shards for ``asked`` (id, label, vec, block, windows), in its own label or the others."""
        def find(queries: pa.Table, candidates: pa.Table) -> pa.Table:
            found = [(np.zeros(0, np.int64), 0, np.zeros(0, np.int64), np.zeros(0, np.int64))]
            if len(queries) and len(candidates):
                lists = SortedLists(np.asarray(candidates["id"]), np.asarray(candidates["label"]),
                                    _vectors(candidates["vec"], dimension))
                for vector, own, label, windows in zip(_vectors(queries["vec"], dimension), queries["id"].to_pylist(),
                                                       queries["label"].to_pylist(), queries["windows"].to_pylist()):
                    allowed = ((lists.labels == label) == same_label) & (lists.ids != own)
                    ranges = [(w["lowest"], w["highest"]) for w in windows]
                    for w, (ids, scores) in zip(windows, lists.search(vector, allowed, ranges, k)):
                        found.append((np.full(len(ids), own), w["id"], ids, scores))
            sizes = [len(ids) for _, _, ids, _ in found]
            return pa.table({"anchor": np.concatenate([f[0] for f in found]),
                             "window": np.repeat([f[1] for f in found], sizes),
                             "id": np.concatenate([f[2] for f in found]), "score": np.concatenate([f[3] for f in found])})

        # Both sides need keys of one type: equal numbers of different types are dealt to different tasks.
        sent = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
        copied = table.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        hits = sent.groupBy("shard", "block").cogroup(copied.groupBy("shard", "block")).applyInArrow(
            find, f"anchor {id_type}, window {id_type}, id {id_type}, score bigint")
        first = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
        return hits.withColumn("rank", F.row_number().over(first)).filter(F.col("rank") <= k)

    everything = F.array(F.struct(F.col("id"), F.lit(_UNSEEN + 1).alias("lowest"), F.lit(-_UNSEEN - 1).alias("highest")))
    near = written(search(anchors.withColumn("windows", everything), True, positives), "positives")
    # Whole scores between two fractions: round the lower limit up and the upper one down.
    score = F.col("score").cast("decimal(19,0)")
    limits = F.struct("id", F.ceil(score * lowest / 100).cast("bigint").alias("lowest"),
                      F.floor(score * highest / 100).cast("bigint").alias("highest"))
    windows = near.groupBy(F.col("anchor").alias("id")).agg(F.collect_list(limits).alias("windows"))
    hits = search(anchors.join(windows, "id"), False, negatives)
    scores = near.select("anchor", F.col("id").alias("window"), F.col("score").alias("positive_score"))
    return hits.join(scores, ["anchor", "window"]).select(
        F.col("anchor").alias("anchor_id"), F.col("window").alias("positive_id"), "rank",
        F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
