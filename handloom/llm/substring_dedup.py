"""Remove word passages that an earlier document already holds, by level-wise doubling.

A passage of ``window`` words can only repeat if the shorter runs inside it repeat. So repeats are
looked for in runs of about a quarter of the window first. Runs that repeat, and only those, are
extended to twice their length, to the left and to the right, and looked up again; what survives is
extended to the full window, where every window is compared. At the first length not every run is
needed: each document keeps the run with the smallest hash of every stretch, and two equal windows
hold the same smallest run.

Runs are compared by 64-bit hashes. Each level is a grouped minimum and maximum of document ids per
hash, combined before the shuffle, and a join back that can split a hot hash, so a passage that a
third of all documents share does not gather in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from handloom.llm.tables import in_slices, merged, sliced, written
from handloom.llm.words import utf8

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def run_hashes(words: list[bytes]):
    """A function that hashes every run of a given length in ``words`` (a rolling polynomial)."""
    n = len(words)
    each = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, n)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(each * _powers(_BASE, n), dtype=np.uint64)])
    back = _powers(_BASE_INVERSE, n)

    def of(length: int) -> np.ndarray:
        if n < length:
            return np.zeros(0, np.uint64)
        value = (total[length:] - total[:n - length + 1]) * back[:n - length + 1]
        return (value ^ (value >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return of


def _smallest_runs(hashes: np.ndarray, stretch: int) -> np.ndarray:
    """Positions that hold the smallest hash of some ``stretch`` neighbouring runs."""
    chosen = [sliding_window_view(hashes[at:at + 65536 + stretch - 1], stretch).argmin(axis=1) + np.arange(
        at, min(at + 65536, len(hashes) - stretch + 1)) for at in range(0, len(hashes) - stretch + 1, 65536)]
    return np.unique(np.concatenate(chosen))


def _seeds(batches: Iterator[pa.RecordBatch], window: int, short: int) -> Iterator[pa.RecordBatch]:
    """Short runs to look up, with what tells the runs of twice their length to the left and right apart.

    Both fit one number, half of it each: among equal short runs, half a hash tells enough, and 0
    stands for a side where the document ends too soon.
    """
    for batch in chain.from_iterable(map(sliced, batches)):
        for i, text in enumerate(utf8(batch.column(1))):
            words = (text or b"").split()
            if len(words) < window:
                continue
            of = run_hashes(words)
            runs, doubled = of(short), of(2 * short)
            at = _smallest_runs(runs, window - short + 1)
            left, right = at - short, np.minimum(at, len(doubled) - 1)
            sides = [np.where(fits, doubled[np.maximum(side, 0)] >> np.uint64(32) | np.uint64(1), np.uint64(0))
                     for side, fits in ((left, left >= 0), (right, right == at))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(np.full(len(at), i))), pa.array(at),
                 pa.array(runs[at].view(np.int64)), pa.array((sides[0] << np.uint64(32) | sides[1]).view(np.int64))],
                names=["id", "at", "run", "sides"])


def _windows(batches: Iterator[pa.RecordBatch], window: int, run: int) -> Iterator[pa.RecordBatch]:
    """All full windows around the repeated runs of each document."""
    for batch in chain.from_iterable(map(sliced, batches)):
        for i, (text, found) in enumerate(zip(utf8(batch.column(1)), batch.column(2))):
            hashes = run_hashes(text.split())(window)
            around = found.values.to_numpy()[:, None] - np.arange(window - run + 1)
            at = np.unique(around[(around >= 0) & (around < len(hashes))])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(np.full(len(at), i))), pa.array(at),
                 pa.array(hashes[at].view(np.int64))], names=["id", "at", "run"])


def _repeated(runs: DataFrame, name: str) -> DataFrame:
    """Hashes that more than one document holds, with the smallest id (``first``)."""
    return written(runs.groupBy("run").agg(F.min("id").alias("first"), F.max("id").alias("last"))
                   .filter("first < last").select("run", "first"), name)


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50) -> DataFrame:
    """Where each document holds a window that also starts in a document with a smaller id.

    Windows are judged on the input: a document counts as the earlier one even if it loses the
    passage itself. Returns the id and ``starts``, the first words of such windows, for documents
    that have any; NULL, empty and short texts have none. Rows that repeat an id are one document to
    each other.
    """
    short = max(1, (window + 3) // 4)
    run = min(2 * short, window)
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    seeds = written(texts.mapInArrow(lambda b: merged(_seeds(b, window, short)),
                                     f"id {id_type}, at bigint, run bigint, sides bigint"), "short_runs")
    left, right = F.shiftrightunsigned("sides", 32), F.col("sides").bitwiseAND(F.lit((1 << 32) - 1))
    doubled = seeds.join(_repeated(seeds, "repeated_short_runs"), "run").select("id", "run", F.explode(F.array(
        F.struct((F.col("at") - short).alias("at"), F.lit("left").alias("side"), left.alias("half")),
        F.struct(F.col("at"), F.lit("right").alias("side"), right.alias("half")))).alias("x")).filter(
        "x.half <> 0").select("id", "x.at", F.xxhash64("run", "x.side", "x.half").alias("run"))
    doubled = written(doubled, "doubled_runs")
    found = (doubled.join(_repeated(doubled, "repeated_doubled_runs"), "run")
             .groupBy("id").agg(F.collect_set("at").alias("found")))
    windows = written(texts.join(found, "id").select("id", "text", "found").mapInArrow(
        lambda b: merged(_windows(b, window, run)), f"id {id_type}, at bigint, run bigint"), "windows")
    return (windows.join(_repeated(windows, "repeated_windows"), "run").filter("id > first")
            .groupBy(F.col("id").alias(id_col)).agg(F.collect_set("at").alias("starts")))


def without_passages(text: Column, starts: Column, window: int = 50) -> Column:
    """Take the windows at ``starts`` out of a text.

    A struct of ``n_words``, ``n_removed`` and ``kept_text``, the kept words joined by one space.
    """
    def cut_some(texts: pa.Array, starts: pa.Array) -> pa.Array:
        n_words, n_removed, kept = [], [], []
        for text, found in zip(utf8(texts), starts):
            words = left = (text or b"").split()
            if found.is_valid:
                edge = np.zeros(len(words) + 1, np.int64)
                at = found.values.to_numpy()
                edge[at] += 1
                edge[at + window] -= 1
                left = [w for w, covered in zip(words, np.cumsum(edge[:-1]).tolist()) if not covered]
            n_words.append(len(words))
            n_removed.append(len(words) - len(left))
            kept.append(b" ".join(left))
        return pa.StructArray.from_arrays(
            [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
             pa.array(kept, pa.binary()).cast(pa.string())], names=["n_words", "n_removed", "kept_text"])

    @F.arrow_udf("n_words bigint, n_removed bigint, kept_text string")
    def cut(texts: pa.Array, starts: pa.Array) -> pa.Array:
        return in_slices(cut_some, texts, starts)
    return cut(text, starts)
