"""Vectors in tables: which of them can be compared, and groups of them in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from handloom.llm.tables import written


def usable(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows (id, vec) whose vectors can be compared: not NULL or zero, without NULL or non-finite components."""
    vec = F.col("vec")
    return (rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vec"))
            .filter(F.forall(vec, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                    & F.exists(vec, lambda x: x != 0)))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long vectors as a matrix in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def unit_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The same, with every vector scaled to length one."""
    rows = matrix(column)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True, initial=0)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def same_length(batches: Iterable[pa.RecordBatch], column: int) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches so that all vectors of a part have as many components, and tell how many."""
    for batch in batches:
        lengths = pc.list_value_length(batch.column(column)).to_numpy()
        if (np.diff(lengths) < 0).any():
            order = np.argsort(lengths, kind="stable")
            batch, lengths = batch.take(pa.array(order)), lengths[order]
        edges = np.flatnonzero(np.diff(lengths, prepend=-1, append=-1))
        for start, end in pairwise(edges.tolist()):
            yield int(lengths[start]), batch.slice(start, end - start)


def chunks(rows: DataFrame, key: str, size: int, name: str) -> DataFrame:
    """How many chunks of about ``size`` rows each group has: (key, ``name``)."""
    return written(rows.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / size).alias(name)), f"{name}_counts")


def self_blocks(members: DataFrame, key: str, size: int) -> DataFrame:
    """Lay out groups so that any two members of a group meet in a block of at most two chunks.

    ``members`` has the columns ``key`` and ``id``. Groups of one are dropped; a group of up to
    ``size`` rows is one block. Returns id, ``block`` (a struct) and ``chunk``.
    """
    sizes = written(members.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter("n > 1"), "group_sizes")
    own = F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / size))
    dealt = members.join(sizes, key).withColumn("chunk", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.ceil(F.col("n") / size) - 1)))
    return dealt.select("id", "chunk", F.struct(F.col(key).alias("group"), F.least("chunk", "other").alias("low"),
                                                F.greatest("chunk", "other").alias("high")).alias("block"))
