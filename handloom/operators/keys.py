"""Positions in a total order, surrogate ids and equal-size groups, without a single-task sort.

A global ``row_number()`` over an unpartitioned window sends every row to one task. Here rows are
range-partitioned on the ordering columns and sorted within each partition, so each task holds one
slice of the order and knows every row's place in it. Slice and place are checkpointed with the rows,
so the sampled slice boundaries cannot change afterwards, even if an executor is lost and a stage
re-runs. The sizes of the slices (one number per partition) then give each slice its offset.

The ordering must be total (unique on the order columns) for positions to be reproducible; then the
result does not depend on input order or on the number of partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from handloom.session import shared_folder

_PLACE = "_place"
# monotonically_increasing_id() holds the partition above these bits and the row within it below.
_ROW_BITS = 33


def ordered_positions(df: DataFrame, order: Sequence[Column | str], position_col: str = "position",
                      start: int = 1, partitions: int | None = None) -> DataFrame:
    """Add ``position_col``: ``start``, ``start + 1``, ... following ``order``.

    ``order`` items are column names or sort expressions such as ``F.col("x").desc_nulls_last()``.
    Without ``partitions``, the number of slices follows the session and the size of the rows.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    shared_folder(df.sparkSession)
    ranged = df.repartitionByRange(*([partitions] if partitions else []), *order_cols)
    placed = (ranged.sortWithinPartitions(*order_cols)
              .withColumn(_PLACE, F.monotonically_increasing_id()).checkpoint(eager=True))
    part = F.shiftright(_PLACE, _ROW_BITS).cast("int")
    row = F.col(_PLACE).bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    sizes = {r.part: r.n for r in placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets = accumulate((sizes.get(p, 0) for p in range(max(sizes, default=0))), initial=start)
    offset = F.get(F.expr(f"array({', '.join(f'{n}L' for n in offsets)})"), part)
    return placed.withColumn(position_col, offset + row).drop(_PLACE)


def max_id(df: DataFrame, id_col: str) -> int:
    """The largest value of ``id_col``, or 0 for an empty table (a single scalar to the driver)."""
    value = df.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0


def assign_ids(rows: DataFrame, order: Sequence[Column | str], id_col: str, after: int = 0,
               partitions: int | None = None) -> DataFrame:
    """Give ``rows`` ids ``after + 1``, ``after + 2``, ... in ``order``; ``id_col`` is replaced."""
    if id_col in rows.columns:
        rows = rows.drop(id_col)
    return ordered_positions(rows, order, id_col, start=after + 1, partitions=partitions)


def max_ids(tables: dict[str, tuple[DataFrame, str]]) -> dict[str, int]:
    """The largest id of several tables (0 for an empty one) in one job: name -> (table, id column)."""
    parts = [df.agg(F.max(col).cast("bigint").alias("m")).select(F.lit(name).alias("t"), "m")
             for name, (df, col) in tables.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return {r.t: int(r.m) if r.m is not None else 0 for r in union.collect()}


def equal_groups(df: DataFrame, order: Sequence[Column | str], groups: int, group_col: str,
                 total: int | None = None) -> DataFrame:
    """Split rows, in ``order``, into ``groups`` consecutive groups numbered 1..groups.

    Group sizes differ by at most one and the larger groups come first, as ``ntile`` does, but the
    position of each row is computed without a single-task window.
    """
    n = total if total is not None else df.count()
    size, extra = divmod(n, groups)
    pos = ordered_positions(df, order, "_pos", start=0)
    big = (size + 1) * extra
    if size == 0:
        group = F.col("_pos") + 1
    else:
        group = F.when(F.col("_pos") < big, F.floor(F.col("_pos") / (size + 1)) + 1).otherwise(
            F.floor((F.col("_pos") - big) / size) + extra + 1)
    return pos.withColumn(group_col, group.cast("int")).drop("_pos")
