"""Type-2 history: dated versions of an entity's attributes from a stream of received records.

Per entity, records are ordered by receipt time (ties: smaller attribute tuple first, NULLs last).
A version starts at the first record and at every record whose attributes differ from the previous
record's (NULL equal to NULL); a return to an old value is a new version.

Comparing a record with its predecessor is a ``lag`` over the entity, but a window over an entity
that holds a tenth of all records would sort that entity in one task. Instead every record gets its
position in the global order (``ordered_positions``: range partitioning, no single-task sort), and
the predecessor is the record at position - 1, found by an equi-join on the unique position, which
spreads evenly over all tasks. Version numbers and the next version's start come the same way from
the positions of the version starts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from handloom.operators.keys import ordered_positions


def _same(cols: Sequence[str], left: str, right: str):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def scd2_versions(records: DataFrame, key: str, attrs: Sequence[str], received: str) -> DataFrame:
    """One row per version: key, version (1, 2, ...), attributes, valid_from, valid_to, is_current.

    ``records`` holds (key, received, attrs...) rows; exact duplicates count once.
    """
    attrs = list(attrs)
    rows = records.filter(F.col(key).isNotNull()).select(key, received, *attrs).distinct()
    order = [F.col(key).asc(), F.col(received).asc_nulls_last()] + [F.col(a).asc_nulls_last() for a in attrs]
    pos = ordered_positions(rows, order, "_pos")
    prev = pos.select(*[F.col(c).alias(c) for c in [key, *attrs]], (F.col("_pos") + 1).alias("_pos"))
    joined = pos.alias("r").join(prev.alias("p"), "_pos", "left")
    starts_new = F.col(f"p.{key}").isNull() | (F.col(f"p.{key}") != F.col(f"r.{key}")) | ~_same(attrs, "r", "p")
    starts = joined.filter(starts_new).select(*[F.col(f"r.{c}").alias(c) for c in [key, received, *attrs]])
    spos = ordered_positions(starts, order, "_spos")
    first = spos.groupBy(key).agg(F.min("_spos").alias("_first"))
    nxt = spos.select(F.col(key).alias("_next_key"), F.col(received).alias("_next_from"),
                      (F.col("_spos") - 1).alias("_spos"))
    out = spos.join(first, key).join(nxt, "_spos", "left")
    same_next = F.col("_next_key").isNotNull() & (F.col("_next_key") == F.col(key))
    return out.select(
        key, (F.col("_spos") - F.col("_first") + 1).cast("int").alias("version"), *attrs,
        F.col(received).alias("valid_from"),
        F.when(same_next, F.col("_next_from")).alias("valid_to"),
        (~same_next).alias("is_current"))
