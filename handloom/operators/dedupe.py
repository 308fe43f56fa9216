"""Keep one row per key.

``pick_one`` is an aggregation, not a window: each task keeps only the best row per key seen so
far and the shuffle carries at most one row per key and task, so a key holding a third of all rows
costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pick_one(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], payload: Sequence[str],
             extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """One row per ``keys``: the ``payload`` of the row whose ``order`` tuple is smallest.

    ``order`` parts compare left to right; build them with ``nulls_last`` and ``newest_first`` to
    get NULL handling and descending time. Put every payload column in the order as well when
    ties must be broken deterministically; those named there travel once.
    """
    parts = {f"_o{i}": F.col(o) if isinstance(o, str) else o for i, o in enumerate(order)}
    held = {o: f"_o{i}" for i, o in enumerate(order) if isinstance(o, str)}
    for i, p in enumerate(payload):
        if p not in held:
            held[p] = f"_p{i}"
            parts[f"_p{i}"] = F.col(p)
    picked = df.groupBy(*keys).agg(F.min(F.struct(*[c.alias(name) for name, c in parts.items()])).alias("_best"), *extra_aggs)
    extra_names = [c for c in picked.columns if c not in (*keys, "_best")]
    return picked.select(*keys, *[F.col(f"_best.{held[p]}").alias(p) for p in payload], *extra_names)
