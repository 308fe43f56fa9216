"""Reproducible stratified sampling.

Each row draws a uniform number from a hash of the seed and the row's own columns, so the sample
depends only on the data and the seed, never on partitioning or input order (``rand(seed)`` would).
A row is kept when its number is below the fraction: a Bernoulli sample per stratum, computed row
by row with no shuffle. So that no non-empty stratum comes out empty, the row with the smallest
number of each stratum is always kept as well; it is found by a grouped minimum (one partial row per
stratum and task), and joined back by its row key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SCALE = float(2 ** 53)


def uniform_hash(seed: int, cols: Sequence[str]):
    """A number in [0, 1) drawn from the hash of ``seed`` and ``cols``."""
    return F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]), F.lit(2 ** 53)).cast("double") / F.lit(_SCALE)


def stratified_sample(df: DataFrame, stratum: str, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep about ``fraction`` of each stratum's rows (NULL is its own stratum), at least one per stratum.

    ``key`` must identify a row. Rows are returned unmodified, none twice.
    """
    cols = df.columns
    draw = df.withColumn("_u", uniform_hash(seed, cols))
    smallest = draw.groupBy(stratum).agg(F.min(F.struct("_u", key)).alias("_m")).select(
        F.col(f"_m.{key}").alias(key), F.lit(True).alias("_first"))
    marked = draw.join(smallest, key, "left")
    return marked.filter((F.col("_u") < fraction) | F.col("_first").isNotNull()).select(*cols)
