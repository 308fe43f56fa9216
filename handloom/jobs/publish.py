"""Publish the warehouse tables together, so readers never see a half-finished load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from handloom import schemas
from handloom.jobs.common import fresh_store
from handloom.sources.tables import read_warehouse


def publish_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four warehouse tables in one commit and return the commit: one row per table with
    its run, folder and row count as read back through the store."""
    store = fresh_store(spark, "publish_tables")
    run_id = store.commit(read_warehouse(spark, data_dir).tables(), tag="publish")
    parts = [store.read(name).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("table_name"), F.lit(run_id).alias("run_id"),
        F.lit(store.tables()[name]).alias("path"), "rows") for name in schemas.WAREHOUSE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
