"""Measure how far the original refresh statement drifts from the maintained refresh, per month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from handloom.jobs.as_written import mart_refresh_as_written
from handloom.jobs.incremental import mart_incremental_refresh


def _per_month(report: DataFrame, prefix: str) -> DataFrame:
    return report.groupBy("report_period").agg(
        F.count(F.lit(1)).alias(f"{prefix}_rows"),
        F.sum("count_order").cast("bigint").alias(f"{prefix}_orders"),
        F.sum("customer_money").cast("decimal(25,2)").alias(f"{prefix}_money"))


def report_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, the report rows, orders and money after the maintained refresh and after the
    original refresh statement as written, both from the same restored report, and the difference.

    Repeated key lists multiply totals, customer-only updates move rows between months and new
    months of known customers are never added; this job shows how much each month is affected.
    """
    maintained = _per_month(mart_incremental_refresh(spark, data_dir), "maintained")
    written = _per_month(mart_refresh_as_written(spark, data_dir), "as_written")
    joined = maintained.join(written, "report_period", "full_outer")
    zero = F.lit(0)
    return joined.select(
        "report_period", "maintained_rows", "as_written_rows", "maintained_orders", "as_written_orders",
        "maintained_money", "as_written_money",
        (F.coalesce("as_written_orders", zero) - F.coalesce("maintained_orders", zero)).cast("bigint").alias("orders_drift"),
        (F.coalesce("as_written_money", zero.cast("decimal(25,2)"))
         - F.coalesce("maintained_money", zero.cast("decimal(25,2)"))).cast("decimal(26,2)").alias("money_drift"))
