"""Which months a nightly load still changed after they were over, worked out from row versions.

A report row sums facts, and a fact adds to the totals of its month from the first night on which it and
its product, craftsman and customer are all there. Its price never changes, since a new price is a new
product; its status may, with any later load. So the totals of all months after every night follow from
what each night added, without building a single report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from handloom import schemas
from handloom.functions.expressions import report_period, stamp_literal
from handloom.plans import warehouse as wh
from handloom.plans.incremental import WATERMARK_FLOOR
from handloom.sources.tables import Warehouse

_TOTALS = ("orders", "money", "done")


def _since(before: DataFrame, versions: DataFrame, id_col: str, *more: str) -> DataFrame:
    """The first load that left each row; those that were there before count from the floor."""
    floor = stamp_literal(WATERMARK_FLOOR).alias("load_dttm")
    rows = before.select(id_col, *more, floor).unionByName(versions.select(id_col, *more, "load_dttm"))
    return rows.groupBy(id_col).agg(F.min("load_dttm").alias(f"_{id_col}"), *[F.first(c).alias(c) for c in more])


def changes_by_night(before: Warehouse, versions: Warehouse) -> DataFrame:
    """What each load adds to each month: load_dttm, report_period, orders, money, done.

    The totals from before the first load stand under the floor of the watermark.
    """
    columns = ["order_id", "product_id", "craftsman_id", "customer_id", "order_created_date", "order_status", "load_dttm"]
    facts = (before.f_order.withColumn("load_dttm", stamp_literal(WATERMARK_FLOOR)).select(*columns)
             .unionByName(versions.f_order.select(*columns)).filter(F.col("order_created_date").isNotNull()))
    for spec in wh.DIMENSIONS:
        more = ["product_price"] if spec is wh.PRODUCT else []
        facts = facts.join(_since(getattr(before, spec.table), getattr(versions, spec.table), spec.id_col, *more), spec.id_col)
    # A fact loaded before its dimension rows counts from the night that completes it.
    shown = F.greatest("load_dttm", *[f"_{spec.id_col}" for spec in wh.DIMENSIONS])
    night = Window.partitionBy("order_id").orderBy("load_dttm")
    done = (F.coalesce(F.col("order_status") == schemas.STATUS_DONE, F.lit(False))).cast("bigint")
    first = F.row_number().over(night) == 1
    steps = facts.withColumn("_shown", shown).withColumn("_done", done).select(
        F.col("_shown").alias("load_dttm"), report_period("order_created_date").alias("report_period"),
        first.cast("bigint").alias("orders"),
        F.when(first, F.coalesce("product_price", F.lit(0))).otherwise(0).cast("decimal(25,2)").alias("money"),
        (F.col("_done") - F.coalesce(F.lag("_done").over(night), F.lit(0))).alias("done"))
    return steps.groupBy("load_dttm", "report_period").agg(
        F.sum("orders").alias("orders"), F.sum("money").cast("decimal(25,2)").alias("money"), F.sum("done").alias("done"))


def restatements(before: Warehouse, versions: Warehouse) -> DataFrame:
    """One row per load and closed month whose totals the load changed, with the totals before and after.

    A load belongs to the day before its stamp. A month is closed on all days of later months.
    """
    months = changes_by_night(before, versions)
    until = Window.partitionBy("report_period").orderBy("load_dttm").rowsBetween(Window.unboundedPreceding, 0)
    after = {name: F.sum(name).over(until).cast("decimal(25,2)" if name == "money" else "bigint") for name in _TOTALS}
    columns = [c for name in _TOTALS for c in ((after[name] - F.col(name)).cast(
        "decimal(25,2)" if name == "money" else "bigint").alias(f"{name}_before"), after[name].alias(f"{name}_after"))]
    day = F.date_sub(F.to_date("load_dttm"), 1)
    changed = F.lit(False)
    for name in _TOTALS:
        changed = changed | (F.col(f"{name}_before") != F.col(f"{name}_after"))
    return (months.select(day.alias("load_day"), "report_period", "load_dttm", *columns)
            .filter((F.col("load_dttm") > stamp_literal(WATERMARK_FLOOR)) & changed
                    & (F.col("report_period") < report_period("load_day"))).drop("load_dttm"))
