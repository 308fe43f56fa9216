"""The monthly customer report: spend, platform fee, order counts, median completion time and top items.

``enrich_facts`` joins the fact to its three dimensions (inner joins: a fact lacking any dimension
row drops out). ``customer_report`` then aggregates per customer and month. With the default
options, all measures and both top items come from one aggregation: ``percentile`` keeps a count
per distinct day value and ``mode`` a count per distinct item, both with partial aggregation before
the shuffle, so the plan has a single exchange on (customer, month) after the star join.

Options keep the original first build available: ``top_scope="customer"`` ranks top items over a
customer's whole history instead of the month, and ``ties="all"`` keeps every tied item, one row
per pair of tied category and tied craftsman.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from handloom import schemas
from handloom.functions.expressions import days_between, fee_whole, mean_half_up, report_period
from handloom.operators.dedupe import pick_one
from handloom.operators.keys import assign_ids
from handloom.operators.ranking import all_top
from handloom.sources.tables import Warehouse

STAMP_COLS = ("fact_load_dttm", "product_load_dttm", "craftsman_load_dttm", "customer_load_dttm")
CUSTOMER_COLS = ["customer_id", "customer_name", "customer_address", "customer_birthday", "customer_email"]
CRAFTSMAN_COLS = ["craftsman_id", "craftsman_name", "craftsman_address", "craftsman_birthday", "craftsman_email"]
NEWEST_STAMP = "_newest_stamp"


def enrich_facts(warehouse: Warehouse) -> DataFrame:
    """Facts joined to product, craftsman and customer on their ids, with every table's stamp.

    Only the needed columns are read; Spark picks broadcast or sort-merge joins by size, and
    adaptive execution splits the partitions of a hot craftsman or customer.
    """
    fact = warehouse.f_order.select(
        "order_id", "product_id", "craftsman_id", "customer_id", "order_created_date",
        "order_completion_date", "order_status", F.col("load_dttm").alias("fact_load_dttm"))
    product = warehouse.d_product.select(
        "product_id", "product_name", "product_description", "product_type", "product_price",
        F.col("load_dttm").alias("product_load_dttm"))
    craftsman = warehouse.d_craftsman.select(*CRAFTSMAN_COLS, F.col("load_dttm").alias("craftsman_load_dttm"))
    customer = warehouse.d_customer.select(*CUSTOMER_COLS, F.col("load_dttm").alias("customer_load_dttm"))
    return fact.join(product, "product_id").join(craftsman, "craftsman_id").join(customer, "customer_id")


def newest_stamp() -> Column:
    """The newest of the four tables' stamps on an enriched fact (NULLs skipped)."""
    return F.greatest(*[F.col(c) for c in STAMP_COLS])


def with_period(enriched: DataFrame) -> DataFrame:
    """Add ``report_period`` and ``days`` to complete; facts without a created date drop out."""
    return (enriched.filter(F.col("order_created_date").isNotNull())
            .withColumn("report_period", report_period("order_created_date"))
            .withColumn("days", days_between("order_completion_date", "order_created_date")))


def status_counts() -> list[Column]:
    """Orders per exact status; ``not done`` counts non-NULL statuses other than ``done``."""
    status = F.col("order_status")
    return [
        F.count_if(status == schemas.STATUS_CREATED).alias("count_order_created"),
        F.count_if(status == schemas.STATUS_IN_PROGRESS).alias("count_order_in_progress"),
        F.count_if(status == schemas.STATUS_DELIVERY).alias("count_order_delivery"),
        F.count_if(status == schemas.STATUS_DONE).alias("count_order_done"),
        F.count_if(status != schemas.STATUS_DONE).alias("count_order_not_done"),
    ]


def order_measures() -> list[Column]:
    """Partial aggregates behind the report's measures; ``finish_measures`` turns them into columns."""
    return [
        F.sum("product_price").alias("_money"),
        F.count("product_price").alias("_priced"),
        F.count(F.lit(1)).alias("count_order"),
        F.percentile("days", 0.5).alias("_median"),
        *status_counts(),
        F.max(newest_stamp()).alias(NEWEST_STAMP),
    ]


def median_tenths(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, 1).cast("decimal(10,1)")


def finish_measures(df: DataFrame, money_col: str) -> DataFrame:
    """Money as DECIMAL(15,2), fee rounded half up to a whole number, exact mean, median to 0.1."""
    return (df.withColumn(money_col, F.col("_money").cast("decimal(15,2)"))
            .withColumn("platform_money", fee_whole("_money"))
            .withColumn("avg_price_order", mean_half_up("_money", "_priced"))
            .withColumn("median_time_order_completed", median_tenths("_median"))
            .drop("_money", "_priced", "_median"))


def _top_items(rows: DataFrame, scope: Sequence[str], item: str, alias: str, ties: str) -> DataFrame:
    counted = rows.filter(F.col(item).isNotNull()).groupBy(*scope, item).agg(F.count(F.lit(1)).alias("_n"))
    if ties == "all":
        return all_top(counted, scope, item, "_n").withColumnRenamed(item, alias)
    return pick_one(counted, list(scope), [-F.col("_n"), F.col(item)], [item]).withColumnRenamed(item, alias)


def customer_report(enriched: DataFrame, top_scope: str = "period", ties: str = "first") -> DataFrame:
    """Report rows per customer and month, without ids, plus ``_newest_stamp`` (the newest stamp
    among the month's facts, for the load log).

    ``top_scope``: ``"period"`` (top items of the month) or ``"customer"`` (of the whole history).
    ``ties``: ``"first"`` (smallest item wins: text by code point, ids numerically) or ``"all"``.
    """
    if top_scope not in ("period", "customer") or ties not in ("first", "all"):
        raise ValueError("top_scope is 'period' or 'customer'; ties is 'first' or 'all'")
    rows = with_period(enriched)
    keys = [*CUSTOMER_COLS, "report_period"]
    if top_scope == "period" and ties == "first":
        report = rows.groupBy(*keys).agg(
            *order_measures(),
            F.mode("product_type", True).alias("top_product_category"),
            F.mode("craftsman_id", True).alias("top_craftsman_id"))
    else:
        scope = ["customer_id"] + (["report_period"] if top_scope == "period" else [])
        report = (rows.groupBy(*keys).agg(*order_measures())
                  .join(_top_items(rows, scope, "product_type", "top_product_category", ties), scope)
                  .join(_top_items(rows, scope, "craftsman_id", "top_craftsman_id", ties), scope))
    report = finish_measures(report, "customer_money")
    return report.select(*schemas.REPORT_COLUMNS, NEWEST_STAMP)


def report_id_order(ties: str = "first") -> list[Column]:
    cols = ["report_period", "customer_id"] + (["top_product_category", "top_craftsman_id"] if ties == "all" else [])
    return [F.col(c).asc_nulls_last() for c in cols]


def number_report(rows: DataFrame, ties: str = "first", after: int = 0) -> DataFrame:
    """Give report rows ids ``after + 1, ...`` in (period, customer[, category, craftsman]) order."""
    return assign_ids(rows, report_id_order(ties), "id", after=after)


def report_columns(df: DataFrame) -> DataFrame:
    """The report table's columns, in order."""
    return df.select(*[f.name for f in schemas.REPORT.fields])
