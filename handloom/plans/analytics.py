"""Reporting plans over the enriched facts: craftsmen, categories, customers, months and backlog.

Every plan starts from ``enrich_facts`` (facts with a product, craftsman and customer row) and is
one or two grouped aggregations. Grouped measures use partial aggregation, so a hot craftsman or
customer only adds rows to the tasks that read it; rankings use ``top_n`` (a per-task group limit
before the shuffle) or ``equal_groups`` (positions without a single-task sort).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from handloom import schemas
from handloom.functions.expressions import age_years, days_between
from handloom.operators.dedupe import pick_one
from handloom.operators.keys import equal_groups
from handloom.operators.overlap import shared_members
from handloom.operators.ranking import top_n
from handloom.session import shared_folder
from handloom.plans.report import CRAFTSMAN_COLS, finish_measures, median_tenths, order_measures, with_period

MONEY = "decimal(25,2)"


def _money(col: str = "product_price") -> Column:
    return F.sum(col).cast(MONEY)


def craftsman_month_report(enriched: DataFrame) -> DataFrame:
    """Per craftsman and month: earnings, fee, order counts by status, median completion time,
    top category and top customer (ties to the smallest)."""
    rows = with_period(enriched)
    agg = rows.groupBy(*CRAFTSMAN_COLS, "report_period").agg(
        *order_measures(),
        F.mode("product_type", True).alias("top_product_category"),
        F.mode("customer_id", True).alias("top_customer_id"))
    out = finish_measures(agg, "craftsman_money")
    return out.select(*CRAFTSMAN_COLS, "craftsman_money", "platform_money", "count_order", "avg_price_order",
                      "median_time_order_completed", "top_product_category", "top_customer_id",
                      "count_order_created", "count_order_in_progress", "count_order_delivery", "count_order_done",
                      "count_order_not_done", "report_period")


def product_category_month_report(enriched: DataFrame) -> DataFrame:
    """Per product type (NULL its own group) and month: orders, money, distinct customers and
    craftsmen, median completion time."""
    rows = with_period(enriched)
    return rows.groupBy("product_type", "report_period").agg(
        F.count(F.lit(1)).alias("orders"), _money().alias("money"),
        F.countDistinct("customer_id").alias("customers"), F.countDistinct("craftsman_id").alias("craftsmen"),
        median_tenths(F.percentile("days", 0.5)).alias("median_time_order_completed"))


def customer_lifetime_summary(enriched: DataFrame) -> DataFrame:
    """Per customer: first and last order, orders, active months, spend, craftsmen, done orders."""
    rows = enriched.withColumn("report_period", F.date_format("order_created_date", "yyyy-MM"))
    return rows.groupBy("customer_id").agg(
        F.min("order_created_date").alias("first_order_date"), F.max("order_created_date").alias("last_order_date"),
        F.count(F.lit(1)).alias("orders"), F.countDistinct("report_period").alias("active_months"),
        _money().alias("lifetime_money"), F.countDistinct("craftsman_id").alias("craftsmen"),
        F.count_if(F.col("order_status") == schemas.STATUS_DONE).alias("done_orders"))


def customer_order_count_distribution(enriched: DataFrame) -> DataFrame:
    """How many customers placed one, two, three, ... orders in total, and their share."""
    per_customer = enriched.groupBy("customer_id").agg(F.count(F.lit(1)).alias("order_count"))
    dist = per_customer.groupBy("order_count").agg(F.count(F.lit(1)).alias("customers"))
    total = per_customer.count()
    return dist.select("order_count", "customers",
                       (F.col("customers") / F.lit(total if total else None)).cast("double").alias("share"))


def _customer_months(enriched: DataFrame) -> DataFrame:
    return with_period(enriched).select("customer_id", "report_period").distinct()


def _first_period(months: DataFrame) -> DataFrame:
    return months.groupBy("customer_id").agg(F.min("report_period").alias("first_period"))


def repeat_customer_rate_by_month(enriched: DataFrame) -> DataFrame:
    """Per month: ordering customers, those who had ordered in an earlier month, and their rate."""
    months = _customer_months(enriched)
    joined = months.join(_first_period(months), "customer_id")
    return joined.groupBy("report_period").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("report_period") > F.col("first_period")).alias("returning_customers"),
    ).withColumn("repeat_rate", (F.col("returning_customers") / F.col("customers")).cast("double"))


def _month_index(period: Column) -> Column:
    return F.substring(period, 1, 4).cast("int") * 12 + F.substring(period, 6, 2).cast("int")


def customer_cohort_retention(enriched: DataFrame) -> DataFrame:
    """Cohorts by first order month: per later month, how many of the cohort ordered again."""
    months = _customer_months(enriched)
    first = _first_period(months).withColumnRenamed("first_period", "cohort_period")
    sizes = first.groupBy("cohort_period").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (months.join(first, "customer_id")
              .withColumn("months_since", (_month_index(F.col("report_period")) - _month_index(F.col("cohort_period"))).cast("int"))
              .groupBy("cohort_period", "months_since").agg(F.count(F.lit(1)).alias("active_customers")))
    return active.join(sizes, "cohort_period").select(
        "cohort_period", "months_since", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).cast("double").alias("retention"))


def status_funnel_by_month(enriched: DataFrame) -> DataFrame:
    """Orders per creation month and stored status (NULL its own group), with the month's share."""
    counts = with_period(enriched).groupBy("report_period", "order_status").agg(F.count(F.lit(1)).alias("orders"))
    month = Window.partitionBy("report_period")
    return counts.withColumn("share", (F.col("orders") / F.sum("orders").over(month)).cast("double"))


def _completed(enriched: DataFrame) -> DataFrame:
    return (enriched.filter(F.col("order_created_date").isNotNull() & F.col("order_completion_date").isNotNull())
            .withColumn("days", days_between("order_completion_date", "order_created_date")))


def completion_time_percentiles_by_category(enriched: DataFrame) -> DataFrame:
    """Per product type: completed orders, median and 90th percentile of days (interpolated), mean."""
    rows = _completed(enriched).filter(F.col("product_type").isNotNull())
    return rows.groupBy("product_type").agg(
        F.count(F.lit(1)).alias("n"), F.percentile("days", 0.5).alias("p50"), F.percentile("days", 0.9).alias("p90"),
        F.avg("days").cast("double").alias("mean_days"))


def approx_median_completion_by_category(enriched: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per product type: exact count and an observed day value within ``1/accuracy`` of the median rank."""
    rows = _completed(enriched).filter(F.col("product_type").isNotNull())
    return rows.groupBy("product_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("days", 0.5, accuracy).cast("int").alias("approx_median_days"))


def _open_orders(enriched: DataFrame, as_of: str) -> DataFrame:
    as_of_date = F.lit(as_of).cast("date")
    status = F.col("order_status")
    return (enriched.filter(status.isNotNull() & (status != schemas.STATUS_DONE)
                            & (F.col("order_created_date") <= as_of_date))
            .withColumn("age_days", F.datediff(as_of_date, F.col("order_created_date")).cast("int")))


def open_order_backlog(enriched: DataFrame, as_of: str) -> DataFrame:
    """Unfinished orders by stored status and age bucket at ``as_of``: count and money."""
    age = F.col("age_days")
    bucket = (F.when(age <= 7, "0-7").when(age <= 30, "8-30").when(age <= 90, "31-90").otherwise("91+"))
    return (_open_orders(enriched, as_of).withColumn("age_bucket", bucket)
            .groupBy("order_status", "age_bucket").agg(F.count(F.lit(1)).alias("orders"), _money().alias("money")))


def stale_open_orders(enriched: DataFrame, as_of: str, days: int = 30) -> DataFrame:
    """Unfinished orders older than ``days`` at ``as_of``."""
    return (_open_orders(enriched, as_of).filter(F.col("age_days") > days)
            .select("order_id", "customer_id", "craftsman_id", "order_status", "order_created_date", "age_days"))


def top_craftsmen_by_revenue_month(enriched: DataFrame, n: int = 10) -> DataFrame:
    """Per month, the ``n`` craftsmen with the highest revenue (ties: smaller id, NULL revenue last)."""
    per = with_period(enriched).groupBy("report_period", "craftsman_id").agg(
        _money().alias("revenue"), F.count(F.lit(1)).alias("orders"))
    ranked = top_n(per, ["report_period"], [F.col("revenue").desc_nulls_last(), F.col("craftsman_id").asc()], n)
    return ranked.select("report_period", "rank", "craftsman_id", "revenue", "orders")


def top_products_per_category(enriched: DataFrame, n: int = 5) -> DataFrame:
    """Per product type, the ``n`` most ordered products over the whole history (ties: smaller id)."""
    per = enriched.filter(F.col("product_type").isNotNull()).groupBy("product_type", "product_id", "product_name").agg(
        F.count(F.lit(1)).alias("orders"), _money().alias("money"))
    ranked = top_n(per, ["product_type"], [F.col("orders").desc(), F.col("product_id").asc()], n)
    return ranked.select("product_type", "rank", "product_id", "product_name", "orders", "money")


def repeat_customer_craftsman_pairs(enriched: DataFrame) -> DataFrame:
    """Customer and craftsman pairs with at least two orders."""
    return (enriched.groupBy("customer_id", "craftsman_id").agg(
        F.count(F.lit(1)).alias("orders"), F.min("order_created_date").alias("first_order_date"),
        F.max("order_created_date").alias("last_order_date"), _money().alias("money"))
        .filter(F.col("orders") >= 2))


def customer_rfm_segments(enriched: DataFrame, as_of: str, groups: int = 5) -> DataFrame:
    """Recency, frequency and monetary scores 1..5 per customer.

    Customers are split into five consecutive groups of near-equal size per measure (larger groups
    first); the best group scores 5. Positions come from ``equal_groups``, which never sorts all
    customers in one task.
    """
    with_date = enriched.filter(F.col("order_created_date").isNotNull()).select("customer_id").distinct()
    per = (enriched.join(with_date, "customer_id", "left_semi").groupBy("customer_id").agg(
        F.datediff(F.lit(as_of).cast("date"), F.max("order_created_date")).cast("int").alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"), _money().alias("monetary")))
    shared_folder(per.sparkSession)
    per = per.checkpoint(eager=True)
    total = per.count()
    r = equal_groups(per.select("customer_id", "recency_days"),
                     [F.col("recency_days").asc_nulls_last(), F.col("customer_id")], groups, "r_group", total)
    f = equal_groups(per.select("customer_id", "frequency"),
                     [F.col("frequency").desc(), F.col("customer_id")], groups, "f_group", total)
    m = equal_groups(per.select("customer_id", "monetary"),
                     [F.col("monetary").desc_nulls_last(), F.col("customer_id")], groups, "m_group", total)
    out = (per.join(r.select("customer_id", "r_group"), "customer_id")
           .join(f.select("customer_id", "f_group"), "customer_id")
           .join(m.select("customer_id", "m_group"), "customer_id"))
    return out.select("customer_id", "recency_days", "frequency", "monetary",
                      *[(groups + 1 - F.col(f"{x}_group")).cast("int").alias(f"{x}_score") for x in "rfm"])


def platform_revenue_by_month(enriched: DataFrame) -> DataFrame:
    """Per month: orders, gross order value, the exact 10% platform fee, active customers and craftsmen."""
    return with_period(enriched).groupBy("report_period").agg(
        F.count(F.lit(1)).alias("orders"), _money().alias("gross_money"),
        (_money() * F.lit(Decimal("0.1"))).alias("platform_fee"),
        F.countDistinct("customer_id").alias("customers"), F.countDistinct("craftsman_id").alias("craftsmen"))


def age_band(age: Column) -> Column:
    """Customer age bands; NULL ages are 'unknown'."""
    return (F.when(age.isNull(), "unknown").when(age < 25, "under 25").when(age < 35, "25-34")
            .when(age < 45, "35-44").when(age < 55, "45-54").when(age < 65, "55-64").otherwise("65+"))


def customer_age_band_spend(enriched: DataFrame, as_of: str) -> DataFrame:
    """Monthly spend by the customer's age band at ``as_of``."""
    rows = with_period(enriched).withColumn(
        "age_band", age_band(age_years("customer_birthday", F.lit(as_of).cast("date"))))
    return rows.groupBy("age_band", "report_period").agg(
        F.countDistinct("customer_id").alias("customers"), F.count(F.lit(1)).alias("orders"), _money().alias("money"))


def craftsman_customer_concentration(enriched: DataFrame) -> DataFrame:
    """Per craftsman: revenue, distinct customers, the biggest customer and its share of revenue."""
    pairs = enriched.groupBy("craftsman_id", "customer_id").agg(F.sum("product_price").alias("spend"))
    top = pick_one(pairs, ["craftsman_id"], [F.col("spend").isNull(), -F.col("spend"), F.col("customer_id")],
                   ["customer_id", "spend"],
                   extra_aggs=[F.sum("spend").cast(MONEY).alias("revenue"), F.count(F.lit(1)).alias("customers")])
    share = F.when(F.col("revenue").isNull() | (F.col("revenue") == 0), F.lit(None)).otherwise(
        F.col("spend").cast("double") / F.col("revenue").cast("double"))
    return top.select("craftsman_id", "revenue", "customers", F.col("customer_id").alias("top_customer_id"),
                      share.alias("top_customer_share"))


def craftsman_completion_sla(enriched: DataFrame, days: int = 14) -> DataFrame:
    """Per craftsman: done orders, those finished within ``days`` days, their share and mean days."""
    rows = _completed(enriched).filter(F.col("order_status") == schemas.STATUS_DONE)
    return rows.groupBy("craftsman_id").agg(
        F.count(F.lit(1)).alias("done_orders"), F.count_if(F.col("days") <= days).alias("within_14_days"),
        F.avg("days").cast("double").alias("mean_days"),
    ).select("craftsman_id", "done_orders", "within_14_days",
             (F.col("within_14_days") / F.col("done_orders")).cast("double").alias("sla_rate"), "mean_days")


def approx_distinct_customers_by_month(f_order: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month of creation, an estimate of distinct ordering customers (HyperLogLog++)."""
    return (f_order.filter(F.col("order_created_date").isNotNull())
            .groupBy(F.date_format("order_created_date", "yyyy-MM").alias("report_period"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_estimate")))




def top_row_carriers(rows: DataFrame, key: str, min_share: float = 0.01) -> DataFrame:
    """Keys carrying at least ``min_share`` of all rows, with their row counts.

    A grouped count combines inside each task before the shuffle (one partial row per key and
    task), so counting is as cheap as a scan and the counts are exact; the total is one scalar.
    """
    counts = rows.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = rows.filter(F.col(key).isNotNull()).count()
    return counts.filter(F.col("_n") >= F.lit(min_share * total)).select(key, F.col("_n").cast("double").alias("estimated_rows"))


def craftsmen_also_ordered_from(enriched: DataFrame, n: int = 5) -> DataFrame:
    """Per craftsman, the ``n`` others whose customers overlap most with theirs.

    The similarity is the number of customers that both have over those that either has; ties go to
    the smaller id.
    """
    pairs = shared_members(enriched, "craftsman_id", "customer_id", best=n)
    similarity = F.col("shared") / (F.col("one_size") + F.col("other_size") - F.col("shared"))
    # Every pair counts for both of its craftsmen.
    way = lambda a, b: F.struct(F.col(a).alias("craftsman_id"), F.col(b).alias("other_craftsman_id"))
    both = pairs.select(F.explode(F.array(way("one", "other"), way("other", "one"))).alias("way"),
                        F.col("shared").alias("shared_customers"), similarity.alias("similarity"))
    ranked = top_n(both.select("way.*", "shared_customers", "similarity"), ["craftsman_id"],
                   [F.desc("similarity"), F.asc("other_craftsman_id")], n)
    return ranked.select("craftsman_id", "rank", "other_craftsman_id", "shared_customers", "similarity")
