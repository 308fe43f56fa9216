"""Reporting jobs over the warehouse: craftsmen, categories, customers, months, backlog, samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from handloom.jobs.common import AGE_AS_OF, WAREHOUSE_AS_OF, fresh_store
from handloom.jobs.report import ENRICHED_SQL, _MEASURES_SQL
from handloom.operators.sampling import stratified_sample
from handloom.plans import analytics as A
from handloom.plans.report import enrich_facts
from handloom.sources.tables import read_table, read_warehouse

_E = f"WITH e AS ({ENRICHED_SQL})"
_EP = f"WITH e AS (SELECT * FROM ({ENRICHED_SQL}) x WHERE order_created_date IS NOT NULL)"
_DONE_BOTH = "order_created_date IS NOT NULL AND order_completion_date IS NOT NULL"


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_facts(read_warehouse(spark, data_dir))


def craftsman_month_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly report per craftsman, published as the craftsman report table."""
    store = fresh_store(spark, "craftsman_month_report")
    run = store.begin()
    out = run.write("craftsman_report_datamart", A.craftsman_month_report(_enriched(spark, data_dir)))
    run.commit()
    return out


CRAFTSMAN_MONTH_REPORT_SQL = f"""{_EP},
m AS (SELECT craftsman_id, craftsman_name, craftsman_address, craftsman_birthday, craftsman_email, report_period,
      {_MEASURES_SQL.format(money="craftsman_money")}
      FROM e GROUP BY craftsman_id, craftsman_name, craftsman_address, craftsman_birthday, craftsman_email, report_period),
tc AS (SELECT craftsman_id, report_period, product_type FROM (
         SELECT *, row_number() OVER (PARTITION BY craftsman_id, report_period ORDER BY n DESC, product_type) rn
         FROM (SELECT craftsman_id, report_period, product_type, COUNT(*) n FROM e
               WHERE product_type IS NOT NULL GROUP BY ALL) c) t WHERE rn = 1),
tk AS (SELECT craftsman_id, report_period, customer_id FROM (
         SELECT *, row_number() OVER (PARTITION BY craftsman_id, report_period ORDER BY n DESC, customer_id) rn
         FROM (SELECT craftsman_id, report_period, customer_id, COUNT(*) n FROM e GROUP BY ALL) c) t WHERE rn = 1)
SELECT m.craftsman_id, craftsman_name, craftsman_address, craftsman_birthday, craftsman_email, craftsman_money,
       platform_money, count_order, avg_price_order, median_time_order_completed,
       tc.product_type AS top_product_category, tk.customer_id AS top_customer_id,
       count_order_created, count_order_in_progress, count_order_delivery, count_order_done, count_order_not_done,
       m.report_period
FROM m LEFT JOIN tc USING (craftsman_id, report_period) LEFT JOIN tk USING (craftsman_id, report_period)
"""


def product_category_month_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product category and month: orders, revenue, customers, craftsmen, median completion time."""
    return A.product_category_month_report(_enriched(spark, data_dir))


PRODUCT_CATEGORY_MONTH_REPORT_SQL = f"""{_EP}
SELECT product_type, report_period, CAST(COUNT(*) AS BIGINT) orders, CAST(SUM(product_price) AS DECIMAL(25,2)) money,
       CAST(COUNT(DISTINCT customer_id) AS BIGINT) customers, CAST(COUNT(DISTINCT craftsman_id) AS BIGINT) craftsmen,
       CAST(ROUND(quantile_cont(days, 0.5), 1) AS DECIMAL(10,1)) median_time_order_completed
FROM e GROUP BY product_type, report_period
"""


def customer_lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's whole history: first and last order, orders, active months, spend, craftsmen."""
    return A.customer_lifetime_summary(_enriched(spark, data_dir))


CUSTOMER_LIFETIME_SUMMARY_SQL = f"""{_E}
SELECT customer_id, min(order_created_date) first_order_date, max(order_created_date) last_order_date,
       CAST(COUNT(*) AS BIGINT) orders, CAST(COUNT(DISTINCT report_period) AS BIGINT) active_months,
       CAST(SUM(product_price) AS DECIMAL(25,2)) lifetime_money, CAST(COUNT(DISTINCT craftsman_id) AS BIGINT) craftsmen,
       CAST(COUNT(*) FILTER (WHERE order_status = 'done') AS BIGINT) done_orders
FROM e GROUP BY customer_id
"""


def customer_order_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers placed one, two, three or more orders in total."""
    return A.customer_order_count_distribution(_enriched(spark, data_dir))


CUSTOMER_ORDER_COUNT_DISTRIBUTION_SQL = f"""{_E},
c AS (SELECT customer_id, COUNT(*) n FROM e GROUP BY 1)
SELECT CAST(n AS BIGINT) order_count, CAST(COUNT(*) AS BIGINT) customers,
       COUNT(*) / (SELECT COUNT(*) FROM c)::DOUBLE share FROM c GROUP BY n
"""


def repeat_customer_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, how many ordering customers had already ordered in an earlier month."""
    return A.repeat_customer_rate_by_month(_enriched(spark, data_dir))


REPEAT_CUSTOMER_RATE_BY_MONTH_SQL = f"""{_EP},
m AS (SELECT DISTINCT customer_id, report_period FROM e),
f AS (SELECT customer_id, min(report_period) fp FROM m GROUP BY 1)
SELECT report_period, CAST(COUNT(*) AS BIGINT) customers,
       CAST(COUNT(*) FILTER (WHERE report_period > fp) AS BIGINT) returning_customers,
       (COUNT(*) FILTER (WHERE report_period > fp))::DOUBLE / COUNT(*) repeat_rate
FROM m JOIN f USING (customer_id) GROUP BY report_period
"""


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohorts by first order month and how many order again in each later month."""
    return A.customer_cohort_retention(_enriched(spark, data_dir))


CUSTOMER_COHORT_RETENTION_SQL = f"""{_EP},
m AS (SELECT DISTINCT customer_id, report_period FROM e),
f AS (SELECT customer_id, min(report_period) cohort_period FROM m GROUP BY 1),
s AS (SELECT cohort_period, COUNT(*) cohort_size FROM f GROUP BY 1),
a AS (SELECT cohort_period,
             CAST((CAST(substr(report_period, 1, 4) AS INT) * 12 + CAST(substr(report_period, 6, 2) AS INT))
                - (CAST(substr(cohort_period, 1, 4) AS INT) * 12 + CAST(substr(cohort_period, 6, 2) AS INT)) AS INT) months_since,
             COUNT(*) active_customers
      FROM m JOIN f USING (customer_id) GROUP BY ALL)
SELECT cohort_period, months_since, CAST(cohort_size AS BIGINT) cohort_size, CAST(active_customers AS BIGINT) active_customers,
       active_customers::DOUBLE / cohort_size retention
FROM a JOIN s USING (cohort_period)
"""


def status_funnel_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per creation month and status, with each status's share of the month."""
    return A.status_funnel_by_month(_enriched(spark, data_dir))


STATUS_FUNNEL_BY_MONTH_SQL = f"""{_EP}
SELECT report_period, order_status, CAST(COUNT(*) AS BIGINT) orders,
       COUNT(*)::DOUBLE / SUM(COUNT(*)) OVER (PARTITION BY report_period) share
FROM e GROUP BY report_period, order_status
"""


def completion_time_percentiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product category, median and 90th percentile of days from order to completion."""
    return A.completion_time_percentiles_by_category(_enriched(spark, data_dir))


COMPLETION_TIME_PERCENTILES_BY_CATEGORY_SQL = f"""{_E}
SELECT product_type, CAST(COUNT(*) AS BIGINT) n, quantile_cont(days, 0.5)::DOUBLE p50,
       quantile_cont(days, 0.9)::DOUBLE p90, avg(days)::DOUBLE mean_days
FROM e WHERE {_DONE_BOTH} AND product_type IS NOT NULL GROUP BY product_type
"""


def approx_median_completion_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product category, an estimated median of days to completion with bounded rank error."""
    return A.approx_median_completion_by_category(_enriched(spark, data_dir))


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unfinished orders by status and age at the warehouse cut-off."""
    return A.open_order_backlog(_enriched(spark, data_dir), WAREHOUSE_AS_OF)


_OPEN = (f"order_status IS NOT NULL AND order_status <> 'done' AND order_created_date <= DATE '{WAREHOUSE_AS_OF}'")
OPEN_ORDER_BACKLOG_SQL = f"""{_E},
o AS (SELECT *, date_diff('day', order_created_date, DATE '{WAREHOUSE_AS_OF}') age FROM e WHERE {_OPEN})
SELECT order_status, CASE WHEN age <= 7 THEN '0-7' WHEN age <= 30 THEN '8-30' WHEN age <= 90 THEN '31-90' ELSE '91+' END age_bucket,
       CAST(COUNT(*) AS BIGINT) orders, CAST(SUM(product_price) AS DECIMAL(25,2)) money
FROM o GROUP BY ALL
"""


def stale_open_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unfinished orders older than thirty days at the warehouse cut-off."""
    return A.stale_open_orders(_enriched(spark, data_dir), WAREHOUSE_AS_OF)


STALE_OPEN_ORDERS_SQL = f"""{_E}
SELECT order_id, customer_id, craftsman_id, order_status, order_created_date,
       CAST(date_diff('day', order_created_date, DATE '{WAREHOUSE_AS_OF}') AS INT) age_days
FROM e WHERE {_OPEN} AND date_diff('day', order_created_date, DATE '{WAREHOUSE_AS_OF}') > 30
"""


def top_craftsmen_by_revenue_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest-earning craftsmen in every month."""
    return A.top_craftsmen_by_revenue_month(_enriched(spark, data_dir))


TOP_CRAFTSMEN_BY_REVENUE_MONTH_SQL = f"""{_EP},
r AS (SELECT report_period, craftsman_id, CAST(SUM(product_price) AS DECIMAL(25,2)) revenue, CAST(COUNT(*) AS BIGINT) orders
      FROM e GROUP BY ALL),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY report_period ORDER BY revenue DESC NULLS LAST, craftsman_id) AS INT) rank FROM r)
SELECT report_period, rank, craftsman_id, revenue, orders FROM k WHERE rank <= 10
"""


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most ordered products in every category over the whole history."""
    return A.top_products_per_category(_enriched(spark, data_dir))


TOP_PRODUCTS_PER_CATEGORY_SQL = f"""{_E},
r AS (SELECT product_type, product_id, product_name, CAST(COUNT(*) AS BIGINT) orders, CAST(SUM(product_price) AS DECIMAL(25,2)) money
      FROM e WHERE product_type IS NOT NULL GROUP BY ALL),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY product_type ORDER BY orders DESC, product_id) AS INT) rank FROM r)
SELECT product_type, rank, product_id, product_name, orders, money FROM k WHERE rank <= 5
"""


def repeat_customer_craftsman_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer and craftsman pairs with repeat business."""
    return A.repeat_customer_craftsman_pairs(_enriched(spark, data_dir))


REPEAT_CUSTOMER_CRAFTSMAN_PAIRS_SQL = f"""{_E}
SELECT customer_id, craftsman_id, CAST(COUNT(*) AS BIGINT) orders, min(order_created_date) first_order_date,
       max(order_created_date) last_order_date, CAST(SUM(product_price) AS DECIMAL(25,2)) money
FROM e GROUP BY ALL HAVING COUNT(*) >= 2
"""


def customer_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and spend scores 1 to 5 per customer at the warehouse cut-off."""
    return A.customer_rfm_segments(_enriched(spark, data_dir), WAREHOUSE_AS_OF)


CUSTOMER_RFM_SEGMENTS_SQL = f"""{_E},
c AS (SELECT customer_id,
             CAST(date_diff('day', max(order_created_date), DATE '{WAREHOUSE_AS_OF}') AS INT) recency_days,
             CAST(COUNT(*) AS BIGINT) frequency, CAST(SUM(product_price) AS DECIMAL(25,2)) monetary
      FROM e GROUP BY customer_id HAVING max(order_created_date) IS NOT NULL)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(6 - ntile(5) OVER (ORDER BY recency_days ASC NULLS LAST, customer_id) AS INT) r_score,
       CAST(6 - ntile(5) OVER (ORDER BY frequency DESC, customer_id) AS INT) f_score,
       CAST(6 - ntile(5) OVER (ORDER BY monetary DESC NULLS LAST, customer_id) AS INT) m_score
FROM c
"""


def platform_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross order value and the ten percent platform fee per month, with active customers and craftsmen."""
    return A.platform_revenue_by_month(_enriched(spark, data_dir))


PLATFORM_REVENUE_BY_MONTH_SQL = f"""{_EP}
SELECT report_period, CAST(COUNT(*) AS BIGINT) orders, CAST(SUM(product_price) AS DECIMAL(25,2)) gross_money,
       CAST(CAST(SUM(product_price) AS DECIMAL(25,2)) * 0.1 AS DECIMAL(27,3)) platform_fee,
       CAST(COUNT(DISTINCT customer_id) AS BIGINT) customers, CAST(COUNT(DISTINCT craftsman_id) AS BIGINT) craftsmen
FROM e GROUP BY report_period
"""


def customer_age_band_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly spend broken down by customer age band."""
    return A.customer_age_band_spend(_enriched(spark, data_dir), AGE_AS_OF)


CUSTOMER_AGE_BAND_SPEND_SQL = f"""{_EP},
a AS (SELECT *, date_part('year', age(TIMESTAMP '{AGE_AS_OF} 00:00:00', CAST(customer_birthday AS TIMESTAMP))) y FROM e)
SELECT CASE WHEN y IS NULL THEN 'unknown' WHEN y < 25 THEN 'under 25' WHEN y < 35 THEN '25-34' WHEN y < 45 THEN '35-44'
            WHEN y < 55 THEN '45-54' WHEN y < 65 THEN '55-64' ELSE '65+' END age_band,
       report_period, CAST(COUNT(DISTINCT customer_id) AS BIGINT) customers, CAST(COUNT(*) AS BIGINT) orders,
       CAST(SUM(product_price) AS DECIMAL(25,2)) money
FROM a GROUP BY ALL
"""


def craftsman_customer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How dependent each craftsman is on their single biggest customer."""
    return A.craftsman_customer_concentration(_enriched(spark, data_dir))


CRAFTSMAN_CUSTOMER_CONCENTRATION_SQL = f"""{_E},
p AS (SELECT craftsman_id, customer_id, SUM(product_price) spend FROM e GROUP BY ALL),
t AS (SELECT *, row_number() OVER (PARTITION BY craftsman_id ORDER BY spend DESC NULLS LAST, customer_id) rn FROM p),
r AS (SELECT craftsman_id, CAST(SUM(spend) AS DECIMAL(25,2)) revenue, CAST(COUNT(*) AS BIGINT) customers FROM p GROUP BY 1)
SELECT r.craftsman_id, revenue, customers, t.customer_id top_customer_id,
       CASE WHEN revenue IS NULL OR revenue = 0 THEN NULL ELSE t.spend::DOUBLE / revenue::DOUBLE END top_customer_share
FROM r JOIN t ON t.craftsman_id = r.craftsman_id AND t.rn = 1
"""


def craftsman_completion_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per craftsman, the share of completed orders finished within fourteen days."""
    return A.craftsman_completion_sla(_enriched(spark, data_dir))


CRAFTSMAN_COMPLETION_SLA_SQL = f"""{_E}
SELECT craftsman_id, CAST(COUNT(*) AS BIGINT) done_orders, CAST(COUNT(*) FILTER (WHERE days <= 14) AS BIGINT) within_14_days,
       (COUNT(*) FILTER (WHERE days <= 14))::DOUBLE / COUNT(*) sla_rate, avg(days)::DOUBLE mean_days
FROM e WHERE order_status = 'done' AND {_DONE_BOTH} GROUP BY craftsman_id
"""


def approx_distinct_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """An estimate of distinct ordering customers per month, cheap at any scale."""
    return A.approx_distinct_customers_by_month(read_table(spark, data_dir, "f_order"))


def stratified_order_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible one percent sample of warehouse facts, stratified by order status, for audits."""
    return stratified_sample(read_table(spark, data_dir, "f_order"), "order_status", "order_id", fraction, seed)


def approx_top_craftsmen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop craftsmen carrying at least one percent of all feed rows, with their row counts."""
    return A.top_row_carriers(read_table(spark, data_dir, "craft_products_orders"), "craftsman_id", 0.01)


def craftsmen_also_ordered_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each craftsman's customers, the five other craftsmen whose customers overlap most with theirs."""
    return A.craftsmen_also_ordered_from(_enriched(spark, data_dir))


# Customers shared by every two craftsmen, over those of either; the five most similar of each.
CRAFTSMEN_ALSO_ORDERED_FROM_SQL = f"""
{_E}, p AS (SELECT DISTINCT craftsman_id, customer_id FROM e),
s AS (SELECT craftsman_id, COUNT(*) n FROM p GROUP BY 1),
o AS (SELECT a.craftsman_id, b.craftsman_id other_craftsman_id, COUNT(*) shared_customers
      FROM p a JOIN p b ON a.customer_id = b.customer_id AND a.craftsman_id <> b.craftsman_id GROUP BY 1, 2),
q AS (SELECT o.*, shared_customers / (s.n + t.n - shared_customers) similarity
      FROM o JOIN s ON s.craftsman_id = o.craftsman_id JOIN s t ON t.craftsman_id = o.other_craftsman_id)
SELECT craftsman_id, CAST(rank AS INT) rank, other_craftsman_id, shared_customers, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY craftsman_id ORDER BY similarity DESC, other_craftsman_id) rank FROM q) r
WHERE rank <= 5
"""
