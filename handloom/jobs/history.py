"""Change-history and identity jobs: dated versions of customers and craftsmen, and person clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from handloom.operators.history import scd2_versions
from handloom.plans.audits import dedupe_feed
from handloom.plans.people import person_clusters
from handloom.plans.warehouse import CUSTOMER
from handloom.sources.tables import read_table

CUSTOMER_ATTRS = ["customer_name", "customer_address", "customer_birthday", "customer_email"]
CRAFTSMAN_ATTRS = ["craftsman_name", "craftsman_address", "craftsman_birthday", "craftsman_email"]


def customer_scd2_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's change history from the customer feed, as dated versions."""
    customers = read_table(spark, data_dir, "customers")
    return scd2_versions(customers, "customer_id", CUSTOMER_ATTRS, "received_at")


def craftsman_scd2_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every craftsman's change history from the order feed, as dated versions."""
    feed = dedupe_feed(read_table(spark, data_dir, "craft_products_orders"))
    return scd2_versions(feed, "craftsman_id", CRAFTSMAN_ATTRS, "received_at")


def _versions_sql(table: str, key: str, attrs: list[str]) -> str:
    a = ", ".join(attrs)
    order = ", ".join(f"{x} NULLS LAST" for x in attrs)
    changed = " OR ".join(f"{x} IS DISTINCT FROM prev_{x}" for x in attrs)
    prevs = ", ".join(f"lag({x}) OVER w AS prev_{x}" for x in attrs)
    return f"""
WITH d AS (SELECT DISTINCT {key}, received_at, {a} FROM {table} WHERE {key} IS NOT NULL),
l AS (SELECT *, row_number() OVER w AS rn, {prevs} FROM d
      WINDOW w AS (PARTITION BY {key} ORDER BY received_at NULLS LAST, {order})),
s AS (SELECT {key}, received_at, {a}, rn FROM l WHERE rn = 1 OR {changed}),
v AS (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY rn) version,
             lead(received_at) OVER (PARTITION BY {key} ORDER BY rn) valid_to FROM s)
SELECT {key}, CAST(version AS INT) version, {a}, received_at valid_from, valid_to, valid_to IS NULL AND
       version = max(version) OVER (PARTITION BY {key}) is_current FROM v
"""


# Dated versions per shop customer from the customer feed.
CUSTOMER_SCD2_HISTORY_SQL = _versions_sql("customers", "customer_id", CUSTOMER_ATTRS)
# Dated versions per shop craftsman from the order feed.
CRAFTSMAN_SCD2_HISTORY_SQL = _versions_sql("craft_products_orders", "craftsman_id", CRAFTSMAN_ATTRS)


def customer_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster warehouse customer rows that are probably one person, with the size of each cluster."""
    labels = person_clusters(read_table(spark, data_dir, "d_customer"), CUSTOMER)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select("customer_id", F.col("label").alias("cluster_id"), "cluster_size")
