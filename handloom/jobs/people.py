"""Jobs that fold duplicate people and erase personal details, each after loading the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from handloom.jobs.warehouse import load_warehouse_run
from handloom.plans import mart, people
from handloom.sources.tables import published_warehouse

# The customer who asks for erasure when no other is given: a business with many orders.
ERASURE_REQUEST = "orders@brastel.example"


def merge_duplicate_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feeds, fold customers and craftsmen who are one person, and return the report built anew."""
    store, _ = load_warehouse_run(spark, data_dir)
    return people.merge_duplicate_people(store).report


def erase_customer(spark: SparkSession, data_dir: str, email: str = ERASURE_REQUEST) -> DataFrame:
    """Load the feeds, build the report, then erase a customer's details from both; returns d_customer."""
    store, _ = load_warehouse_run(spark, data_dir)
    mart.full_build(store, published_warehouse(store), enforce_rules=False)
    return people.erase_customer(store, email)
