"""Read the feeds and warehouse tables with their declared schemas.

A table lives at ``<root>/<name>.parquet`` (a file or a folder of Parquet files). Reading with the
declared schema keeps column types fixed whatever the files say and lets Spark prune columns and
push filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from handloom import schemas
from handloom.sources.store import TableStore


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def conform(df: DataFrame, schema) -> DataFrame:
    """Select the schema's columns in order, cast to the declared types.

    Decimal casts round half up and raise on overflow under ANSI mode, which is what assigning a
    value to a typed column does.
    """
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """An empty DataFrame with the declared schema of table ``name``."""
    return spark.createDataFrame([], schemas.TABLES[name])


@dataclass(frozen=True)
class Warehouse:
    """The four star-schema tables: three type-1 dimensions and the order fact."""

    d_craftsman: DataFrame
    d_product: DataFrame
    d_customer: DataFrame
    f_order: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in schemas.WAREHOUSE_TABLES}


@dataclass(frozen=True)
class Feeds:
    """The two raw feeds: one row per order event, and one row per customer record sent."""

    orders: DataFrame
    customers: DataFrame


def read_warehouse(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(*(read_table(spark, root, name) for name in schemas.WAREHOUSE_TABLES))


def published_warehouse(store: TableStore) -> Warehouse:
    """The warehouse tables last published in ``store``."""
    return Warehouse(*(store.read(name) for name in schemas.WAREHOUSE_TABLES))


def read_feeds(spark: SparkSession, root: str) -> Feeds:
    return Feeds(read_table(spark, root, "craft_products_orders"), read_table(spark, root, "customers"))


def read_load_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "load_dates_customer_report_datamart")
