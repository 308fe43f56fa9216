"""Folding duplicate people and erasing a customer's details."""

from datetime import date, datetime
from pathlib import Path

from pyspark.sql import functions as F

from handloom.jobs.people import merge_duplicate_people
from handloom.sources.store import TableStore
from handloom.sources.tables import Warehouse
from tests.fixtures import  frame

OLD, NEW = datetime(2024, 1, 1), datetime(2024, 2, 1)


def _sums(report):
    return {r.report_period: (r.n, r.m) for r in report.groupBy("report_period").agg(
        F.sum("count_order").alias("n"), F.sum("customer_money").alias("m")).collect()}


def _store(spark, root):
    """Made-up people: customers 1, 2 and 4 are one person by email, then by name and birthday."""
    day = date(1990, 1, 2)
    customers = [(1, "Ann Lee", None, None, "ann@example.com", OLD), (2, "ann  lee", "1 Oak St", day, " ANN@example.com", NEW),
                 (3, "Bo", "2 Elm St", day, "bo@example.com", OLD), (4, "ANN LEE", "3 Ash St", day, None, OLD)]
    craftsmen = [(1, "Kim", "A", day, "kim@example.com", OLD), (2, "Kim", "B", day, "kim2@example.com", NEW)]
    products = spark.sql(
        "SELECT 1L product_id, 'mug' product_name, 'clay' product_description, 'ceramics' product_type, "
        "CAST(10 AS DECIMAL(15,2)) product_price, TIMESTAMP_NTZ '2024-01-01' load_dttm")
    facts = [(i, 1, 1 + i % 2, c, date(2024, 1, 5), None, "created", OLD) for i, c in enumerate((1, 2, 2, 3, 4))]
    store = TableStore(spark, str(root))
    store.commit(Warehouse(frame(spark, craftsmen, "d_craftsman"), products, frame(spark, customers, "d_customer"),
                           frame(spark, facts, "f_order")).tables())
    return store


def _texts(root: Path) -> str:
    """All text in the Parquet files of a folder."""
    import pyarrow.parquet as pq

    found = []
    for file in root.rglob("*.parquet"):
        for column in pq.ParquetFile(file).read().columns:
            found += [str(v) for v in column.to_pylist() if isinstance(v, (str, date))]
    return "\n".join(found)


def test_clean_up_keeps_named_versions_and_lists_what_others_left(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for n in range(4):
        store.commit({"numbers": spark.range(n)} | ({"fixed": spark.range(9)} if n == 0 else {}))
    store.begin().write("numbers", spark.range(77))  # a run that never commits
    removed = store.discard_unused(keep=2)
    assert len(removed) == 3 and store.discard_unused(keep=2) == []
    fresh = TableStore(spark, str(tmp_path))
    assert (fresh.read("numbers").count(), fresh.read("fixed").count()) == (3, 9)
    # an object that wrote nothing removes nothing, but names what could go
    assert fresh.discard_unused() == [] and len(fresh.unused_folders()) == 1
    fresh.commit({"numbers": spark.range(5)})
    assert TableStore(spark, str(tmp_path)).read("numbers").count() == 5
