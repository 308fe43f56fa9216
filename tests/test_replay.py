"""Catching up in one pass against separate nightly loads and refreshes, and going on from an earlier run."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F
from handloom.plans import mart
from handloom.plans import warehouse as wh
from handloom.plans.restatements import restatements
from handloom.sources.store import TableStore
from handloom.sources.tables import Feeds, Warehouse, empty_table
from tests.fixtures import CUSTOMERS, order


def _feeds(spark):
    # made-up orders received on three days; the customer record of Bo arrives only on day two
    rows = [
        order(1, "Ann", "Kim", "mug", date(2024, 1, 5), None, "created", datetime(2024, 10, 1, 9)),
        order(2, "Bo", "Lee", "scarf", date(2024, 1, 6), None, "created", datetime(2024, 10, 1, 10)),
        order(1, "Ann", "Kim", "mug", date(2024, 1, 5), date(2024, 1, 9), "done", datetime(2024, 10, 2, 9)),
        order(3, "Bo", "Kim", "bowl", date(2024, 2, 1), None, "delivery", datetime(2024, 10, 2, 11)),
        order(4, "Ann", "Lee", "bowl", date(2024, 2, 3), None, "created", datetime(2024, 10, 3, 8)),
        order(5, "Ann", "Kim", "scarf", date(2024, 1, 2), None, "created", datetime(2024, 10, 3, 9)),
        order(6, "Bo", "Lee", "mug", None, None, "created", datetime(2024, 10, 2, 12)),
        order(6, "Bo", "Lee", "mug", None, None, "done", datetime(2024, 10, 3, 12)),
    ]
    customers = [(31,) + CUSTOMERS[0][1:5] + (datetime(2024, 9, 30),),
                 (32,) + CUSTOMERS[1][1:5] + (datetime(2024, 10, 2, 5),),
                 # after midnight but before the load of day two: Ann's address changes from that load on
                 (31, "Ann", "9 New St", *CUSTOMERS[0][3:5], datetime(2024, 10, 3, 1))]
    return Feeds(spark.createDataFrame(rows, wh.schemas.ORDER_FEED), spark.createDataFrame(customers, wh.schemas.CUSTOMER_FEED))


def _empty(spark):
    return Warehouse(*(empty_table(spark, n) for n in ("d_craftsman", "d_product", "d_customer", "f_order")))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


DAYS = (date(2024, 10, 1), date(2024, 10, 2), date(2024, 10, 3))


def _start(spark, root):
    store = TableStore(spark, str(root))
    store.commit(_empty(spark).tables(), tag="start")
    mart.full_build(store, _empty(spark), enforce_rules=False)
    return store


def _all_rows(warehouse):
    return {name: _rows(df) for name, df in warehouse.tables().items()}


def test_store_commits_after_a_stop_during_a_commit(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.commit({"numbers": spark.range(3)}, tag="one")
    # what a commit stopped while writing its record leaves behind
    (tmp_path / "_commits" / "seq=2" / "attempt=stopped" / "_temporary" / "0").mkdir(parents=True)
    again = TableStore(spark, str(tmp_path))
    assert again.tag() == "one"
    again.commit({"numbers": spark.range(5)}, tag="two")
    fresh = TableStore(spark, str(tmp_path))
    assert (fresh.tag(), fresh.read("numbers").count()) == ("two", 5)


def _month_totals(store):
    sums = store.read(mart.REPORT_TABLE).groupBy("report_period").agg(
        F.sum("count_order"), F.coalesce(F.sum("customer_money"), F.lit(0)), F.sum("count_order_done")).collect()
    return {r[0]: tuple(r)[1:] for r in sums}


def test_restatements_count_a_fact_once_its_craftsman_arrives(spark):
    """Made-up rows: fact 1 names a craftsman who is loaded a night later; a month of the same day stays open."""
    n1, n2 = datetime(2024, 10, 2, 2), datetime(2024, 10, 3, 2)
    day = date(2024, 1, 5)
    craftsman = lambda i, at: (i, "Kim", "A", None, f"k{i}@example.com", at)
    fact = lambda i, k, created, status, at: (i, 1, k, 1, created, None, status, at)
    table = lambda name, rows: spark.createDataFrame(rows, wh.schemas.TABLES[name])
    before = Warehouse(table("d_craftsman", [craftsman(1, n1)]), table("d_product", [(1, "mug", "clay", "c", Decimal("10.00"), n1)]),
                       table("d_customer", [(1, "Ann", "B", None, "a@example.com", n1)]), table("f_order", [fact(1, 2, day, "done", n1)]))
    versions = Warehouse(table("d_craftsman", [craftsman(2, n2)]), table("d_product", []), table("d_customer", []),
                         table("f_order", [fact(2, 1, date(2024, 10, 1), "created", n1)]))
    got = [tuple(r) for r in restatements(before, versions).collect()]
    assert got == [(date(2024, 10, 2), "2024-01", 0, 1, Decimal("0.00"), Decimal("10.00"), 0, 1)]
