"""Edge cases of the load, the report and the refresh, on small made-up batches."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from handloom.plans import incremental as inc
from handloom.plans import mart
from handloom.plans import warehouse as wh
from handloom.plans.report import customer_report, enrich_facts
from handloom.sources.store import TableStore
from handloom.sources.tables import Feeds, Warehouse, empty_table
from tests.fixtures import BATCH1, BATCH1_TS, BATCH2_TS, CUSTOMERS, frame, order


def _empty(spark):
    return Warehouse(*(empty_table(spark, n) for n in ("d_craftsman", "d_product", "d_customer", "f_order")))


def _load(spark, warehouse, rows, ts, customers=CUSTOMERS, skip_unchanged=False):
    loaded = wh.load_warehouse(warehouse, Feeds(frame(spark, rows, "craft_products_orders"),
                                                frame(spark, customers, "customers")), ts,
                               skip_unchanged=skip_unchanged)
    return Warehouse(*(t.checkpoint() for t in (loaded.d_craftsman, loaded.d_product, loaded.d_customer, loaded.f_order)))


def test_stamp_equal_to_watermark_is_not_in_the_delta(spark):
    w1 = _load(spark, _empty(spark), BATCH1, BATCH1_TS)
    assert inc.changed_facts(w1, BATCH1_TS).count() == 0
    assert inc.changed_facts(w1, datetime(2024, 3, 1, 9, 59, 59)).count() == 5


def test_reload_with_skip_unchanged_keeps_stamps_and_empty_delta(spark):
    w1 = _load(spark, _empty(spark), BATCH1, BATCH1_TS)
    w2 = _load(spark, w1, BATCH1, BATCH2_TS, skip_unchanged=True)
    assert inc.changed_facts(w2, BATCH1_TS).count() == 0
    restamped = _load(spark, w1, BATCH1, BATCH2_TS)
    assert inc.changed_facts(restamped, BATCH1_TS).count() == 5


def test_null_status_counts_only_in_count_order(spark):
    rows = [order(201, "Ann", "Kim", "mug", date(2024, 5, 1), None, None, datetime(2024, 5, 2))]
    report = customer_report(enrich_facts(_load(spark, _empty(spark), rows, BATCH1_TS))).first()
    assert report.count_order == 1
    assert (report.count_order_created, report.count_order_in_progress, report.count_order_delivery,
            report.count_order_done, report.count_order_not_done) == (0, 0, 0, 0, 0)


def test_address_change_reaches_every_month_and_keeps_ids(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    w1 = _load(spark, _empty(spark), BATCH1, BATCH1_TS)
    mart.full_build(store, w1)
    before = {(r.customer_id, r.report_period): r.id for r in store.read(mart.REPORT_TABLE).collect()}
    # made-up new address sent for Ann in a later customer record
    moved = [(31, "Ann", "9 New Rd", date(1990, 5, 17), "ann@example.com", datetime(2024, 3, 2, 8, 0))] + CUSTOMERS
    w2 = _load(spark, w1, [BATCH1[0]], BATCH2_TS, customers=moved)
    mart.refresh_published(store, w2)
    after = store.read(mart.REPORT_TABLE).collect()
    assert {(r.customer_id, r.report_period): r.id for r in after} == before
    assert {r.customer_address for r in after if r.customer_id == 1} == {"9 New Rd"}


def test_failure_between_writes_leaves_previous_run_readable(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    store.commit({"t": spark.createDataFrame([(1,)], "x int")})
    run = store.begin()
    run.write("t", spark.createDataFrame([(2,)], "x int"))
    with pytest.raises(Exception):
        run.write("u", spark.createDataFrame([(1,)], "x int").select((F.col("x") / 0).cast("int").alias("x"))
                  .select(F.assert_true(F.lit(False)).alias("x")))
    reader = TableStore(spark, store.root)
    assert [r.x for r in reader.read("t", schema="x int").collect()] == [1]


def test_mean_beyond_report_precision_raises(spark):
    big = [(21, "vase", "huge vase", "ceramics", Decimal("100000000.00"))]
    rows = [(301, date(2024, 6, 1), None, "created", 11, "Kim", "5 Mill Rd", date(1980, 1, 1), "kim@example.com",
             *big[0], 31, datetime(2024, 6, 2))]
    report = customer_report(enrich_facts(_load(spark, _empty(spark), rows, BATCH1_TS)))
    with pytest.raises(Exception):
        report.collect()
