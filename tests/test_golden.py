"""The two hand-computed batches: load, full build, load again, refresh."""

from decimal import Decimal

import pytest

from handloom.plans import mart
from handloom.plans import warehouse as wh
from handloom.sources.store import TableStore
from handloom.sources.tables import Feeds, Warehouse, empty_table
from tests.fixtures import BATCH1, BATCH1_TS, BATCH2, BATCH2_TS, CUSTOMERS, frame

# (customer_id, period, money, fee, orders, mean, median, top category, top craftsman, 5 status counts)
AFTER_BATCH1 = {
    (1, 1, "2024-01"): (Decimal("140.00"), 14, 2, Decimal("70.00"), Decimal("3.5"), "ceramics", 1, (0, 0, 0, 2, 0)),
    (2, 2, "2024-01"): (Decimal("125.00"), 13, 2, Decimal("62.50"), None, "ceramics", 1, (1, 0, 1, 0, 2)),
    (3, 1, "2024-02"): (Decimal("25.00"), 3, 1, Decimal("25.00"), None, "textile", 2, (0, 1, 0, 0, 1)),
}
AFTER_BATCH2 = {
    (1, 1, "2024-01"): AFTER_BATCH1[(1, 1, "2024-01")],
    (2, 2, "2024-01"): AFTER_BATCH1[(2, 2, "2024-01")],
    (3, 1, "2024-02"): (Decimal("25.00"), 3, 1, Decimal("25.00"), Decimal("5.0"), "textile", 2, (0, 0, 0, 1, 0)),
    (4, 1, "2024-03"): (Decimal("100.00"), 10, 1, Decimal("100.00"), None, "ceramics", 1, (1, 0, 0, 0, 1)),
}


def as_dict(report):
    out = {}
    for r in report.collect():
        out[(r.id, r.customer_id, r.report_period)] = (
            r.customer_money, r.platform_money, r.count_order, r.avg_price_order, r.median_time_order_completed,
            r.top_product_category, r.top_craftsman_id,
            (r.count_order_created, r.count_order_in_progress, r.count_order_delivery, r.count_order_done,
             r.count_order_not_done))
    return out


def load(store, warehouse, orders, spark, ts):
    run = store.begin()
    loaded = wh.load_warehouse(warehouse, Feeds(frame(spark, orders, "craft_products_orders"),
                                                frame(spark, CUSTOMERS, "customers")), ts,
                               materialize=run.write, scratch=run.scratch)
    run.commit()
    return loaded


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    store = TableStore(spark, str(tmp_path_factory.mktemp("golden")))
    empty = Warehouse(*(empty_table(spark, n) for n in ("d_craftsman", "d_product", "d_customer", "f_order")))
    w1 = load(store, empty, BATCH1, spark, BATCH1_TS)
    first = mart.full_build(store, w1)
    report1 = as_dict(first.report)
    dims1 = {n: sorted(tuple(r) for r in getattr(w1, n).collect()) for n in ("d_craftsman", "d_product", "d_customer")}
    w2 = load(store, w1, BATCH2, spark, BATCH2_TS)
    second = mart.refresh_published(store, w2)
    report2 = as_dict(store.read(mart.REPORT_TABLE))
    log2 = sorted(tuple(r) for r in store.read(mart.LOG_TABLE).collect())
    again = mart.refresh_published(store, w2)
    return dict(first=first, report1=report1, dims1=dims1, w1=w1, w2=w2, second=second, report2=report2,
                log2=log2, again=again, store=store)


def test_dimension_ids_follow_natural_key_order(golden):
    customers = {r[1]: r[0] for r in golden["dims1"]["d_customer"]}
    crafts = {r[1]: r[0] for r in golden["dims1"]["d_craftsman"]}
    products = {r[1]: r[0] for r in golden["dims1"]["d_product"]}
    assert customers == {"Ann": 1, "Bo": 2}
    assert crafts == {"Kim": 1, "Lee": 2}
    assert products == {"bowl": 1, "mug": 2, "scarf": 3}


def test_unknown_customer_drops_out(golden):
    assert golden["w1"].f_order.count() == 5


def test_first_build(golden):
    assert golden["first"].published
    assert golden["report1"] == AFTER_BATCH1


def test_refresh_after_second_batch(golden):
    assert golden["report2"] == AFTER_BATCH2


def test_refresh_logs_newest_stamp(golden):
    assert [r[0] for r in golden["log2"]] == [1, 2]
    assert golden["log2"][0][1] == BATCH1_TS and golden["log2"][1][1] == BATCH2_TS


def test_refresh_without_load_changes_nothing(golden):
    assert not golden["again"].changed
    assert as_dict(golden["store"].read(mart.REPORT_TABLE)) == AFTER_BATCH2


def test_resent_order_overwrites_null_completion(golden):
    facts = {r.order_created_date.isoformat(): r for r in golden["w2"].f_order.collect()}
    assert facts["2024-02-02"].order_status == "done"
    assert str(facts["2024-02-02"].order_completion_date) == "2024-02-07"
    assert facts["2024-02-02"].order_id == 4  # fact ids follow (product, craftsman, customer, date)
