"""Stamps are stored without a zone: results must not depend on the session time zone."""

from handloom.plans import incremental as inc
from handloom.plans import warehouse as wh
from handloom.sources.tables import Feeds, Warehouse, empty_table
from tests.fixtures import BATCH1, BATCH1_TS, CUSTOMERS, frame


def test_load_stamps_and_watermark_ignore_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        empty = Warehouse(*(empty_table(spark, n) for n in ("d_craftsman", "d_product", "d_customer", "f_order")))
        loaded = wh.load_warehouse(empty, Feeds(frame(spark, BATCH1, "craft_products_orders"),
                                                frame(spark, CUSTOMERS, "customers")), BATCH1_TS)
        stamps = {r.load_dttm for r in loaded.f_order.collect()}
        assert stamps == {BATCH1_TS}
        log = spark.createDataFrame([(1, BATCH1_TS)], wh.schemas.LOAD_LOG)
        assert inc.watermark_value(log) == BATCH1_TS
        assert inc.changed_facts(loaded, BATCH1_TS).count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
