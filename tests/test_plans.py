"""Plan checks: the core jobs stay in Spark's own operators, and loads are repeatable."""

import pytest
from handloom.plans import warehouse as wh
from handloom.plans.audits import dimension_changes
from handloom.plans.report import customer_report, enrich_facts
from handloom.sources.tables import read_feeds, read_warehouse
from handloom.jobs import analytics
from tests.helpers import data_dir

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [
    lambda s: customer_report(enrich_facts(read_warehouse(s, data_dir()))),
    lambda s: customer_report(enrich_facts(read_warehouse(s, data_dir())), "customer", "all"),
    lambda s: wh.stage_sources(read_feeds(s, data_dir()).orders, read_feeds(s, data_dir()).customers),
    lambda s: analytics.product_category_month_report(s, data_dir()),
    lambda s: analytics.top_craftsmen_by_revenue_month(s, data_dir()),
], ids=["report", "report_all_ties", "staging", "category_report", "top_craftsmen"])
def test_no_cartesian_or_python_in_core_plans(spark, build):
    plan = _plan(build(spark))
    assert not any(op in plan for op in FORBIDDEN), plan


def test_default_report_is_one_aggregation_after_the_star_join(spark):
    plan = _plan(customer_report(enrich_facts(read_warehouse(spark, data_dir()))))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "mode(" in plan and "percentile(" in plan


def test_top_n_limits_rows_before_the_shuffle(spark):
    assert "WindowGroupLimit" in _plan(analytics.top_craftsmen_by_revenue_month(spark, data_dir()))


def test_loading_the_same_batch_twice_changes_nothing(spark):
    feeds = read_feeds(spark, data_dir("sf0.001"))
    start = read_warehouse(spark, data_dir("sf0.001"))
    from datetime import datetime
    ts = datetime(2025, 1, 1, 2, 0)

    def frozen(w):
        return wh.Warehouse(*(t.checkpoint() for t in (w.d_craftsman, w.d_product, w.d_customer, w.f_order)))
    once = frozen(wh.load_warehouse(start, feeds, ts))
    twice = frozen(wh.load_warehouse(once, feeds, ts))
    for name in ("d_craftsman", "d_product", "d_customer", "f_order"):
        assert sorted(tuple(r) for r in getattr(once, name).collect()) == sorted(tuple(r) for r in getattr(twice, name).collect())


def _without_broadcasts(spark, build):
    """The plan for tables too large to send to every task."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        return _plan(build())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_dimension_changes_join_each_dimension_once(spark):
    staged = wh.stage_sources(read_feeds(spark, data_dir()).orders, read_feeds(spark, data_dir()).customers).limit(10).checkpoint()
    dims = {spec.table: getattr(read_warehouse(spark, data_dir()), spec.table) for spec in wh.DIMENSIONS}
    assert _without_broadcasts(spark, lambda: dimension_changes(staged, dims)).count("SortMergeJoin") == 3
