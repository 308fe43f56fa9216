"""Approximate and learned jobs against exact answers and held-out truth at sf0.01."""

import pytest
from pyspark.sql import functions as F

from handloom.jobs import analytics, history, models
from handloom.plans.report import enrich_facts
from handloom.sources.tables import read_table, read_warehouse
from tests.helpers import data_dir, duck
from tests.test_operators import _union_find


def test_distinct_customers_within_five_percent(spark):
    got = {r.report_period: r.customers_estimate for r in analytics.approx_distinct_customers_by_month(spark, data_dir()).collect()}
    con = duck(data_dir())
    exact = dict(con.execute("SELECT strftime(order_created_date, '%Y-%m'), COUNT(DISTINCT customer_id) FROM f_order "
                             "WHERE order_created_date IS NOT NULL GROUP BY 1").fetchall())
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())


def test_median_days_within_rank_bound(spark):
    rows = analytics.approx_median_completion_by_category(spark, data_dir()).collect()
    enriched = enrich_facts(read_warehouse(spark, data_dir()))
    days = (enriched.filter(F.col("order_completion_date").isNotNull() & F.col("product_type").isNotNull())
            .select("product_type", F.datediff("order_completion_date", "order_created_date").alias("d")).collect())
    by_type = {}
    for r in days:
        by_type.setdefault(r.product_type, []).append(r.d)
    for r in rows:
        values = sorted(by_type[r.product_type])
        n = len(values)
        assert r.n == n
        positions = [i for i, v in enumerate(values) if v == r.approx_median_days]
        assert positions and min(abs(p - n / 2) for p in positions) <= 0.01 * n + 1


def test_top_craftsmen_thresholds(spark):
    got = {r.craftsman_id: r.estimated_rows for r in analytics.approx_top_craftsmen(spark, data_dir()).collect()}
    feed = read_table(spark, data_dir(), "craft_products_orders")
    total = feed.filter(F.col("craftsman_id").isNotNull()).count()
    exact = {r.craftsman_id: r.n for r in feed.groupBy("craftsman_id").agg(F.count("*").alias("n")).collect()}
    for k, n in exact.items():
        if n >= 0.01 * total:
            assert k in got and abs(got[k] - n) <= 0.05 * n
        if n < 0.005 * total:
            assert k not in got


def test_identity_clusters_match_union_find(spark):
    import re
    import unicodedata
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in history.customer_identity_resolution(spark, data_dir()).collect()}
    rows = read_table(spark, data_dir(), "d_customer").collect()
    groups = []
    for r in rows:
        email = (r.customer_email or "").strip().lower()
        name = re.sub(r"\s+", " ", unicodedata.normalize("NFKC", r.customer_name or "").strip()).lower()
        if email:
            groups.append((r.customer_id, "e:" + email))
        if name and r.customer_birthday is not None:
            groups.append((r.customer_id, f"n:{name}|{r.customer_birthday}"))
    labels = _union_find([r.customer_id for r in rows], groups)
    sizes = {}
    for v in labels.values():
        sizes[v] = sizes.get(v, 0) + 1
    assert got == {k: (v, sizes[v]) for k, v in labels.items()}


@pytest.mark.slow
def test_category_model_accuracy_and_case_invariance(spark):
    got = {r.product_id: r.predicted_type for r in models.category_from_description_model(spark, data_dir()).collect()}
    con = duck(data_dir())
    truth = dict(con.execute("SELECT product_id, product_type FROM d_product WHERE product_type IS NOT NULL "
                             "AND product_id % 10 = 0").fetchall())
    assert set(got) == set(truth)
    assert sum(got[k] == v for k, v in truth.items()) >= 0.9 * len(truth)
    from handloom.plans.models import listing_text
    df = spark.createDataFrame([("  Clay MUG ", "Hand MADE"), ("clay mug", "hand made")], "product_name string, product_description string")
    texts = [r.t for r in df.select(listing_text().alias("t")).collect()]
    assert texts[0] == texts[1]
