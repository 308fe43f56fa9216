"""Operators against brute-force versions on small rows built here, odd rows included."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from handloom.functions.expressions import age_years, fee_whole, mean_half_up, nulls_last
from handloom.operators.dedupe import pick_one
from handloom.operators.graph import components, connected_components
from handloom.operators.history import scd2_versions
from handloom.operators.keys import equal_groups, ordered_positions
from handloom.operators.sampling import stratified_sample


@pytest.mark.parametrize("partitions", [None, 1, 5])
def test_ordered_positions_match_sorted_order(spark, partitions):
    rnd = random.Random(1)
    rows = [(rnd.choice(["b", "a", None, "c"]), i, rnd.randint(0, 3)) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, i int, g int").repartition(7)
    order = [F.col("k").asc_nulls_last(), F.col("i")]
    got = {r.i: r.pos for r in ordered_positions(df, order, "pos", start=11, partitions=partitions).collect()}
    expected = sorted(rows, key=lambda r: (r[0] is None, r[0] or "", r[1]))
    assert got == {r[1]: n + 11 for n, r in enumerate(expected)}


def test_equal_groups_like_ntile(spark):
    for n in (0, 1, 4, 5, 13, 101):
        df = spark.createDataFrame([(i, (i * 7) % 10) for i in range(n)], "id int, v int")
        got = {r.id: r.g for r in equal_groups(df, [F.col("v").desc(), F.col("id")], 5, "g").collect()}
        ordered = sorted(range(n), key=lambda i: (-((i * 7) % 10), i))
        size, extra = divmod(n, 5)
        expected, pos = {}, 0
        for group in range(1, 6):
            for _ in range(size + (1 if group <= extra else 0)):
                expected[ordered[pos]] = group
                pos += 1
        assert got == expected


def test_pick_one_carries_a_column_of_the_order_once(spark):
    rows = spark.createDataFrame([(1, None, 5), (1, "b", 6), (1, "a", 7), (2, None, 8)], "k INT, v STRING, n INT")
    picked = pick_one(rows, ["k"], nulls_last("v"), ["v", "n"])
    assert sorted(map(tuple, picked.collect())) == [(1, "a", 7), (2, None, 8)]
    plan = picked._jdf.queryExecution().optimizedPlan().toString()
    carried = plan[plan.index("min(struct("):]
    assert carried[:carried.index("\n")].count(", v#") == 1


def test_pick_one_breaks_ties_with_nulls_last(spark):
    df = spark.createDataFrame([(1, 5, None), (1, 5, "b"), (1, 4, "a"), (2, None, "z"), (2, 1, None)],
                               "k int, ts int, v string")
    order = [F.col("ts").isNull(), -F.col("ts"), F.col("v").isNull(), F.col("v")]
    got = {r.k: (r.ts, r.v) for r in pick_one(df, ["k"], order, ["ts", "v"]).collect()}
    assert got == {1: (5, "b"), 2: (1, None)}


def test_exact_half_up_mean_and_fee(spark):
    rows = [(Decimal("0.05"), 1), (Decimal("1.00"), 8), (Decimal("-0.03"), 2), (Decimal("12.50"), 1)]
    df = spark.createDataFrame(rows, "t decimal(25,2), n bigint")
    got = [(r.m, r.f) for r in df.select(mean_half_up("t", "n").alias("m"), fee_whole("t").alias("f")).collect()]
    assert got == [(Decimal("0.05"), 0), (Decimal("0.13"), 0), (Decimal("-0.02"), 0), (Decimal("12.50"), 1)]


def test_age_on_leap_day_birthday(spark):
    df = spark.createDataFrame([("2023-02-28",), ("2023-03-01",)], "d string")
    got = [r.a for r in df.select(age_years(F.lit("2000-02-29").cast("date"), F.col("d").cast("date")).alias("a")).collect()]
    assert got == [22, 23]


def _brute_versions(records):
    out = {}
    for key in {r[0] for r in records if r[0] is not None}:
        rows = sorted({r for r in records if r[0] == key},
                      key=lambda r: (r[1] is None, r[1] or 0, *[(x is None, x or "") for x in r[2:]]))
        versions, prev = [], None
        for r in rows:
            if prev is None or r[2:] != prev[2:]:
                versions.append([r[2:], r[1]])
            prev = r
        for n, (attrs, start) in enumerate(versions):
            end = versions[n + 1][1] if n + 1 < len(versions) else None
            out[(key, n + 1)] = (attrs, start, end, end is None)
    return out


def test_scd2_versions_match_brute_force(spark):
    rnd = random.Random(3)
    base = datetime(2024, 10, 1)
    records = []
    for _ in range(400):
        # one key holds most rows, as a hot craftsman would
        key = rnd.choice([1, 1, 1, 1, 2, 3, None])
        records.append((key, base + timedelta(hours=rnd.randint(0, 60)), rnd.choice(["a", "b", None]),
                        rnd.choice(["x", "x", "y"])))
    df = spark.createDataFrame(records, "k int, ts timestamp_ntz, a string, b string")
    got = {}
    for r in scd2_versions(df, "k", ["a", "b"], "ts").collect():
        got[(r.k, r.version)] = ((r.a, r.b), r.valid_from, r.valid_to, r.is_current)
    assert got == _brute_versions(records)


def _union_find(nodes, groups):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    by_group = {}
    for node, g in groups:
        by_group.setdefault(g, []).append(node)
    for members in by_group.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}


def test_connected_components_match_union_find(spark):
    rnd = random.Random(5)
    nodes = list(range(1, 120))
    groups = [(n, f"g{rnd.randint(0, 60)}") for n in nodes if rnd.random() < 0.7]
    groups += [(n, "hot") for n in nodes[:40]]  # one key shared by a third of the nodes
    chain = [(n, f"c{n // 2}") for n in range(60, 119)]  # a long chain of pairwise links
    memberships = spark.createDataFrame(groups + chain, "node int, grp string")
    labels = connected_components(memberships, "node", "grp", nodes=spark.createDataFrame([(n,) for n in nodes], "node int"))
    got = {r.node: r.label for r in labels.collect()}
    assert got == _union_find(nodes, groups + chain)


def test_stratified_sample_bounds_and_reproducibility(spark):
    rows = [(i, "done" if i % 3 else ("created" if i % 2 else None)) for i in range(20000)] + [(10**6, "rare")]
    df = spark.createDataFrame(rows, "order_id bigint, order_status string")
    first = stratified_sample(df, "order_status", "order_id", 0.01, 42)
    again = stratified_sample(df.repartition(5), "order_status", "order_id", 0.01, 42)
    assert sorted(r.order_id for r in first.collect()) == sorted(r.order_id for r in again.collect())
    counts = {}
    for r in rows:
        counts[r[1]] = counts.get(r[1], 0) + 1
    sampled = {r.order_status: r.n for r in first.groupBy("order_status").agg(F.count("*").alias("n")).collect()}
    for stratum, n in counts.items():
        k = sampled.get(stratum, 0)
        assert k >= 1
        assert 0.01 * n - 4 * (0.01 * n) ** 0.5 - 1 <= k <= 0.01 * n + 4 * (0.01 * n) ** 0.5 + 1
    assert first.count() == first.distinct().count()


def test_a_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(300)] + [(900, 900), (901, None)], "a long, b long")
    assert {(r.node, r.component) for r in components(links, "a", "b").collect()} == {(i, 0) for i in range(301)}
