"""Conversation repair and hard negatives against brute force, on rows made up for the test."""

import functools
import hashlib
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from handloom.llm import conversation_repair as CR
from handloom.llm import hard_negatives as HN

NEXT = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}


def _cheapest(rows):
    """Try all edits of one conversation: (cost, audit, repaired lines) and the number of each fault."""
    seen, faults = set(), []
    for _, role, text in rows:
        blank, known = not re.search(r"[^\x20\x09-\x0D]", text), (role, text) in seen
        seen.add((role, text))
        cut = not blank and re.search(r"[.!?][\x20\x09-\x0D]*\Z", text) is None
        faults.append("blank" if blank else "duplicate" if known else "truncated" if cut else "")

    @functools.cache
    def go(at, state, inserted):
        ways = [(0, "", ())] if at == len(rows) and state in (0, 3) else []

        def add(price, letter, rest, line=()):
            if rest:
                ways.append((rest[0] + price, letter + rest[1], line + rest[2]))
        for role in ("user", "assistant"):
            if inserted < 2 and role[0] in NEXT[state]:
                add(2, "I", go(at, NEXT[state][role[0]], inserted + 1), (f"{role}:",))
        if at < len(rows):
            _, role, text = rows[at]
            add(3, "D", go(at + 1, state, 0))
            if faults[at] not in ("blank", "duplicate"):
                more = faults[at] == "truncated"
                for letter, new, price in (("K", role, 0), ("R", "user", 2), ("R", "assistant", 2)):
                    if new[:1] in NEXT[state]:
                        add(price + more, letter, go(at + 1, NEXT[state][new[:1]], 0), (f"{new}:{text}",))
        return min(ways) if ways else None

    cost, audit, lines = go(0, 0, 0)
    return cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest(), [
        faults.count(f) for f in ("blank", "duplicate", "truncated")]


def _made_up_conversations():
    random = np.random.default_rng(4)
    roles, texts = ["user", "assistant", "system", "tool", "", None], ["Hi.", "Hi.", "What", "Yes!\n", " ", "", None, "ü?"]
    rows = []
    for conversation in range(60):
        for turn in range(int(random.integers(1, 9))):
            role = roles[turn % 2] if random.random() < 0.7 else roles[random.integers(6)]
            text = f"Made-up line {turn}." if random.random() < 0.5 else texts[random.integers(8)]
            rows += [(conversation, None if random.random() < 0.05 else turn, role, text)] * int(random.integers(1, 3) // 2 + 1)
    return rows + [(None, 1, "user", "lost")]


@pytest.mark.parametrize("stretch", [1024, 2])
def test_repairs_are_the_cheapest(spark, stretch, monkeypatch):
    # With two rows to a stretch, most conversations are joined from several.
    monkeypatch.setattr(CR, "STRETCH", stretch)
    rows = _made_up_conversations()
    frame = spark.createDataFrame(rows, "conv_id BIGINT, turn INT, role STRING, text STRING").withColumn("audit", F.lit("other"))
    everyone = spark.createDataFrame([(i,) for i in range(61)], "conv_id BIGINT")
    got = {r.conv_id: r for r in CR.repair_conversations(frame, conversations=everyone).collect()}
    assert set(got) == set(range(61))
    for conversation in range(61):
        own = [(t, " " if r is None else r, " " if x is None else x) for c, t, r, x in rows if c == conversation]
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.sha256(r[2].encode()).digest()))
        cost, audit, sha, faults = _cheapest(own)
        turns = [t for t, _, _ in own if t is not None]
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))
        gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
        assert tuple(got[conversation]) == (conversation, gaps, *faults, illegal, cost, audit, sha)


def test_no_conversations(spark):
    assert CR.repair_conversations(spark.createDataFrame([], "conv_id BIGINT, turn INT, role STRING, text STRING")).count() == 0


def test_all_anchors_meet_all_rows_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(HN, "SHARD_ROWS", 50)
    monkeypatch.setattr(HN, "ANCHOR_ROWS", 5)
    frame = spark.createDataFrame([(i, i % 2, [1.0 + i % 2]) for i in range(200)], "id BIGINT, label INT, v ARRAY<DOUBLE>")
    # Small groups would otherwise share a task.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = HN.hard_negatives(frame, F.col("id") % 10 == 1, F.col("label"), "id", "v").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sorted((r.anchor_id, r.positive_id, r.rank, r.negative_id) for r in found) == [
        (anchor, positive, rank, 2 * rank - 2) for anchor in range(1, 200, 10)
        for positive in [i for i in range(1, 13, 2) if i != anchor][:5] for rank in range(1, 11)]


@pytest.mark.parametrize("shard", [8192, 50])
def test_negatives_match_a_full_scan(spark, shard, monkeypatch):
    monkeypatch.setattr(HN, "SHARD_ROWS", shard)
    monkeypatch.setattr(HN, "FIRST_READ", 2)
    random = np.random.default_rng(6)
    # Few directions far apart, so that the search can stop early; ties and repeated vectors are common.
    centres = random.normal(size=(12, 6))
    rows = [(i, int(i % 4), (np.round(centres[i % 12] + random.normal(size=6) * 0.05, 2)).tolist()) for i in range(300)]
    odd = [(400, 1, None), (500, None, [1.0] * 6), (600, 1, [None] * 6), (700, 1, [float("nan")] * 6), (800, 1, [float("inf")] * 6),
           (900, 2, [0.0] * 6), (901, 2, [1.0, 2.0]), (rows[0])]
    frame = spark.createDataFrame(rows + odd, "id BIGINT, label INT, v ARRAY<DOUBLE>").withColumn("vec", F.lit("other"))
    got = sorted(tuple(r) for r in HN.hard_negatives(frame, F.col("id") % 20 == 0, F.col("label"), "id", "v").collect())
    usable = {i: (label, np.floor(256 * np.array(v + [0.0] * (6 - len(v)))).astype(int)) for i, label, v in rows + odd[-3:-1]}
    want = []
    for anchor in (i for i in usable if i % 20 == 0):
        label, vector = usable[anchor]
        best = sorted((-int(v @ vector), i, other == label) for i, (other, v) in usable.items() if i != anchor)
        for score, positive, _ in [b for b in best if b[2]][:5]:
            inside = [(i, -s) for s, i, same in best if not same and 30 * -score <= 100 * -s <= 90 * -score][:10]
            want += [(anchor, positive, rank, i, -score, s) for rank, (i, s) in enumerate(inside, 1)]
    assert got == sorted(want) and len(want) > 100


def test_rows_with_large_components_take_part(spark):
    # Components whose squares need up to 26 decimal digits, while every score asked for fits in 64 bits.
    random = np.random.default_rng(8)
    rows = [(i, i % 2, (random.random(4) * 10.0 ** (i % 7)).tolist()) for i in range(1, 60)] + [(0, 0, [0.5, 0.25, 0.125, 1.0])]
    rows += [(60, 0, [5e9, 1e8, 0.0, 3e9]), (61, 1, [3e9, 1e9, 1e7, 1e9])]
    frame = spark.createDataFrame(rows, "id BIGINT, label INT, v ARRAY<DOUBLE>")
    got = sorted(tuple(r) for r in HN.hard_negatives(frame, F.col("id") == 0, F.col("label"), "id", "v").collect())
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in rows}
    scores = sorted((-sum(a * b for a, b in zip(whole[0][1], v)), i, label == 0) for i, (label, v) in whole.items() if i)
    want = []
    for score, positive, _ in [s for s in scores if s[2]][:5]:
        inside = [(i, -s) for s, i, same in scores if not same and 30 * -score <= 100 * -s <= 90 * -score][:10]
        want += [(0, positive, rank, i, -score, s) for rank, (i, s) in enumerate(inside, 1)]
    assert got == sorted(want) and got[-1][1:4] == (60, 1, 61)


def test_search_stops_before_reading_all_rows():
    random = np.random.default_rng(7)
    vectors = np.concatenate([random.integers(-5, 5, (5000, 4)), random.integers(200, 256, (30, 4))])
    lists = HN.SortedLists(np.arange(len(vectors)), np.zeros(len(vectors)), vectors)
    read, score = [], lists.scores
    lists.scores = lambda anchor, rows: read.append(len(rows)) or score(anchor, rows)
    (ids, scores), = lists.search(np.array([200, 210, 220, 230]), np.ones(len(vectors), bool), [(-10**9, 10**9)], 10)
    assert ids.tolist() == np.argsort(-(vectors @ [200, 210, 220, 230]), kind="stable")[:10].tolist()
    assert sum(read) < len(vectors) / 10
