"""Page, url and vector operators on small tables. Pages and urls are made up for the tests."""

import numpy as np
from pyspark.sql import functions as F

from handloom.llm.html_text import Page, kept_blocks, learn_main_blocks, main_text
from handloom.llm.url_filter import judge_urls, split_name
from handloom.llm.vector_dedup import near_duplicate_vectors
from handloom.llm.vector_search import nearest_vectors

STORY = "The river rose again in the night, and by morning the lower fields were under water. "


def page(i, body):
    return (i, f"<html><head><title>River</title></head><body><nav><ul><li><a href='/'>Home</a><li><a href='/n'>News</a></ul></nav>"
               f"<div class='ad'>Buy boats now</div>{body}<footer>&copy; River News</footer></body></html>")


def test_main_text_of_known_and_new_layouts(spark):
    rows = [page(i, f"<article><h1>Flood {i}</h1>" + f"<p>{STORY * (1 + i % 4)}" * (2 + i % 5) + "</article>") for i in range(40)]
    pages = spark.createDataFrame(rows, "page_id int, html string")
    trees = learn_main_blocks(pages, sample=40)
    new = ("<div id='story'><h1>Flood</h1><p>" + STORY * 2 + "A &amp; B.</p>\n<p>Second\n  line <b>here</b>. " + STORY
           + "</p></div><div class='comments'><p>Nice!</p></div><script>var x='</p>';</script>")
    asked = spark.createDataFrame([*rows, page(90, new), (91, None), (92, ""), (93, "<<p")], "page_id int, html string")
    got = {r.page_id: r.t for r in asked.select("page_id", main_text(F.col("html"), trees).alias("t")).collect()}
    for i in range(40):
        assert got[i] == "\n\n".join([f"Flood {i}"] + [(STORY * (1 + i % 4)).strip()] * (2 + i % 5))
    assert got[90] == f"Flood\n\n{STORY * 2}A & B.\n\nSecond line here. {STORY.strip()}"
    assert got[91] == got[92] == ""
    assert learn_main_blocks(pages.limit(0)) is None


def test_pages_without_marked_articles_can_be_learned_from(spark):
    paragraphs = lambda i: f"<h1>Flood {i}</h1>" + f"<p>{STORY * (1 + i % 4)}" * (2 + i % 5)
    rows = [page(i, f"<div>{paragraphs(i)}</div>" + "<article></article>" * (i % 2)) for i in range(60)]
    pages = spark.createDataFrame(rows, "page_id int, html string")
    got = {r.page_id: r.t for r in pages.select("page_id", main_text(F.col("html"), learn_main_blocks(pages)).alias("t")).collect()}
    for i in range(60):
        assert got[i] == "\n\n".join([f"Flood {i}"] + [(STORY * (1 + i % 4)).strip()] * (2 + i % 5))
    blank = spark.createDataFrame([(1, None), (2, ""), (3, "<p> </p>"), (None, "<nav>Home</nav>")], "page_id int, html string")
    assert learn_main_blocks(blank) is None


def test_few_pages_with_an_article_are_enough_to_learn(spark):
    rows = [page(i, f"<div><p>{STORY}</div>" + "<article></article>" * (i % 2)) for i in range(62) if i not in (2, 47)]
    rows += [page(i, f"<article><p>{STORY * 2}</article>") for i in (2, 47)]
    assert learn_main_blocks(spark.createDataFrame(rows, "page_id int, html string"), sample=3) is not None


def test_dropped_blocks_drop_what_they_hold():
    assert kept_blocks([-1, 0, 1, 0, 3], np.array([1.0, -5.0, 2.0, -1.0, 4.0])) == [True, False, False, True, True]
    assert [t for _, t, _ in Page("<p>a<p>b<br>c<div>d</div>e<script><p>x</script>").texts()] == ["a", "b c", "d", "e"]


def test_urls_by_rule_and_by_words(spark):
    assert split_name("cheappills", {"cheap": 5, "pills": 3, "heap": 9}, 100) == ["cheap", "pills"]
    urls = [(1, "http://WWW.Shop.com/en/1?x=/"), (2, "https://cheappills.shop.com/buy/2#a"), (3, "https://shop.com"),
            (4, "no scheme"), (5, None), (6, "http://cheappills.org/buy/9"), (7, "http://river.org/en/3"), (8, "x://river.com/en/3")]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in urls], "page_id int, url string, word string")
    words = spark.createDataFrame([("cheap", 5), ("pills", 3), ("river", 9)], "word string, count bigint")
    rules = [("com/", "allow"), ("cheappills.shop.com/", "block")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, words, rules).collect()}
    assert got == {1: ("www.shop.com", "/en/1", "com/", "allow"), 3: ("shop.com", "", None, "allow"),
                   2: ("cheappills.shop.com", "/buy/2", "cheappills.shop.com/", "block"), 4: ("", "", None, "allow"),
                   5: ("", "", None, "allow"), 6: ("cheappills.org", "/buy/9", None, "block"),
                   7: ("river.org", "/en/3", None, "allow"), 8: ("river.com", "/en/3", "com/", "allow")}
    assert judge_urls(pages.limit(0), words, rules).count() == 0


def vectors():
    random = np.random.default_rng(2)
    unit = lambda x: (x / np.linalg.norm(x, axis=-1, keepdims=True)).astype(np.float32)
    rows = [*unit(random.normal(size=(150, 32)))]
    rows += [*unit(rows[3] + 0.05 * random.normal(size=(40, 32)))] + [rows[5] * 2] * 30
    odd = [None, [0.0] * 32, [float("nan")] * 32, [None] + [1.0] * 31, [float("inf")] * 32, [1.0, 2.0], []]
    return rows, [(i, [float(x) for x in v], 0) for i, v in enumerate(rows)] + [(1000 + i, v, 1) for i, v in enumerate(odd)]


def test_vector_links_match_all_pairs(spark):
    good, rows = vectors()
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, id int")
    unit = np.array(good, np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    group = np.arange(len(unit))
    for _ in range(10):
        group = np.where(near, group, len(unit)).min(axis=1)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(table).collect()}
    want = {i: (near[i].sum() - 1, group[i], group[i] == i) for i in range(len(unit))}
    assert got == want | {1000 + i: (0, 1000 + i, True) for i in range(7)}
    assert near_duplicate_vectors(table.limit(0)).count() == 0


def test_nearest_vectors_match_brute_force(spark):
    good, rows = vectors()
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, id int")
    matrix = np.array(good, np.float64)
    got = {}
    for r in nearest_vectors(table, F.col("vec_id") % 20 == 0, k=20).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert sorted(got) == list(range(0, len(good), 20))
    for query, found in got.items():
        score = (matrix * matrix[query]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(len(good)), -score)) if i != query][:20]
        assert [(n, i) for n, i, _ in sorted(found)] == [(n + 1, i) for n, i in enumerate(order)]
    few = nearest_vectors(table.filter("vec_id < 3"), F.col("vec_id") == 0, k=20)
    assert few.count() == 2 and nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def test_vectors_of_every_length_and_in_double_precision(spark):
    random = np.random.default_rng(8)
    rows = [(i, random.normal(size=8 + i % 3).tolist()) for i in range(90)]
    rows += [(100 + i, [2 * x for x in rows[i][1]]) for i in range(7)] + [(200, [5e-324, 0.0]), (201, [1e-320, 0.0]), (202, [3.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    same = lambda a, b: len(a) == len(b)
    unit = {i: np.array(v) / np.abs(v).max() / np.linalg.norm(np.array(v) / np.abs(v).max()) for i, v in rows}
    links = {i: sum(i != j and same(unit[i], unit[j]) and unit[i] @ unit[j] >= 0.9 for j in unit) for i in unit}
    assert {r.vec_id: r.n_links for r in near_duplicate_vectors(table).collect()} == links
    got = {}
    for r in nearest_vectors(table, F.lit(True), k=3).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    known = dict(rows)
    for i, v in rows:
        others = [j for j, w in rows if j != i and same(v, w)]
        assert got.get(i, []) == sorted(others, key=lambda j: (-np.dot(v, known[j]), j))[:3]


def test_search_through_many_leaves_finds_most_of_the_nearest(spark):
    matrix = np.random.default_rng(3).normal(size=(4000, 48))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(matrix)], "vec_id bigint, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in nearest_vectors(table, F.col("vec_id") % 50 == 0, k=20).collect()}
    want = {(q, int(i)) for q in range(0, 4000, 50)
            for i in [i for i in np.argsort(-(matrix @ matrix[q]), kind="stable") if i != q][:20]}
    assert len(found) == len(want) and len(found & want) >= 0.9 * len(want)
