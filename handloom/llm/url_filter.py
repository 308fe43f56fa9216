"""Judge urls by rules and, where none fits, by the words in their host and path.

Host names run words together. A unigram model over a vocabulary splits each name into its most
likely words (Viterbi). A multinomial naive Bayes model over these words and the tokens of the path
learns from the urls that rules decide and judges the others.

Names and path shapes are few beside urls, so words are looked up and scored once per distinct host
and path shape; the vocabulary and the model stay distributed tables.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from handloom.llm.tables import written

LONGEST_WORD = 24
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, question mark or hash; A-Z lower-cased."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_of(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, or NULL. A rule covers its host and all subdomains."""
    found = F.lit(None).cast("string")
    for rule in sorted({rule for rule, _ in rules}, key=lambda r: (len(r), r)):
        name, slash, rest = rule.partition("/")
        fits = (F.concat(F.lit("."), host).endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def split_name(name: str, counts: dict[str, int], total: int) -> list[str]:
    """The most likely words of a name; unknown words cost ten times more for each letter."""
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        best.append(max((best[start][0] + math.log10(counts.get(name[start:end], 0) / total
                                                     if name[start:end] in counts else 10.0 ** (start - end) / total),
                         start) for start in range(max(0, end - LONGEST_WORD), end)))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1]:end])
        end = best[end][1]
    return words[::-1]


def segmented(names: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Split each distinct ``name`` into ``words``, given a table of ``word`` and its ``count``."""
    total = vocabulary.agg(F.sum("count")).first()[0] or 1
    at = F.explode(F.sequence(F.lit(1), F.length("name"))).alias("at")
    inside = names.select("name", at).select("name", F.explode(F.transform(
        F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), F.length("name") - F.col("at") + 1)),
        lambda n: F.substring(F.col("name"), F.col("at"), n))).alias("word")).distinct()
    known = inside.join(vocabulary, "word").groupBy("name").agg(
        F.collect_list("word").alias("known"), F.collect_list("count").alias("counts"))

    @F.arrow_udf("array<string>")
    def split(names: pa.Array, known: pa.Array, counts: pa.Array) -> pa.Array:
        return pa.array([split_name(n, dict(zip(k or [], c or [])), total)
                         for n, k, c in zip(names.to_pylist(), known.to_pylist(), counts.to_pylist())],
                        pa.list_(pa.string()))
    return names.join(known, "name", "left").select("name", split("name", "known", "counts").alias("words"))


def judge_urls(pages: DataFrame, vocabulary: DataFrame, rules: Sequence[tuple[str, str]], id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """Judge every url; ``rules`` are pairs of a rule and ``allow`` or ``block``.

    Returns a row per input row: the id, ``host``, ``path``, the ``rule`` that fits (or NULL), the
    ``verdict`` and ``log_odds`` of blocking by the words alone. NULL urls and those without ``://``
    have an empty host and path. Odds of exactly one, as without any url to learn from, allow.
    ``vocabulary`` holds words and their counts, each word once.
    """
    host, path = host_of(F.col(url_col)), path_of(F.col(url_col))
    shape = F.regexp_replace(F.translate(path, _UPPER, _LOWER), r"\d+", "0")
    urls = written(pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"), shape.alias("shape"),
                                rule_of(host, path, rules).alias("rule")), "urls")
    verdicts = dict(rules)
    given = F.col("rule").isin([rule for rule, verdict in rules if verdict == "block"])
    learned = urls.filter("rule IS NOT NULL")

    def seen(kind: str) -> DataFrame:
        told = learned.groupBy(F.col(kind).alias("text")).agg(F.count_if(given).alias("block"), F.count_if(~given).alias("allow"))
        return urls.select(F.col(kind).alias("text")).distinct().join(told, "text", "left").select(
            F.lit(kind).alias("kind"), "text", F.coalesce("block", F.lit(0)).alias("block"),
            F.coalesce("allow", F.lit(0)).alias("allow"))

    texts = written(seen("host").unionByName(seen("shape")), "url_texts")
    parts = texts.select("*", F.explode(F.split("text", r"[^\p{L}\p{N}]+")).alias("name")).filter("name <> ''")
    hosts = parts.filter("kind = 'host'")
    words = hosts.join(segmented(hosts.select("name").distinct(), vocabulary), "name").withColumn("token", F.explode("words"))
    columns = ["kind", "text", "block", "allow", "token"]
    tokens = written(words.select(columns).unionByName(parts.filter("kind = 'shape'").withColumn("token", F.col("name"))
                                                       .select(columns)), "url_tokens")
    model = written(tokens.groupBy("kind", "token").agg(F.sum("block").alias("in_block"), F.sum("allow").alias("in_allow"))
                    .filter("in_block + in_allow > 0"), "url_model")
    size, blocked, allowed = (x or 0 for x in model.agg(F.count(F.lit(1)), F.sum("in_block"), F.sum("in_allow")).first())
    block_urls, allow_urls = learned.agg(F.count_if(given), F.count_if(~given)).first()
    smooth = lambda column, all_: F.log((F.coalesce(column, F.lit(0)) + 1) / F.lit(float(all_ + size + 1)))
    odds = (tokens.join(model, ["kind", "token"], "left").groupBy("kind", "text")
            .agg(F.sum(smooth("in_block", blocked) - smooth("in_allow", allowed)).alias("odds")))
    odds = written(odds, "url_odds")
    by_host = odds.filter("kind = 'host'").select(F.col("text").alias("host"), F.col("odds").alias("host_odds"))
    by_shape = odds.filter("kind = 'shape'").select(F.col("text").alias("shape"), F.col("odds").alias("shape_odds"))
    prior = math.log((block_urls + 1) / (allow_urls + 1))
    ruled = F.create_map(*[F.lit(x) for pair in verdicts.items() for x in pair])[F.col("rule")] if rules else F.lit(None)
    judged = urls.join(by_host, "host", "left").join(by_shape, "shape", "left").withColumn(
        "log_odds", F.lit(prior) + F.coalesce("host_odds", F.lit(0.0)) + F.coalesce("shape_odds", F.lit(0.0)))
    return judged.select(F.col("id").alias(id_col), "host", "path", "rule", F.coalesce(
        ruled, F.when(F.col("log_odds") > 0, "block").otherwise("allow")).alias("verdict"), "log_odds")


def title_words(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Words of all page titles and how often each occurs: the words that sites are named after."""
    title = F.lower(F.regexp_extract(F.col(html_col), r"(?is)<title[^>]*>(.*?)</title", 1))
    words = pages.select(F.explode(F.regexp_extract_all(title, F.lit(r"\p{L}+"), F.lit(0))).alias("word"))
    return words.groupBy("word").count()
