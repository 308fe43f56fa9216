"""Document operators against brute force on small tables. All texts are made up for the tests."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from handloom.llm.language_id import LanguageModel, language_of, learn_languages
from handloom.llm.mixing import mix_plan, mixed_documents, permuted, source_targets, unbroken_parts
from handloom.llm.packing import Encoder, pack_documents
from handloom.llm.simhash_dedup import fingerprint, near_duplicates
from handloom.llm.substring_dedup import repeated_passages, without_passages

# ``id``, ``text_`` and ``size`` clash with names that operators use inside.
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, id string, size int, word string"
EN = "the then other there this with that from were been have which their about would these".split()
DE = "der die und nicht aber schon wenn auch noch über durch zwischen immer gegen unter werden".split()


def documents():
    rnd = random.Random(4)
    rows = []
    for i in range(60):
        words = [rnd.choice(EN if i % 3 else DE) for _ in range(rnd.choice([5, 80, 200]))]
        rows.append((i, " ".join(words), "en" if i % 3 else "de", f"s{i % 4}" if i % 7 else None))
    rows += [(100 + i, rows[1][1], "en", "s1") for i in range(5)]                                    # copies
    rows += [(110 + i, rows[2][1] + f" tail{i}\n" + rows[5][1], "en", "s2") for i in range(4)]       # near copies
    rows += [(120, None, None, None), (121, "", "en", "s1"), (122, " \n\t ", "de", "s2"), (123, "... 12 !!", None, "s3"),
             (124, "same " * 3000, "en", "s0"), (125, "a  double  space\n\n and <|endoftext|>\u00a0x ", "en", "s0")]
    return [(i, t, lang, source, len(t or ""), "x", 1, "y") for i, t, lang, source in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_match_all_pairs(docs, empty):
    prints = {r[0]: fingerprint(r[1].encode() if r[1] else None) for r in documents()}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == {i: (f"{p:016x}", group[i]) for i, p in prints.items()}
    assert near_duplicates(empty).count() == 0


def test_repeated_passages_match_all_windows(docs, empty):
    first = {}
    for i, text, *_ in documents():
        words = (text or "").split()
        for at in range(len(words) - 49):
            key = tuple(words[at:at + 50])
            first[key] = min(first.get(key, i), i)
    starts = repeated_passages(docs.select("doc_id", "text"))
    cut = docs.join(starts, "doc_id", "left").select("doc_id", without_passages(F.col("text"), F.col("starts")).alias("c"))
    got = {r.doc_id: (r.c.n_words, r.c.n_removed, r.c.kept_text) for r in cut.collect()}
    for i, text, *_ in documents():
        words = (text or "").encode().split()
        gone = {at + k for at in range(len(words) - 49)
                if first[tuple(w.decode() for w in words[at:at + 50])] < i for k in range(50)}
        kept = b" ".join(w for at, w in enumerate(words) if at not in gone).decode()
        assert got[i] == (len(words), len(gone), kept), i
    assert repeated_passages(empty).count() == 0


def test_languages_of_held_out_texts(docs, empty):
    model = learn_languages(docs.filter("doc_id < 30"))
    rows = docs.select("doc_id", "lang", language_of(F.col("text"), model).alias("f")).collect()
    assert all(r.f.lang == r.lang for r in rows if 30 <= r.doc_id < 60)
    assert {r.doc_id for r in rows if r.f.lang == "und"} == {120, 121, 122, 123}
    assert not any(r.f.accepted for r in rows if r.f.lang == "und") and all(0 <= r.f.score <= 1 for r in rows)
    nothing = docs.select(language_of(F.col("text"), learn_languages(empty)).alias("f")).select("f.lang").distinct()
    assert [r.lang for r in nothing.collect()] == ["und"]


def test_a_clear_lead_is_accepted_among_many_languages(spark):
    """The same text, winner and runner-up are judged alike when more languages are learned."""
    others = {f"x{i}": b" zq vx jk " for i in range(30)}
    two = LanguageModel({"en": b" the other there with this from ", "x": b" zq vx jk "})
    many = LanguageModel({"en": b" the other there with this from ", **others})
    text = spark.createDataFrame([("the other",)], "text string")
    few, more = (text.select(language_of(F.col("text"), m).alias("f")).first().f for m in (two, many))
    assert few.lang == more.lang == "en" and few.accepted and more.accepted and few.score == more.score


def test_mix_meets_targets_and_repeats(docs, empty):
    assert source_targets({"a": 10, "b": 100, None: 100}, (3, 1, 2), 1.5, 2) == pytest.approx(
        {"a": 20, "b": 295 / 3, None: 590 / 3})
    index = np.arange(1000)
    assert sorted(permuted(index, np.full(1000, 1000), np.full(1000, 5)).tolist()) == index.tolist()
    totals, pieces = mix_plan(docs, block=8)
    taken = {r.doc_id: r.n for r in pieces.groupBy("doc_id").agg(F.sum("words").alias("n")).collect()}
    by = {}
    for r in totals.collect():
        assert taken.get(r.doc_id, 0) <= 2 * r.size
        by.setdefault((r.source, r.target), []).append(taken.get(r.doc_id, 0))
    assert all(abs(sum(n) - target) <= 16 for (_, target), n in by.items())
    again = mix_plan(docs.repartition(5), block=8)[1]
    assert sorted(map(str, again.collect())) == sorted(map(str, pieces.collect()))
    assert mix_plan(empty)[1].count() == 0


def test_mixed_documents_are_unbroken_parts(docs, empty):
    assert unbroken_parts(b" a b\tc\n d e ", [(0, 1), (2, 1), (3, 9)]) == [b"a", b"c\n d e"]
    assert unbroken_parts(b" a b ", [(0, 1), (1, 1)]) == [b" a b "] and unbroken_parts(b"", [(0, 3)]) == [b""]
    one = docs.filter("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).withColumn("round", F.lit(0))
    texts = {r.text for r in one.collect() if r.text}
    got = mixed_documents(one, block=8).collect()
    assert len({r.doc_id for r in got}) == len(got) > 0
    assert all(any(r.text in text for text in texts) for r in got)
    taken = mix_plan(one, block=8)[1].agg(F.sum("words")).first()[0]
    assert sum(len(r.text.encode().split()) for r in got) == taken
    assert mixed_documents(empty).count() == 0


def test_packing_places_every_token_once(docs, empty):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    encode = Encoder(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    ids = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for i, t, *_ in documents()}
    for i, text, *_ in documents():
        assert encode(text or "") == ids[i][:-1].tobytes()
    for text in ("<|endoftext|>", "two  <|endoftext|><|endoftext|>  more \n", "a <|endoftext| > b"):
        assert encode(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    documents_, sequences = {}, {}
    for r in pack_documents(docs, length=64).collect():
        assert zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes()) == r.ids_crc32
        assert r.doc_tokens == len(ids[r.doc_id])
        documents_.setdefault(r.doc_id, []).append((r.start, r.length))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in [*documents_.values(), *sequences.values()]:
        parts.sort()
        assert all(at + n == following for (at, n), (following, _) in zip(parts, parts[1:])) and parts[0][0] == 0
    assert {i: sum(n for _, n in p) for i, p in documents_.items()} == {i: len(x) for i, x in ids.items()}
    assert sorted(sum(n for _, n in p) for p in sequences.values())[1] == 64
    assert pack_documents(empty).count() == 0


def test_packing_finds_neighbours_in_a_large_table(spark):
    rnd = random.Random(6)
    pairs = []
    for _ in range(4500):
        words = ["".join(rnd.choices("bcdfghklmnprstvw", k=5)) for _ in range(12)]
        pairs.append([" ".join(rnd.sample(words, 12)) for _ in range(2)])
    texts = spark.createDataFrame([(i + 4500 * k, pair[k]) for i, pair in enumerate(pairs) for k in range(2)],
                                  "doc_id bigint, text string")
    sequences = {}
    for r in pack_documents(texts, length=256).collect():
        sequences.setdefault(r.doc_id, set()).add(r.sequence_id)
    assert len(sequences) == 9000
    assert sum(bool(sequences[i] & sequences[i + 4500]) for i in range(4500)) > 0.5 * 4500


def test_pipeline_stages_keep_clean_documents(spark, docs, empty):
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = corpus_pipeline.written(stage(spark, left, ""), name)
        assert left.columns == docs.columns
        assert left.count() == left.select("doc_id").distinct().count() > 0
        if name != "source_mix":
            assert {r.doc_id for r in left.collect()} >= {1, 2, 4}, name
    assert corpus_pipeline.STAGES[-1][1](spark, left, "").count() >= left.count()
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, "").count() == 0
