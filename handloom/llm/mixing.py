"""Mix sources to target weights, with a shuffled order that any run repeats.

The words of each source form one stream, cut into blocks of a fixed length. The mix is a list of
slots dealt over output shards. How many slots of a shard each source gets is drawn from a
multinomial distribution over what the sources still have to give; so shards differ as random
batches do, while the whole mix meets the targets. A source's slots are numbered through, the number
is mapped through a pseudorandom permutation of the source's blocks, and blocks are joined to slots
by that index. Slots beyond the number of blocks start another pass.

Places in a stream are sums within small groups of documents plus an offset per group, so no task
walks through a whole source.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from handloom.llm.tables import in_slices, written
from handloom.llm.words import WORD, utf8

_WORDS = re.compile(WORD.encode())
SLOTS_PER_ROW = 4096
DOCUMENTS_PER_GROUP = 1024


def source_targets(sizes: dict[str | None, int], weights: Sequence[float], share: float,
                   most: float) -> dict[str | None, float]:
    """Words to take from each source: ``share`` of all words, split by weight.

    Sources in code point order, NULL last, take the weights in turn. None gives more than ``most``
    times its size; what it can't give goes to the others by weight until all of it is placed.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, target = share * sum(sizes.values()), set(order), {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in order if s in open_ and weight[s] * unit > most * sizes[s]]
        for s in full or open_:
            target[s] = most * sizes[s] if full else weight[s] * unit
        left -= sum(target[s] for s in full)
        open_ = open_ - set(full) if full else set()
    return target


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray, rounds: int = 6) -> np.ndarray:
    """Where a keyed pseudorandom permutation of 0..size-1 takes each index.

    A Feistel network permutes the next even power of two; values beyond the size go round again.
    """
    bits = np.ceil(np.log2(np.maximum(size, 2)) / 2 + 1e-9).astype(np.uint64)
    mask = (np.uint64(1) << bits) - np.uint64(1)
    value, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        b, m, k = bits[todo], mask[todo], key[todo].astype(np.uint64)
        high, low = value[todo] >> b, value[todo] & m
        for r in range(rounds):
            mixed = (low + k + np.uint64(r + 1)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            high, low = low, high ^ ((mixed >> np.uint64(32)) & m)
        value[todo] = (high << b) | low
        todo = todo[value[todo] >= size[todo]]
    return value.astype(np.int64)


def draw_shards(slots: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Slots of each source (column) in each shard (row); columns add up to ``slots``."""
    random, left, dealt = np.random.default_rng(seed), slots.astype(np.int64), []
    for shard in range(shards):
        room = int(left.sum()) // (shards - shard)
        take = np.zeros(len(left), np.int64)
        while room > take.sum():
            rest = left - take
            take += np.minimum(random.multinomial(room - take.sum(), rest / rest.sum()), rest)
        dealt.append(take)
        left = left - take
    return np.array(dealt).reshape(shards, len(slots))


def unbroken_parts(text: bytes, taken: list[tuple[int, int]]) -> list[bytes]:
    """The parts of a text that hold the ``taken`` words, sorted pairs of first word and number of words."""
    runs: list[list[int]] = []
    for first, words in taken:
        if runs and first <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], first + words)
        else:
            runs.append([first, first + words])
    if runs and runs[0][0] == 0 and runs[0][1] >= len(text.split()):
        return [text]
    places = [word.span() for word in _WORDS.finditer(text)]
    return [text[places[first][0]:places[min(end, len(places)) - 1][1]] for first, end in runs if first < len(places)]


def mix_plan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2, block: int = 64,
             shards: int = 64, seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """Plan the mix. Returns two tables.

    The first has a row per document: id, ``source``, ``size`` in words, ``source_size`` and
    ``target``. The second has a row for each part of a document that the mix takes: id, ``shard``,
    ``round`` (0 for the first pass over the source, 1 for the second), ``first`` word and ``words``.
    NULL and blank texts have size 0 and are never taken; NULL is a source like any other; rows that
    repeat an id count as separate documents in the sizes. The driver holds one number per source
    and shard.
    """
    sized = written(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.coalesce(
        F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("bigint").alias("size")), "document_sizes")
    groups = sized.count() // DOCUMENTS_PER_GROUP + 1
    place = Window.partitionBy("source", "group").orderBy("draw", "id", "size")
    placed = (sized.filter("size > 0").withColumn("draw", F.xxhash64("id", F.lit(seed)))
              .withColumn("group", F.pmod("draw", F.lit(groups)))
              .withColumn("end", F.sum("size").over(place.rowsBetween(Window.unboundedPreceding, 0))))
    placed = written(placed.select("id", "source", "group", "size", (F.col("end") - F.col("size")).alias("start")),
                     "document_places")
    grouped = placed.groupBy("source", "group").agg(F.ceil(F.sum("size") / block).alias("blocks"))
    before = Window.partitionBy("source").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = written(grouped.withColumn("offset", F.coalesce(F.sum("blocks").over(before), F.lit(0))), "group_offsets")

    sizes = {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    blocks = {r["source"]: r["n"] for r in offsets.groupBy("source").agg(F.sum("blocks").alias("n")).collect()}
    targets = source_targets(sizes, weights, share, most)
    sources = sorted(blocks, key=lambda s: (s is None, s or ""))
    slots = np.array([round(targets[s] / sizes[s] * blocks[s]) for s in sources], np.int64)
    dealt = draw_shards(slots, shards, seed)
    starts = np.cumsum(dealt, axis=0) - dealt
    spark = docs.sparkSession
    plan = spark.createDataFrame(
        [(shard, s, blocks[s], int(starts[shard, i]), int(starts[shard, i] + dealt[shard, i]))
         for i, s in enumerate(sources) for shard in range(shards) if dealt[shard, i]],
        "shard int, source string, blocks bigint, begin bigint, stop bigint")

    @F.arrow_udf("bigint")
    def permute(index: pa.Array, size: pa.Array, key: pa.Array) -> pa.Array:
        return pa.array(permuted(index.to_numpy(), size.to_numpy(), key.to_numpy()))

    taken = (plan.withColumn("begin", F.explode(F.sequence("begin", F.col("stop") - 1, F.lit(SLOTS_PER_ROW))))
             .repartition("shard", "source", "begin")
             .withColumn("slot", F.explode(F.sequence("begin", F.least(F.col("begin") + SLOTS_PER_ROW, "stop") - 1)))
             .withColumn("round", F.floor(F.col("slot") / F.col("blocks")).cast("int"))
             .withColumn("key", F.xxhash64("source", "round", F.lit(seed)))
             .select("shard", "source", "round", permute(F.pmod("slot", "blocks"), "blocks", "key").alias("block")))
    parts = (placed.join(offsets,
                         placed["source"].eqNullSafe(offsets["source"]) & (placed["group"] == offsets["group"]))
             .select("id", placed["source"], "start", "size", "offset",
                     F.explode(F.sequence(F.floor(F.col("start") / block),
                                          F.floor((F.col("start") + F.col("size") - 1) / block))).alias("b"))
             .select("id", "source", (F.col("offset") + F.col("b")).alias("block"),
                     F.greatest(F.col("b") * block - F.col("start"), F.lit(0)).alias("first"),
                     F.least((F.col("b") + 1) * block - F.col("start"), "size").alias("last")))
    # The plan looks small to the optimizer because its rows are ranges, so a broadcast is ruled out here.
    pieces = (parts.join(taken.hint("merge"), parts["source"].eqNullSafe(taken["source"]) & (parts["block"] == taken["block"]))
              .select(F.col("id").alias(id_col), "shard", "round", "first", (F.col("last") - F.col("first")).alias("words")))
    known = spark.createDataFrame([(s, sizes[s], float(targets[s])) for s in sizes],
                                  "source string, source_size bigint, target double")
    documents = sized.join(F.broadcast(known), sized["source"].eqNullSafe(known["source"])).select(
        F.col("id").alias(id_col), sized["source"], "size", "source_size", "target")
    return documents, pieces


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", most: float = 2,
                    **settings) -> DataFrame:
    """The mix as documents with the columns of ``docs``.

    Every row holds an unbroken part of a text, as it stands there. A document taken whole keeps its
    text; of one taken in part, each run of neighbouring words that the mix takes is a row of its own.
    The first row of a document keeps its id, further ones get ids beyond the largest id, which
    therefore must be whole numbers. Documents of which nothing is taken and rows without an id go;
    rows that share an id each give the places that the mix takes of any of them.
    """
    _, pieces = mix_plan(docs, id_col, text_col, most=most, **settings)
    parts = pieces.groupBy(F.col(id_col).alias("_id"), F.col("round").alias("_round")).agg(
        F.sort_array(F.collect_list(F.struct("first", "words"))).alias("_parts"))
    low, high = docs.agg(F.min(id_col), F.max(id_col)).first()

    def cut_some(texts: pa.Array, parts: pa.Array) -> pa.Array:
        return pa.array([unbroken_parts(text or b"", [(p["first"], p["words"]) for p in taken])
                         for text, taken in zip(utf8(texts), parts.to_pylist())], pa.list_(pa.binary())).cast(pa.list_(pa.string()))

    @F.arrow_udf("array<string>")
    def cut(texts: pa.Array, parts: pa.Array) -> pa.Array:
        return in_slices(cut_some, texts, parts)

    joined = docs.join(parts, F.col(id_col) == F.col("_id")).withColumn("_cut", cut(F.col(text_col), F.col("_parts")))
    rows = joined.select(*docs.columns, "_round", F.posexplode("_cut").alias("_run", "_text"))
    copy = F.col("_run").cast("bigint") * int(np.ceil(most)) + F.col("_round")
    new = {id_col: F.col(id_col) + copy * ((high or 0) - (low or 0) + 1), text_col: F.col("_text")}
    return rows.select([new.get(c, F.col(c)).alias(c) for c in docs.columns])
