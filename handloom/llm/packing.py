"""Pack documents into training sequences, next to documents that share their vocabulary.

A document longer than a sequence fills whole sequences by itself. What is left of each document is
packed by lexical retrieval: documents with like vocabulary are dealt to the same shard, each shard
builds a BM25 inverted index over its remainders, and each seed document takes the best-scoring unused
neighbours until its sequence is full. The last neighbour is cut to fit and its rest stays in the
index, so only the last sequence of a shard is padded. A shard holds a bounded number of remainders,
each shorter than a sequence.

Shards are the leaves of a tree. Each split cuts the documents where their weighted terms differ most,
so neighbours stay together however many documents there are. The upper splits are learned from a
sample that grows with the table and deal the documents to groups; a task holds a group and learns the
lower ones from all of it. Rarity of terms and the mean length are those of the whole table.
"""

from __future__ import annotations

import base64
import json
import os
import re
import struct
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from handloom.llm.tables import sliced, written

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_ID = 0
DOCUMENTS_PER_SHARD = 1000
DOCUMENTS_PER_GROUP = 8000
SAMPLED_PER_GROUP = 64
SKETCH = 256
REMEMBERED_PIECES, REMEMBERED_LENGTH = 1 << 16, 64
_BORDER = re.compile(r" (?=\S)")


class Encoder:
    """Token ids of texts, as little-endian unsigned 32-bit integers.

    No token holds a space that follows another character, so texts can be cut before every space
    that comes before a visible character. Common pieces are encoded once and remembered.

    Tokens that the vocabulary adds by name, such as the end of a text, are single ids wherever their
    name stands. They are read from the ``.json`` file beside the ranks, if there is one.
    """

    def __init__(self, ranks_path: str):
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokenizer = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, bytes] = {}
        self.added: dict[str, bytes] = {}
        if os.path.exists(described := os.path.splitext(ranks_path)[0] + ".json"):
            with open(described, encoding="utf-8") as file:
                self.added = {t["content"]: np.array([t["id"]], "<u4").tobytes() for t in json.load(file)["added_tokens"]}
        self.names = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")")

    def _encode(self, text: str) -> bytes:
        ids = self.tokenizer.encode_ordinary(text)
        return struct.pack(f"<{len(ids)}I", *ids)

    def _learn(self, piece: str) -> bytes:
        ids = self._encode(" " + piece)
        if len(piece) <= REMEMBERED_LENGTH and len(self.known) < REMEMBERED_PIECES:
            self.known[piece] = ids
        return ids

    def __call__(self, text: str) -> bytes:
        if any(name in text for name in self.added):
            return b"".join(self.added.get(part) or self._plain(part) for part in self.names.split(text))
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        first, *pieces = text.split(" ")
        ids = [*map(self.known.get, pieces)]
        if None in ids:
            if any(not p or p[0].isspace() for p, known in zip(pieces, ids) if known is None):
                first, *pieces = _BORDER.split(text)
                ids = [*map(self.known.get, pieces)]
            ids = [known or self._learn(p) for p, known in zip(pieces, ids)]
        return self._encode(first) + b"".join(ids)


_encoders: dict[str, Encoder] = {}


def _tokenize(batches: Iterator[pa.RecordBatch], ranks_path: str, length: int) -> Iterator[pa.RecordBatch]:
    """Per document: checksums of the sequences it fills alone, and the ids that are left."""
    encode = _encoders.get(ranks_path) or _encoders.setdefault(ranks_path, Encoder(ranks_path))
    width, end = 4 * length, np.array([END_ID], "<u4").tobytes()
    for batch in chain.from_iterable(map(sliced, batches)):
        full, rest = [], []
        for text in batch.column(1).to_pylist():
            ids = encode(text or "") + end
            cut = len(ids) // width * width
            full.append([zlib.crc32(ids[at:at + width]) for at in range(0, cut, width)])
            rest.append(ids[cut:])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(full, pa.list_(pa.int64())),
                                          pa.array(rest, pa.binary())], names=["id", "full", "rest"])


def _distinct_terms(documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each term of each document once: term, document and how often; ordered by term."""
    owner = np.repeat(np.arange(len(documents)), [len(d) for d in documents])
    ids = np.concatenate([np.zeros(0, np.int64), *documents]).astype(np.int64)
    pairs, count = np.unique(ids * max(len(documents), 1) + owner, return_counts=True)
    return *np.divmod(pairs, max(len(documents), 1)), count


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many remainders hold each term, and how often it occurs in them."""
    held, uses = np.zeros(0), np.zeros(0)
    for batch in chain.from_iterable(map(sliced, batches)):
        term, _, count = _distinct_terms([np.frombuffer(r, "<u4") for r in batch.column(0).to_pylist()])
        size = max(len(held), int(term.max(initial=-1)) + 1)
        held, uses = (np.pad(old, (0, size - len(old))) + np.bincount(term, weights, size)
                      for old, weights in ((held, None), (uses, count)))
    term = np.flatnonzero(held)
    yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(held[term].astype(np.int64)),
                                      pa.array(uses[term].astype(np.int64))], names=["term", "held", "uses"])


class Terms:
    """Rarity of each term and the mean length, over all remainders that hold anything."""

    def __init__(self, documents: int, term: np.ndarray, held: np.ndarray, uses: np.ndarray):
        self.rarity = np.zeros(int(term.max(initial=-1)) + 1)
        self.rarity[term] = np.log1p((documents - held + 0.5) / (held + 0.5))
        self.mean_length = uses.sum() / max(documents, 1)

    def weights(self, documents: list[np.ndarray], k1: float = 1.2, b: float = 0.75):
        """The BM25 weight of each term in each document: term, document, weight; ordered by term."""
        term, owner, count = _distinct_terms(documents)
        lengths = np.array([len(d) for d in documents])[owner]
        return term, owner, self.rarity[term] * count * (k1 + 1) / (
            count + k1 * (1 - b + b * lengths / self.mean_length))

    def sketches(self, documents: list[np.ndarray]) -> np.ndarray:
        """Weights summed with random signs into SKETCH numbers a document, scaled to length 1."""
        term, owner, weight = self.weights(documents)
        mixed = (term.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        sign = np.where(mixed >> np.uint64(63), weight, -weight)
        place = owner * SKETCH + ((mixed >> np.uint64(40)) % np.uint64(SKETCH)).astype(np.int64)
        sums = np.bincount(place, sign, len(documents) * SKETCH).reshape(-1, SKETCH).astype(np.float32)
        return sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)


def _along(sketches: np.ndarray, salt: np.ndarray, direction: np.ndarray, node: int) -> np.ndarray:
    """Places along a direction; a tiny part drawn from ``salt`` lets a split fall between copies."""
    drawn = (salt ^ np.uint64(node)) * np.uint64(0x94D049BB133111EB)
    drawn = (drawn ^ (drawn >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return sketches @ direction.astype(np.float64) + (drawn >> np.uint64(11)) * (1e-6 / (1 << 53))


def learn_splits(sketches: np.ndarray, salt: np.ndarray, leaves: int):
    """Cut documents into ``leaves`` parts of equal size, each time along their main direction.

    Returns the splits (node -> direction, border, leaves on the lower side) and each
    document's leaf. The children of a node are 2 * node and 2 * node + 1.
    """
    splits, leaf = {}, np.zeros(len(sketches), np.int64)
    waiting = [(1, np.arange(len(sketches)), leaves, 0)]
    while waiting:
        node, own, parts, first = waiting.pop()
        if parts == 1 or not len(own):
            leaf[own] = first
            continue
        centred = sketches[own] - sketches[own].mean(axis=0)
        direction = np.linalg.eigh(centred.T @ centred)[1][:, -1]
        places, lower = _along(sketches[own], salt[own], direction, node), parts // 2
        cut = len(own) * lower // parts
        order = np.argsort(places, kind="stable")
        splits[node] = direction, places[order[cut]], lower
        waiting += [(2 * node, own[order[:cut]], lower, first), (2 * node + 1, own[order[cut:]], parts - lower, first + lower)]
    return splits, leaf


def find_leaves(splits: dict, sketches: np.ndarray, salt: np.ndarray) -> np.ndarray:
    """The leaf of each document under learned splits."""
    leaf = np.zeros(len(sketches), np.int64)
    waiting = [(1, np.arange(len(sketches)), 0)]
    while waiting:
        node, own, first = waiting.pop()
        if node not in splits or not len(own):
            leaf[own] = first
            continue
        direction, border, lower = splits[node]
        above = _along(sketches[own], salt[own], direction, node) >= border
        waiting += [(2 * node, own[~above], first), (2 * node + 1, own[above], first + lower)]
    return leaf


class InvertedIndex:
    """BM25 over the token ids of some documents."""

    def __init__(self, documents: list[np.ndarray], terms: Terms):
        self.documents = len(documents)
        term, owner, weight = terms.weights(documents)
        self.terms, begin = np.unique(term, return_index=True)
        self.owners, self.weights = np.split(owner, begin[1:]), np.split(weight, begin[1:])

    def scores(self, query: np.ndarray) -> np.ndarray:
        """The BM25 score of every document for the distinct terms of ``query``."""
        at = np.searchsorted(self.terms, np.unique(query)).tolist()
        owners, weights = (np.concatenate([lists[i] for i in at]) for lists in (self.owners, self.weights))
        return np.bincount(owners, weights, self.documents)


def pack_remainders(remainders: list[np.ndarray], length: int, terms: Terms) -> list[list[tuple[int, int, int]]]:
    """Sequences of (document, first id, ids), each started by a seed and filled with neighbours.

    Every remainder holds 1 to ``length`` ids. Longest documents are seeds first, so short ones are
    left to fill gaps; ties go to the earlier document.
    """
    index = InvertedIndex(remainders, terms)
    size = np.array([len(r) for r in remainders])
    used, packed = np.zeros(len(size), np.int64), []
    for seed in np.argsort(-size, kind="stable").tolist():
        if used[seed] == size[seed]:
            continue
        sequence, room, scores, best = [], length, None, seed
        while room:
            take = min(room, int(size[best] - used[best]))
            sequence.append((best, int(used[best]), take))
            used[best] += take
            room -= take
            if room:
                if scores is None:
                    scores = index.scores(remainders[seed])
                    scores[used == size] = -1
                scores[best] = -1
                best = int(scores.argmax())
                if scores[best] < 0:
                    break
        packed.append(sequence)
    return packed


def _pack_group(group: pa.Table, length: int, terms: Terms) -> pa.Table:
    group = group.sort_by([("id", "ascending"), ("rest", "ascending")])
    rests = group["rest"].to_pylist()
    alone = [len(f) * length for f in group["full"].to_pylist()]
    total = [a + len(r) // 4 for a, r in zip(alone, rests)]
    rows, sequence = [], (group["group"][0].as_py() << 32) - 1
    for doc, sums in enumerate(group["full"].to_pylist()):
        for k, crc in enumerate(sums):
            sequence += 1
            rows.append((doc, k * length, length, crc, total[doc], sequence, 0))
    left = np.array([doc for doc, rest in enumerate(rests) if rest], np.int64)
    remainders = [np.frombuffer(rests[doc], "<u4") for doc in left]
    shards = -(-len(left) // DOCUMENTS_PER_SHARD)
    salt = group["salt"].to_numpy().view(np.uint64)[left]
    shard = learn_splits(terms.sketches(remainders), salt, shards)[1] if shards > 1 else np.zeros(len(left), np.int64)
    for own in (np.flatnonzero(shard == k) for k in range(shards)):
        for parts in pack_remainders([remainders[i] for i in own], length, terms):
            sequence, offset = sequence + 1, 0
            for part, first, n in parts:
                doc = int(left[own[part]])
                crc = zlib.crc32(rests[doc][4 * first:4 * (first + n)])
                rows.append((doc, alone[doc] + first, n, crc, total[doc], sequence, offset))
                offset += n
    doc, *numbers = zip(*rows)
    names = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    return pa.table([group["id"].combine_chunks().take(pa.array(doc)), *(pa.array(n, pa.int64()) for n in numbers)],
                    names=["id", *names])


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 1024,
                   ranks_path: str | None = None) -> DataFrame:
    """Place every token of every document in exactly one sequence of at most ``length`` tokens.

    Each text is followed by id 0, so NULL and empty texts are one token. Returns a row per piece:
    id, ``start`` (ids of the document before it), ``length``, ``ids_crc32``, ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence. ``ranks_path`` is a byte-level vocabulary as
    ranks, by default ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names. Rows that
    repeat an id are packed as separate documents.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    tokens = written(texts.mapInArrow(lambda b: _tokenize(b, path, length), f"id {id_type}, full array<bigint>, rest binary"),
                     "tokens").withColumn("salt", F.xxhash64("id", "rest"))
    left = tokens.filter("length(rest) > 0")
    documents = left.count()
    counts = (left.select("rest").mapInArrow(_count_terms, "term bigint, held bigint, uses bigint")
              .groupBy("term").agg(F.sum("held").alias("held"), F.sum("uses").alias("uses")).toArrow())
    terms = Terms(documents, *(counts[c].to_numpy() for c in ("term", "held", "uses")))
    groups, splits = documents // DOCUMENTS_PER_GROUP + 1, {}

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(map(sliced, batches)):
            sketches = terms.sketches([np.frombuffer(r, "<u4") for r in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([s.tobytes() for s in sketches], pa.binary())],
                                             names=["salt", "sketch"])

    if groups > 1:
        share = int(groups * SAMPLED_PER_GROUP / documents * (1 << 20))
        sample = (left.filter(F.pmod(F.xxhash64("salt"), F.lit(1 << 20)) < share).select("salt", "rest")
                  .mapInArrow(sketch, "salt bigint, sketch binary").toArrow().sort_by("salt"))
        splits, _ = learn_splits(np.frombuffer(b"".join(sample["sketch"].to_pylist()), np.float32).reshape(-1, SKETCH),
                                 sample["salt"].to_numpy().view(np.uint64), groups)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(map(sliced, batches)):
            salt = batch.column(3).to_numpy().view(np.uint64)
            sketches = terms.sketches([np.frombuffer(r, "<u4") for r in batch.column(2).to_pylist()])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(find_leaves(splits, sketches, salt))],
                                             names=["id", "full", "rest", "salt", "group"])

    columns = f"id {id_type}, full array<bigint>, rest binary, salt bigint, group bigint"
    dealt = tokens.mapInArrow(deal, columns) if splits else tokens.withColumn("group", F.lit(0).cast("bigint"))
    return dealt.groupBy("group").applyInArrow(
        lambda group: _pack_group(group, length, terms),
        f"id {id_type}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, "
        "offset bigint").withColumnRenamed("id", id_col)
