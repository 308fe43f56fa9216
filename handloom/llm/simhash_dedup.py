"""Near-duplicate documents by SimHash, matched with meet-in-the-middle ball hashing.

Each document gets a 64-bit fingerprint: a bit is 1 if it is set in more than half of the hashes of
the document's word shingles. Two fingerprints link when few bits differ. To find such pairs, every
fingerprint emits all variants within half the allowed distance, and two fingerprints that are close
enough share a variant. An odd distance leaves one differing bit over; it is absorbed by leaving out
each third of the bits in turn. For a distance of 3 that is 131 variants per fingerprint. Rows are
shuffled on the variant, and the real distance of fingerprints that meet is checked.

Equal fingerprints are one row before any variant is made, so copies cost nothing. Where many
fingerprints meet in one variant, they are tied into a tree of verified links and not into pairs,
which gives the same components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from handloom.llm.tables import sliced, written
from handloom.llm.words import utf8
from handloom.operators.graph import components

BITS = 64
HASH_SEED = 42
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
_BYTE_SLOTS = np.arange(8, dtype=np.int64) * 256


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """The SimHash of a text's lower-cased word shingles; 0 for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
    hashes = np.fromiter((xxh64_intdigest(b" ".join(run), HASH_SEED) for run in runs), np.uint64).astype(">u8")
    ones = np.zeros((8, 8), np.int64)
    for start in range(0, len(hashes), 65536):
        octets = hashes[start:start + 65536].view(np.uint8).reshape(-1, 8)
        seen = np.bincount((octets + _BYTE_SLOTS).ravel(), minlength=2048).reshape(8, 256)
        ones += seen @ _BYTE_BITS
    return int.from_bytes(np.packbits(2 * ones.ravel() > len(hashes)).tobytes(), "big")


def variant_masks(max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """(kept bits, flipped bits) of every variant a fingerprint emits for ``max_distance``."""
    radius, odd = divmod(max_distance, 2)
    thirds = np.array_split(np.arange(BITS), 3) if odd else [np.arange(0)]
    keep, flip = [], []
    for left_out in thirds:
        rest = [b for b in range(BITS) if b not in set(left_out.tolist())]
        mask = sum(1 << b for b in rest)
        for r in range(radius + 1):
            for bits in combinations(rest, r):
                keep.append(mask)
                flip.append(sum(1 << b for b in bits))
    return np.array(keep, np.uint64), np.array(flip, np.uint64)


def _links_of(prints: np.ndarray, max_distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Verified links that tie together all fingerprints of one variant that are connected."""
    links, waiting = [], np.unique(prints)
    while len(waiting):
        reached, waiting = waiting[:1], waiting[1:]
        while len(reached) and len(waiting):
            near = np.bitwise_count(waiting ^ reached[0]) <= max_distance
            links.append((np.full(near.sum(), reached[0]), waiting[near]))
            reached, waiting = np.concatenate([reached[1:], waiting[near]]), waiting[~near]
    return links


def _link_variants(batches: Iterator[pa.RecordBatch], max_distance: int) -> Iterator[pa.RecordBatch]:
    """Links between fingerprints that share a variant; rows arrive sorted by variant."""
    variant, prints = np.array([], np.int64), np.array([], np.uint64)
    for batch in chain(batches, [None]):
        if batch is not None:
            variant = np.concatenate([variant, batch.column(0).to_numpy()])
            prints = np.concatenate([prints, batch.column(1).to_numpy().view(np.uint64)])
        starts = np.flatnonzero(np.diff(variant)) + 1
        bounds = np.concatenate([[0], starts, [len(variant)] if batch is None else []]).astype(np.int64)
        sizes, first = np.diff(bounds), bounds[:-1]
        pairs = first[sizes == 2]
        a, b = prints[pairs], prints[pairs + 1]
        near = (np.bitwise_count(a ^ b) <= max_distance) & (a != b)
        links = [(a[near], b[near])]
        for at, size in zip(first[sizes > 2], sizes[sizes > 2]):
            links += _links_of(prints[at:at + size], max_distance)
        variant, prints = variant[bounds[-1]:], prints[bounds[-1]:]
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(side).view(np.int64)) for side in zip(*links)],
                                         names=["a", "b"])


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    max_distance: int = 3) -> DataFrame:
    """Fingerprint every document and group those linked by ``max_distance`` or fewer differing bits.

    Returns one row per input row: the id, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id reachable through links. A text of fewer words than a shingle is one shingle; NULL,
    empty and blank texts have fingerprint zero and link like any other. Other columns are ignored.
    """
    masks = variant_masks(max_distance)

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(map(sliced, batches)):
            found = np.array([fingerprint(t, shingle) for t in utf8(batch.column(1))], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], names=["id", "print"])

    def variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep, flip = masks
        for batch in batches:
            own = batch.column(0).to_numpy().view(np.uint64)
            for some in np.array_split(own, len(own) // 4096 + 1):
                made = (some[:, None] & keep) ^ flip
                yield pa.RecordBatch.from_arrays([pa.array(made.ravel().view(np.int64)),
                                                  pa.array(np.repeat(some, len(keep)).view(np.int64))],
                                                 names=["variant", "print"])

    id_type = docs.schema[id_col].dataType.simpleString()
    printed = written(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                      .mapInArrow(prints, f"id {id_type}, print bigint"), "fingerprints")
    distinct = printed.groupBy("print").agg(F.min("id").alias("first"))
    links = (distinct.select("print").mapInArrow(variants, "variant bigint, print bigint")
             .repartition("variant").sortWithinPartitions("variant")
             .mapInArrow(lambda batches: _link_variants(batches, max_distance), "a bigint, b bigint"))
    joined = components(links, "a", "b")
    rooted = (distinct.join(joined, distinct["print"] == joined["node"], "left")
              .select("print", "first", F.coalesce("component", "print").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = written(rooted.join(smallest, "root").select("print", "component_id"), "fingerprint_groups")
    return printed.join(groups, "print").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
