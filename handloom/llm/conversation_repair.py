"""Repair conversations so that they alternate between user and assistant, at the least cost.

A repaired conversation is empty, or an optional system turn and then pairs of a user and an assistant
turn. Rows may be kept, given the other role, deleted, or inserted with an empty text. Which edits are
lightest is found as the lightest derivation in a weighted hypergraph: an edit of a row and a finished
repair of all rows after it yield a repair that starts one row earlier. An agenda takes repairs in
order of cost, then rows covered, then letters of their edits (audit). No deduction gives anything lighter
than what it is made of, so a repair is final once it is taken, and the search ends with the first one
of the whole conversation.

Texts are needed only to hash the result. The search sees short rows: role, faults and a digest of the
text. They are sorted over all tasks, so that a long conversation is repaired in several stretches; a
stretch knows its lightest repairs from each state of the pattern to each other, and these are joined.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from handloom.llm.tables import written

RETYPE, DELETE, INSERT, CUT = 2, 3, 2, 1
STRETCH = 1024
# States: 0 nothing yet, 1 after system, 2 after user, 3 after assistant. A state is entered with the
# initial of one role, from the states listed.
ENTERED = {0: ("", ()), 1: ("s", (0,)), 2: ("u", (0, 1, 3)), 3: ("a", (2,))}
FINAL = (0, 3)
LEGAL = {"su", "ua", "au"}

Repairs = dict[tuple[int, int], tuple[int, str]]


@dataclass(frozen=True)
class Row:
    """Equal rows of one turn: the initial of their role, their faults and their number."""

    initial: str
    blank: bool
    repeated: bool
    cut: bool
    copies: int


def lightest_repairs(rows: list[Row], ends: Iterable[int], starts: Iterable[int] = (0,)) -> dict[int, tuple[int, str]]:
    """The lightest (cost, audit) that leads from each of ``starts`` through all rows to one of ``ends``.

    Among equal costs, the smallest audit counts. Copies of a row are deleted right after it, since D
    comes before I.
    """
    agenda, final, open_ = [(0, 0, "", state) for state in ends], {}, set(starts)
    while agenda and open_:
        cost, covered, audit, state = heappop(agenda)
        if (covered, state) in final:
            continue
        final[covered, state] = (cost, audit)
        if covered == len(rows):
            open_.discard(state)
        initial, before = ENTERED[state]
        if initial in ("u", "a"):
            for earlier in before:
                heappush(agenda, (cost + INSERT, covered, "I" + audit, earlier))
        if covered == len(rows):
            continue
        row = rows[-1 - covered]
        heappush(agenda, (cost + DELETE * row.copies, covered + 1, "D" * row.copies + audit, state))
        if not (row.blank or row.repeated) and before and (initial == row.initial or initial != "s"):
            edit, price = ("K", 0) if initial == row.initial else ("R", RETYPE)
            price += CUT * row.cut + DELETE * (row.copies - 1)
            for earlier in before:
                heappush(agenda, (cost + price, covered + 1, edit + "D" * (row.copies - 1) + audit, earlier))
    return {state: final[len(rows), state] for state in starts if (len(rows), state) in final}


@dataclass(frozen=True)
class Part:
    """What is known of a stretch of a conversation: fault counts, its edges and its lightest repairs."""

    blank: int = 0
    duplicate: int = 0
    truncated: int = 0
    illegal: int = 0
    turns: int = 0
    low: int | None = None
    high: int | None = None
    first: str = ""
    last: str = ""
    repairs: tuple = ()


def _part(rows: list[Row], turns: list[int | None], whole: bool) -> Part:
    if whole:
        repairs = {(0, FINAL[-1]): lightest_repairs(rows, FINAL)[0]}
    else:
        repairs = {(start, end): best for end in ENTERED for start, best in lightest_repairs(rows, [end], ENTERED).items()}
    known = [t for t in turns if t is not None]
    repeats = lambda row: 0 if row.blank else row.copies - 1 + row.repeated
    pairs = sum(a.initial + b.initial not in LEGAL for a, b in zip(rows, rows[1:]))
    return Part(sum(r.copies for r in rows if r.blank), sum(map(repeats, rows)),
                sum(r.cut and not r.blank and not r.repeated for r in rows), pairs + sum(r.copies - 1 for r in rows),
                len(set(known)), min(known, default=None), max(known, default=None), rows[0].initial, rows[-1].initial,
                tuple((*way, *best) for way, best in repairs.items()))


def _joined(one: Part, two: Part) -> Part:
    """Two neighbouring stretches as one. Repairs that end alike never are the start of one another at
    equal cost, so the smallest audit is made of smallest audits."""
    best: Repairs = {}
    for start, middle, cost, audit in one.repairs:
        for begin, end, more, rest in two.repairs:
            if middle == begin:
                found = (cost + more, audit + rest)
                best[start, end] = min(found, best.get((start, end), found))
    known = [t for t in (one.low, one.high, two.low, two.high) if t is not None]
    shared = one.high is not None and one.high == two.low
    return Part(one.blank + two.blank, one.duplicate + two.duplicate, one.truncated + two.truncated,
                one.illegal + two.illegal + (one.last + two.first not in LEGAL), one.turns + two.turns - shared,
                min(known, default=None), max(known, default=None), one.first, two.last,
                tuple((*way, *found) for way, found in best.items()))


def _rows(batches: Iterator[pa.RecordBatch], size: int = 4096) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), size):
            yield from batch.slice(start, size).to_pylist()


def _batches(rows: Iterable[tuple], names: list[str], types: list[pa.DataType], size: int = 4096) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names=names)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names=names)


_REPAIRS = "array<struct<start: int, end: int, cost: bigint, audit: string>>"
_PART = (f"blank bigint, duplicate bigint, truncated bigint, illegal bigint, turns bigint, low bigint, high bigint, "
         f"first string, last string, repairs {_REPAIRS}")
_PART_NAMES = list(Part.__dataclass_fields__)
_REPAIR_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))
_PART_TYPES = [pa.int64()] * 7 + [pa.string()] * 2 + [_REPAIR_TYPE]


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(conversation, order of its first row, part...) for up to STRETCH rows at a time.

    Conversations at the edges of a task may go on in another one.
    """
    waiting = None
    for number, (conversation, group) in enumerate(groupby(_rows(batches), key=itemgetter("conv_id"))):
        if waiting:
            yield _stretch(*waiting)
            waiting = None
        taken, single = [], True
        for row in group:
            if len(taken) == STRETCH:
                yield _stretch(conversation, taken, False)
                taken, single = [], False
            taken.append(row)
        # Whether this is the last conversation of the task shows only when another one follows.
        waiting = (conversation, taken, single and number > 0)
    if waiting:
        yield _stretch(*waiting[:2], False)


def _stretch(conversation, taken: list[dict], whole: bool) -> tuple:
    rows = [Row(r["initial"], r["blank"], r["repeated"], r["cut"], r["copies"]) for r in taken]
    part = _part(rows, [r["turn"] for r in taken], whole)
    repairs = [dict(zip(("start", "end", "cost", "audit"), repair)) for repair in part.repairs]
    values = [getattr(part, name) for name in _PART_NAMES[:-1]]
    return (conversation, taken[0]["turn"], taken[0]["role"], taken[0]["digest"], *values, repairs)


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(conversation, gaps, faults..., cost, audit) from the sorted stretches of conversations."""
    for conversation, group in groupby(_rows(batches), key=itemgetter("conv_id")):
        parts = [Part(*[row[n] for n in _PART_NAMES[:-1]], tuple(tuple(r.values()) for r in row["repairs"])) for row in group]
        while len(parts) > 1:
            parts = [_joined(*pair) if len(pair) == 2 else pair[0] for pair in (parts[i:i + 2] for i in range(0, len(parts), 2))]
        part = parts[0]
        cost, audit = min((cost, audit) for start, end, cost, audit in part.repairs if start == 0 and end in FINAL)
        gaps = part.high - part.low + 1 - part.turns if part.high is not None else 0
        yield conversation, gaps, part.blank, part.duplicate, part.truncated, part.illegal, cost, audit


class _Hash:
    """The SHA-256 of a repaired conversation, fed row by row with the edits of its audit."""

    def __init__(self, audit: str):
        self.audit, self.at, self.state, self.lines, self.sum = audit, 0, 0, 0, hashlib.sha256()

    def _add(self, role: str, text: str) -> None:
        self.sum.update(("\n" if self.lines else "").encode() + f"{role}:{text}".encode())
        self.lines += 1
        self.state = next(s for s, (initial, before) in ENTERED.items() if initial == role[0] and self.state in before)

    def inserts(self) -> None:
        while self.audit[self.at:self.at + 1] == "I":
            self._add(self._next_role(), "")
            self.at += 1

    def _next_role(self) -> str:
        return "assistant" if self.state == 2 else "user"

    def row(self, role: str, text: str) -> None:
        self.inserts()
        edit = self.audit[self.at]
        self.at += 1
        if edit != "D":
            self._add(role if edit == "K" else self._next_role(), text)


def _hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(conversation, hash) from each conversation's audit, followed by its rows in order."""
    for conversation, group in groupby(_rows(batches, 256), key=itemgetter("conv_id")):
        found = _Hash(next(group)["audit"])
        for row in group:
            for _ in range(row["copies"]):
                found.row(row["role"], row["text"])
        found.inserts()
        yield conversation, found.sum.hexdigest()


def repair_conversations(rows: DataFrame, copies: Column | None = None, conversations: DataFrame | None = None) -> DataFrame:
    """Repair each conversation of ``rows`` (conv_id, turn, role, text).

    ``copies`` tells how often a row counts. ``conversations`` (conv_id) may list more conversations, which
    have no rows. Rows are taken by turn, NULL first; those of one turn by role and then by the SHA-256 of
    their text, so equal rows are neighbours. NULL roles and texts count as one space, and rows without a
    conversation are left out.

    Returns conv_id; ``gaps`` (missing turns between the first and the last); how many rows have each
    first fault: ``blank`` (no text), ``duplicate`` (role and text seen earlier), ``truncated`` (the last
    character isn't . ! or ?); ``illegal`` (neighbours whose roles don't follow each other); ``cost`` and
    ``audit`` of the lightest repair, a letter for each edit in order (Keep, Rerole, Delete, Insert), and the
    SHA-256 of the repaired lines ``role:text``.

    An audit and the hash of one conversation are made in one task, which reads its rows as a stream.
    """
    id_type = rows.schema["conv_id"].dataType.simpleString()
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    given = rows.filter("conv_id IS NOT NULL").select("conv_id", F.col("turn").cast("bigint").alias("turn"), role.alias("role"),
                                                      text.alias("text"), (F.lit(1) if copies is None else copies).cast("bigint").alias("copies"))
    given = given.withColumn("digest", F.unhex(F.sha2("text", 256)))
    end = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    key = ["conv_id", "turn", "role", "digest"]
    short = written(given.select(*key, "copies", end.alias("end")).groupBy(*key).agg(
        F.sum("copies").alias("copies"), F.first("end").alias("end")), "conversation_rows")
    order = F.struct(F.col("turn").isNotNull(), "turn")
    first = short.groupBy("conv_id", "role", "digest").agg(F.min(order).alias("first"))
    judged = short.join(first, ["conv_id", "role", "digest"]).select(
        *key, "copies", F.substring("role", 1, 1).alias("initial"), (F.col("end") == "").alias("blank"),
        (~F.col("first").eqNullSafe(order)).alias("repeated"), (~F.col("end").isin(".", "!", "?")).alias("cut"))

    id_arrow = rows.select("conv_id").limit(0).toArrow().schema.field(0).type
    start_types = [id_arrow, pa.int64(), pa.string(), pa.binary()]
    parts = judged.repartitionByRange(*key).sortWithinPartitions(*key).mapInArrow(
        lambda batches: _batches(_stretches(batches), key + _PART_NAMES, start_types + _PART_TYPES),
        f"conv_id {id_type}, turn bigint, role string, digest binary, {_PART}")
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    found = written(parts.repartition("conv_id").sortWithinPartitions(*key).mapInArrow(
        lambda batches: _batches(_whole(batches), names, [id_arrow, *[pa.int64()] * 6, pa.string()]),
        f"conv_id {id_type}, " + ", ".join(f"{n} bigint" for n in names[1:-1]) + ", audit string"), "conversation_repairs")

    lines = found.select("conv_id", "audit").unionByName(given.select(*key, "text", "copies"), allowMissingColumns=True)
    hashed = lines.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "digest").mapInArrow(
        lambda batches: _batches(_hashes(batches), ["conv_id", "sha"], [id_arrow, pa.string()]), f"conv_id {id_type}, sha string")
    everyone = (conversations if conversations is not None else found).select("conv_id").filter("conv_id IS NOT NULL").distinct()
    nothing = hashlib.sha256().hexdigest()
    return everyone.join(found, "conv_id", "left").join(hashed, "conv_id", "left").select(
        "conv_id", *[F.coalesce(n, F.lit(0).cast("bigint")).alias(n) for n in names[1:-1]],
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("sha", F.lit(nothing)).alias("repaired_sha256"))
