"""Repair of conversations whose turns are blank, repeated, cut off or in the wrong order.

A sound conversation is empty, or an optional system turn and then exchanges of a user's and an
assistant's turn. Its grammar is left-linear: once a turn is shifted, everything below it reduces,
and the top of the parser's stack is named by that turn's role. Turns are parsed with all edits
at once: every turn may be kept, deleted or given another role, with turns inserted before it, at
a cost. Stacks with equal tops merge, keeping the least (cost, audit), where the audit holds the
initials of the edits: Keep, Rerole, Delete, Insert.

Conversations are cut into blocks of turns, each parsed from every top that it could meet. So a
very long conversation is spread over tasks, and only the blocks' costs and audits come together.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
BLOCK = 512
START = "^"
#: Roles that may follow each top of the stack, and the one that an edit puts there.
FOLLOWS = {START: "su", "s": "u", "u": "a", "a": "u"}
EDITED = {START: "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}
WHITE = " \t\n\x0b\x0c\r"

_PART = ("conv_id long, block long, part int, least long, most long, turns long, blank long, duplicate long, truncated long, "
         "illegal long, first string, last string, paths array<struct<entry:string,exit:string,cost:long,audit:string>>")
PARTS = f"{_PART}, roles array<string>, texts array<string>"
PIECES = "array<struct<block:long,part:int,entry:string,audit:string>>"
REPORT = f"conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, pieces {PIECES}"


@functools.cache
def actions(top: str, letter: str, fault: str) -> list[tuple[str, int, str]]:
    """What can become of a turn: (new top, cost, initials of the edits).

    ``fault`` is b, d, t or a space: blank, duplicate, truncated or none. No turn is inserted
    before a deleted one, as the same turn inserted after it has the lesser audit.
    """
    found = [(top, DELETE, "D")]
    if fault in "bd":
        return found
    extra, inserts = TRUNCATED * (fault == "t"), ""
    while len(inserts) < 3:  # more insertions return to a top that is there already
        for role in FOLLOWS[top]:
            if role == letter:
                found.append((role, INSERT * len(inserts) + extra, inserts + "K"))
            elif role == EDITED[top]:
                found.append((role, INSERT * len(inserts) + REROLE + extra, inserts + "R"))
        top, inserts = EDITED[top], inserts + "I"
    return found


@functools.lru_cache(1024)
def parse(turns: str) -> list[tuple[str, str, int, str]]:
    """The cheapest edits from every top before the turns to every top after them.

    ``turns`` has two characters for each turn, its role's initial and its fault.
    """
    found = []
    for entry in FOLLOWS:
        tops = {entry: (0, "")}
        for letter, fault in zip(turns[::2], turns[1::2], strict=True):
            merged: dict[str, tuple[int, str]] = {}
            for top, (cost, audit) in tops.items():
                for new, more, edits in actions(top, letter, fault):
                    path = (cost + more, audit + edits)
                    if new not in merged or path < merged[new]:
                        merged[new] = path
            tops = merged
        found += [(entry, top, cost, audit) for top, (cost, audit) in tops.items()]
    return found


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for at most BLOCK turns of a conversation; rows come in order."""
    schema = pa.schema([
        *[(name, pa.int64()) for name in ("conv_id", "block")], ("part", pa.int32()),
        *[(name, pa.int64()) for name in ("least", "most", "turns", "blank", "duplicate", "truncated", "illegal")],
        ("first", pa.string()), ("last", pa.string()),
        ("paths", pa.list_(pa.struct([("entry", pa.string()), ("exit", pa.string()), ("cost", pa.int64()), ("audit", pa.string())]))),
        ("roles", pa.list_(pa.string())), ("texts", pa.list_(pa.string()))])
    rows = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns], strict=True))
    for (conv_id, block), turns in itertools.groupby(rows, lambda row: row[:2]):
        before = None
        for part in itertools.count():
            own = list(itertools.islice(turns, BLOCK))
            if not own:
                break
            codes, distinct = [], 0
            for row in own:
                _, _, turn, role, text, fault, again = row
                same = before is not None and before[2] == turn
                distinct += turn is not None and not same
                if fault != "b" and (again or same and before[3:5] == (role, text)):
                    fault = "d"
                codes.append((role[:1] or " ") + fault)
                before = row
            letters, faults = "".join(c[0] for c in codes), "".join(c[1] for c in codes)
            numbers = [row[2] for row in own if row[2] is not None]
            illegal = sum(pair not in _LEGAL for pair in zip(letters, letters[1:]))
            paths = [dict(zip(("entry", "exit", "cost", "audit"), path, strict=True)) for path in parse("".join(codes))]
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (
                conv_id, block, part, min(numbers, default=None), max(numbers, default=None), distinct, faults.count("b"), faults.count("d"),
                faults.count("t"), illegal, letters[0], letters[-1], paths, [row[3] for row in own], [row[4] for row in own]), strict=True))], schema)


_LEGAL = {("s", "u"), ("u", "a"), ("a", "u")}


def parts(turns: DataFrame) -> DataFrame:
    """Blocks of parsed turns (``conv_id``, ``turn``, ``role``, ``text``); a null role or text is one space.

    Turns are taken by number, null first; rows of the same number by role and text.
    """
    rows = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    place, tail = F.coalesce("turn", F.lit(-(1 << 63))), F.rtrim("text", F.lit(WHITE))
    fault = F.when(tail == "", "b").when(~F.substring(tail, -1, 1).isin(".", "!", "?"), "t").otherwise(" ")
    rows = rows.select("*", place.alias("place"), F.md5("text").alias("mark"), fault.alias("fault"))
    keys = ["conv_id", "role", "mark"]
    repeated = rows.groupBy(keys).agg(F.min("place").alias("origin"), F.max("place").alias("end")).where("origin < end").drop("end")
    told = rows.alias("r").join(repeated.alias("o"), [F.col(f"r.{key}").eqNullSafe(F.col(f"o.{key}")) for key in keys], "left")
    told = told.select("r.conv_id", F.floor(F.col("place") / BLOCK).alias("block"), "turn", "r.role", "text", "fault",
                       F.coalesce(F.col("place") > F.col("origin"), F.lit(False)).alias("again"))
    order = ["conv_id", "block", F.asc_nulls_first("turn"), "role", "text"]
    return told.repartition("conv_id", "block").sortWithinPartitions(*order).mapInArrow(_parts, PARTS)


def _joined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the paths through the parts of each conversation and report on the cheapest."""
    names = [field.split()[0] for field in REPORT.split(", ")]
    for batch in batches:
        found = []
        for conv_id, own in zip(batch["conv_id"].to_pylist(), batch["parts"].to_pylist(), strict=True):
            tops = {START: (0, "", [])}
            for part in own:
                merged: dict[str, tuple[int, str, list]] = {}
                for path in part["paths"]:
                    if path["entry"] in tops:
                        cost, audit, links = tops[path["entry"]]
                        new = (cost + path["cost"], audit + path["audit"])
                        if path["exit"] not in merged or new < merged[path["exit"]][:2]:
                            merged[path["exit"]] = (*new, [links, (part["block"], part["part"], path["entry"], path["audit"])])
                tops = merged
            ends = {START: "", "a": "", "u": "I", "s": "II"}
            cost, audit, top = min((cost + INSERT * len(ends[top]), audit + ends[top], top) for top, (cost, audit, _) in tops.items())
            pieces, links = [], tops[top][2]
            while links:
                links, piece = links
                pieces.append(dict(zip(("block", "part", "entry", "audit"), piece, strict=True)))
            if pieces:
                pieces[0]["audit"] += ends[top]
            least = [part["least"] for part in own if part["least"] is not None]
            gaps = max(part["most"] for part in own if part["most"] is not None) - min(least) + 1 - sum(part["turns"] for part in own) if least else 0
            sums = {name: sum(part[name] for part in own) for name in ("blank", "duplicate", "truncated", "illegal")}
            sums["illegal"] += sum((a["last"], b["first"]) not in _LEGAL for a, b in itertools.pairwise(own))
            found.append({"conv_id": conv_id, "gaps": gaps, **sums, "cost": cost, "audit": audit, "pieces": pieces[::-1]})
        schema = pa.schema([*[(name, pa.int64()) for name in names[:7]], ("audit", pa.string()), ("pieces", pa.list_(pa.struct(
            [("block", pa.int64()), ("part", pa.int32()), ("entry", pa.string()), ("audit", pa.string())])))])
        yield pa.RecordBatch.from_pylist(found, schema)


def report(parsed: DataFrame) -> DataFrame:
    """Faults, least cost and audit of every conversation, and the edits of each of its parts.

    ``gaps`` counts missing turn numbers; ``illegal`` the neighbours in an order that no sound
    conversation has. A conversation's audit is one value, a byte for each turn.
    """
    narrow = F.struct("block", *[name for name in parsed.columns if name not in ("conv_id", "block", "roles", "texts")])
    return parsed.groupBy("conv_id").agg(F.array_sort(F.collect_list(narrow)).alias("parts")).mapInArrow(_joined, REPORT)


def edit(entry: str, audit: str, roles: list[str], texts: list[str]) -> Iterator[tuple[str, str]]:
    """The turns that the edits of an audit leave."""
    top, turns = entry, zip(roles, texts, strict=True)
    for action in audit:
        role, text = ("", "") if action == "I" else next(turns)
        if action != "D":
            top = role[:1] if action == "K" else EDITED[top]
            yield role if action == "K" else NAMES[top], text


def _edited(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = [batch[name].to_pylist() for name in ("entry", "audit", "roles", "texts")]
        turns = [[{"role": role, "text": text} for role, text in edit(*row)] for row in zip(*columns, strict=True)]
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        yield pa.RecordBatch.from_arrays([*(batch[name] for name in ("conv_id", "block", "part")), pa.array(turns, kind)], ["conv_id", "block", "part", "turns"])


def repaired(parsed: DataFrame, reported: DataFrame) -> DataFrame:
    """The repaired ``turns`` (role, text) of every part, in the order of ``conv_id``, ``block`` and ``part``."""
    pieces = reported.select("conv_id", F.inline("pieces")).alias("e")
    same = F.col("e.conv_id").eqNullSafe(F.col("p.conv_id")) & (F.col("e.block") == F.col("p.block")) & (F.col("e.part") == F.col("p.part"))
    return parsed.alias("p").join(pieces, same).select("p.conv_id", "p.block", "p.part", "entry", "audit", "roles", "texts").mapInArrow(
        _edited, "conv_id long, block long, part int, turns array<struct<role:string,text:string>>")
