"""Repair the order of speakers in conversations at the least cost.

A repaired conversation has an optional system turn and then pairs of a user and
an assistant turn, or no turn at all.  Turns can be kept, given another role,
deleted or inserted, each at its price.

The repair is a deduction: an item says that so many turns are dealt with and which
role came last, and a rule combines it with what can be done to the next turn.  An
agenda holds the items found so far, and always takes the one with the least cost
and, among equal ones, the first audit (one letter for each edit).  Both only grow
along a deduction, so an item is final when it is taken, and the repair is final
when the goal is.

Conversations are sorted and cut into parts of bounded size, so a very long one
spreads over many tasks.  Its parts are first solved for every role that may come
before them; then a second deduction joins these solutions.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from heliomet.session import materialize

RETYPE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
ROLES = {"u": "user", "a": "assistant"}
# What came last (nothing, system, user or assistant), and what may follow.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
WHOLE = {"", "a"}

_FILLED = regex.compile(r"[^\x20\x09-\x0D]")
_LAST = regex.compile(r"(?r)[^\x20\x09-\x0D]")
PART_TURNS, PART_CHARS = 512, 1_000_000
_MESSAGES = "array<struct<turn: long, role: string, text: string>>"


def lightest(start: object, rules: Callable[[object], Iterable[tuple]], goal: Callable[[object], bool]) -> dict:
    """Final items with their cost, audit and the item before, up to the first one that is a ``goal``.

    ``rules`` gives what follows from an item: (cost, letters, next item).
    """
    agenda, final = [(0, "", 0, start, None)], {}
    pushed = 0
    while agenda:
        cost, audit, _, item, before = heapq.heappop(agenda)
        if item in final:
            continue
        final[item] = (cost, audit, before)
        if goal(item):
            break
        for price, letters, following in rules(item):
            if following not in final:
                pushed += 1
                heapq.heappush(agenda, (cost + price, audit + letters, pushed, following, item))
    return final


def fault(role: str | None, text: str | None, said: bool) -> str | None:
    """The first fault of a turn; ``said`` tells whether the conversation had it before."""
    if not _FILLED.search(text or ""):
        return "blank"
    if said:
        return "duplicate"
    return None if _LAST.search(text).group() in ".!?" else "truncated"


def _edits(turns: list[tuple[str | None, str | None]]) -> Callable[[tuple], Iterator[tuple]]:
    """Rules over items (turns dealt with, last role) for turns given by their role and fault."""
    def rules(item: tuple[int, str]) -> Iterator[tuple]:
        done, last = item
        for role in NEXT[last]:
            if role in ROLES:
                yield INSERT, "I", (done, role)
        if done < len(turns):
            role, wrong = turns[done]
            yield DELETE, "D", (done + 1, last)
            if wrong not in ("blank", "duplicate"):
                extra = CUT_OFF if wrong else 0
                for following in NEXT[last]:
                    if role and role[0] == following:
                        yield extra, "K", (done + 1, following)
                    elif following in ROLES:
                        yield extra + RETYPE, "R", (done + 1, following)
    return rules


def best_repair(turns: list[tuple[str | None, str | None]]) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of a whole conversation, from the role and fault of each turn."""
    edits, end = _edits(turns), len(turns)

    def rules(item):
        if item[0] == end and item[1] in WHOLE:
            yield 0, "", "repaired"
        yield from edits(item)

    return lightest((0, ""), rules, lambda item: item == "repaired")["repaired"][:2]


def part_repairs(turns: list[tuple[str | None, str | None]]) -> list[tuple[str, str, int, str]]:
    """(role before, last role, cost, audit) of the cheapest repairs of a part between any two roles."""
    edits, end = _edits(turns), len(turns)
    found = []
    for before in NEXT:
        final = lightest((0, before), edits, lambda item: False)
        found += [(before, last, *final[end, last][:2]) for last in NEXT if (end, last) in final]
    return found


def apply_edits(audit: str, last: str, messages: list[tuple[str | None, str | None]]) -> list[tuple[str, str]]:
    """Role and text of the turns that the edits leave, where ``last`` is the role before them."""
    found, rest = [], iter(messages)
    for edit in audit:
        role, text = (None, "") if edit == "I" else next(rest)
        if edit == "D":
            continue
        if edit != "K":
            role = ROLES[NEXT[last][-1]]
        last = role[0]
        found.append((role, text))
    return found


def _cut(batches: Iterable[pa.RecordBatch], most_turns: int) -> Iterator[dict]:
    """Parts of conversations from sorted turns; those of a conversation are numbered in their order."""
    part, chars = None, 0
    number = TaskContext.get().partitionId() << 40
    for batch in batches:
        for row in batch.to_pylist():
            if part is None or row["conversation"] != part["conversation"] or len(part["turns"]) >= most_turns or chars > PART_CHARS:
                if part:
                    yield part
                number, chars = number + 1, 0
                part = {"conversation": row["conversation"], "part": number, "turns": []}
            part["turns"].append({c: row[c] for c in ("turn", "role", "text")})
            chars += len(row["text"] or "")
    if part:
        yield part


def _batches(rows: Iterable[dict], kind: pa.Schema, size: int = 200) -> Iterator[pa.RecordBatch]:
    """The rows in record batches, which end early where a row has many turns."""
    found, turns = [], 0
    for row in rows:
        found.append(row)
        turns += 1 + sum(len(value) for value in row.values() if isinstance(value, list))
        if turns > size:
            yield pa.RecordBatch.from_pylist(found, kind)
            found, turns = [], 0
    if found:
        yield pa.RecordBatch.from_pylist(found, kind)


def _mapped(rows: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]], columns: str) -> DataFrame:
    """``rows`` through ``work``, which yields dictionaries with ``conversation`` and ``columns``."""
    kind = rows.select("conversation").schema
    for field in rows.sparkSession.createDataFrame([], columns).schema:
        kind = kind.add(field)
    arrow = to_arrow_schema(kind)
    return rows.mapInArrow(lambda batches: _batches(work(batches), arrow), kind)


def _faults(turns: list[dict], repeated: list[int] | None) -> list[tuple[str | None, str | None]]:
    """Role and fault of each turn; ``repeated`` are those that earlier parts have."""
    said, found = set(), []
    repeated = set(repeated or ())
    for i, t in enumerate(turns):
        what = t["role"], t["text"]
        found.append((t["role"], fault(*what, what in said or i in repeated)))
        said.add(what)
    return found


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        repairs = part_repairs(_faults(row["turns"], row["repeated"]))
        yield row | {"last_turn": row["turns"][-1]["turn"], "last_role": row["turns"][-1]["role"],
                     "repairs": [dict(zip(("before", "last", "cost", "audit"), r)) for r in repairs]}


def join_parts(parts: list[list[dict]]) -> list[dict]:
    """The repair to use for each part of a conversation, so that the whole costs least."""
    repairs = [defaultdict(list) for _ in parts]
    for found, part in zip(repairs, parts):
        for r in part:
            found[r["before"]].append(r)

    def rules(item):
        done, last = item
        if done < len(parts):
            for r in repairs[done][last]:
                yield r["cost"], r["audit"], (done + 1, r["last"])
        elif last in WHOLE:
            yield 0, "", "repaired"

    final = lightest((0, ""), rules, lambda item: item == "repaired")
    item, path = final["repaired"][2], []
    while item[0]:
        before = final[item][2]
        path.append(next(r for r in repairs[before[0]][before[1]] if r["last"] == item[1]))
        item = before
    return path[::-1]


_PLAN = pa.schema([("part", pa.int64()), ("repeated", pa.list_(pa.int32())), ("turn_before", pa.int64()), ("role_before", pa.string()),
                   ("follows", pa.bool_()), ("before", pa.string()), ("cost", pa.int64()), ("audit", pa.string())])


def _join(group: pa.Table) -> pa.Table:
    parts = sorted(group.to_pylist(), key=lambda p: p["part"])
    found, before = [], {"last_turn": None, "last_role": None}
    for part, repair in zip(parts, join_parts([p["repairs"] for p in parts])):
        found.append({"part": part["part"], "repeated": part["repeated"], "turn_before": before["last_turn"], "role_before": before["last_role"],
                      "follows": bool(found), "before": repair["before"], "cost": repair["cost"], "audit": repair["audit"]})
        before = part
    return pa.Table.from_pylist(found, _PLAN)


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        turns, whole = row["turns"], row["audit"] is None
        faults = _faults(turns, row["repeated"])
        cost, audit = best_repair(faults) if whole else (row["cost"], row["audit"])
        initials = [(role or "")[:1] for role, _ in faults]
        if row["follows"]:
            initials.insert(0, (row["role_before"] or "")[:1])
        numbers = {t["turn"] for t in turns} - {None}
        wrong = [f for _, f in faults]
        yield {
            "conversation": row["conversation"], "part": row["part"], "whole": whole,
            "first_turn": min(numbers, default=None), "last_turn": max(numbers, default=None),
            "n_turns": len(numbers - {row["turn_before"]}),
            **{f: wrong.count(f) for f in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            "cost": cost, "audit": audit,
            "repaired": [{"role": r, "text": t} for r, t in apply_edits(audit, row["before"] or "", [(t["role"], t["text"]) for t in turns])],
        }


def repair_conversations(turns: DataFrame, id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
                         part_turns: int = 512) -> DataFrame:
    """Find the faults of every conversation and repair it.

    Turns are taken by their number (nulls first), role and text.  The first fault of
    each counts: ``blank`` (nothing but white space, or null), ``duplicate`` (role and
    text came before) or ``truncated`` (does not end in ``.``, ``!`` or ``?``).  Keeping
    a turn is free, another role costs 1, deletion 2, an inserted turn without text 5, and a
    truncated turn that stays 5.  Blank and repeated turns are always deleted.

    Returns one row for each part of a conversation; all but very long ones have one
    part and are ``whole``.  ``audit`` has a letter for each edit: K keep, R another role,
    D delete, I insert.  ``repaired`` has the turns that this leaves.  Use
    :func:`conversation_reports` to add up the parts.  A null ``id`` counts as a conversation.
    """
    rows = turns.select(F.col(f"`{id}`").alias("conversation"), F.col(f"`{turn}`").cast("long").alias("turn"),
                        F.col(f"`{role}`").alias("role"), F.col(f"`{text}`").alias("text"))
    placed = rows.repartitionByRange("conversation", "turn", "role", F.substring("text", 1, 32))
    placed = placed.sortWithinPartitions("conversation", "turn", "role", "text")
    parts = materialize(_mapped(placed, lambda batches: _cut(batches, part_turns), f"part long, turns {_MESSAGES}"), "conversation-parts")
    several = parts.groupBy("conversation").agg(F.collect_set("part").alias("parts")).where(F.size("parts") > 1)
    several = materialize(several.select(F.explode("parts").alias("part")), "long-conversations")
    long = parts.join(several, "part", "left_semi")
    said = long.select("conversation", "part", F.posexplode("turns").alias("at", "t"))
    said = said.select("part", "at", F.sha2(F.to_json(F.struct("conversation", "t.role", "t.text")), 256).alias("what"))
    first = said.groupBy("what").agg(F.min("part").alias("first"))
    repeated = said.join(first, "what").where(F.col("part") > F.col("first")).groupBy("part").agg(F.collect_list("at").alias("repeated"))
    solved = _mapped(long.join(repeated, "part", "left"), _solve, "part long, repeated array<int>, last_turn long, last_role string, "
                     "repairs array<struct<before: string, last: string, cost: long, audit: string>>")
    plan = materialize(solved.groupBy("conversation").applyInArrow(
        _join, "part long, repeated array<int>, turn_before long, role_before string, follows boolean, before string, cost long, audit string"), "repairs")
    return _mapped(parts.join(plan, "part", "left"), _repair,
                   "part long, whole boolean, first_turn long, last_turn long, n_turns long, blank long, duplicate long, truncated long, "
                   "illegal long, cost long, audit string, repaired array<struct<role: string, text: string>>")


def conversation_reports(parts: DataFrame) -> DataFrame:
    """``conversation``, ``gaps`` in the turn numbers, counts of faults, ``illegal`` neighbours, ``cost`` and ``audit``."""
    total = [F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal", "cost")]
    audits = F.array_sort(F.collect_list(F.struct("part", "audit")))
    gaps = F.coalesce(F.max("last_turn") - F.min("first_turn") + 1 - F.sum("n_turns"), F.lit(0))
    return parts.groupBy("conversation").agg(gaps.alias("gaps"), *total, F.array_join(audits["audit"], "").alias("audit"))
