"""Repairs of made-up conversations against a search through all edits."""

from __future__ import annotations

import itertools
import random
import re

import pytest

from heliomet.llm.conversations import apply_edits, conversation_reports, repair_conversations

INSERTS = ["", "u", "a", "ua", "au"]


def faults(turns):
    seen, found = set(), []
    for role, text in turns:
        shown = re.findall(r"[^\x20\x09-\x0D]", text or "")
        found.append("blank" if not shown else "duplicate" if (role, text) in seen else "" if shown[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(turns):
    """Cost and audit of the best of all edits with at most two inserted turns at a place."""
    options = []
    for (role, _), wrong in zip(turns, faults(turns)):
        extra = 5 * (wrong == "truncated")
        keep = [] if wrong in ("blank", "duplicate") else [(extra, "K", (role or "?")[0]), (extra + 1, "R", "u"), (extra + 1, "R", "a")]
        options.append([(2, "D", ""), *keep])
    best = None
    for choice in itertools.product(*options):
        for gaps in itertools.product(INSERTS, repeat=len(turns) + 1):
            initials = gaps[0] + "".join(c[2] + g for c, g in zip(choice, gaps[1:]))
            if re.fullmatch("(s?(ua)+)?", initials):
                audit = "I" * len(gaps[0]) + "".join(c[1] + "I" * len(g) for c, g in zip(choice, gaps[1:]))
                found = (sum(c[0] for c in choice) + 5 * audit.count("I"), audit)
                best = min(best or found, found)
    return best


def table(spark, conversations):
    rows = [(c, t, *turn) for c, turns in enumerate(conversations) for t, turn in enumerate(turns)]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)


@pytest.fixture(scope="module")
def conversations():
    # Made-up chat turns: complete, cut off, blank and null texts, and roles that are missing or unknown.
    rng = random.Random(2)
    roles, texts = ["user", "assistant", "system", "user", "assistant", None, "tool"], ["Hello.", "Why?", "Yes! ", "cut of", " \n", None, "Good."]
    return [[(rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 3))] for _ in range(60)]


@pytest.mark.parametrize("part_turns", [1, 2, 512])
def test_no_edits_cost_less(spark, conversations, part_turns):
    parts = repair_conversations(table(spark, conversations), part_turns=part_turns)
    found = {r.conversation: r for r in conversation_reports(parts).collect()}
    repaired = {}
    for r in sorted(parts.collect(), key=lambda r: r.part):
        repaired.setdefault(r.conversation, []).extend(map(tuple, r.repaired))
    assert len(found) == len(conversations)
    for c, turns in enumerate(conversations):
        r, wrong = found[c], faults(turns)
        assert (r.cost, r.audit) == cheapest(turns)
        assert [r.blank, r.duplicate, r.truncated, r.gaps] == [wrong.count("blank"), wrong.count("duplicate"), wrong.count("truncated"), 0]
        initials = [(role or "?")[0] for role, _ in turns]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert repaired[c] == apply_edits(r.audit, "", turns)
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in repaired[c]))


def test_long_conversations_are_repaired_in_parts(spark):
    rng = random.Random(4)
    long = [(rng.choice(["user", "assistant", "assistant", "system"]), f"{rng.randint(1, 90)}{rng.choice(['.', '.', ''])}") for _ in range(300)]
    reports = [conversation_reports(repair_conversations(table(spark, [long, long[:5]]), part_turns=n)).orderBy("conversation").collect() for n in (7, 512)]
    assert reports[0] == reports[1] and reports[0][0].duplicate > 50


def test_odd_rows(spark):
    # Made-up turns with null numbers and conversations, a gap, ties, repeated rows, and a column named like one of the result.
    rows = [(1, None, "user", "A."), (1, 3, "assistant", "B."), (1, 7, "user", "C."), (1, 7, "assistant", "D."), (None, 1, "user", "E."),
            (None, 1, "user", "E."), (2, None, None, None)]
    turns = spark.createDataFrame(rows, "id long, n int, who string, said string").selectExpr("*", "1 as conversation", "2 as part")
    found = {r.conversation: tuple(r[1:]) for r in conversation_reports(repair_conversations(turns, "id", "n", "who", "said")).collect()}
    assert found == {1: (3, 0, 0, 0, 1, 2, "KKRR"), None: (0, 0, 1, 0, 1, 4, "DD"), 2: (0, 1, 0, 0, 0, 2, "D")}
    assert conversation_reports(repair_conversations(turns.limit(0), "id", "n", "who", "said")).count() == 0
