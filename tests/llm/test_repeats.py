from __future__ import annotations

import random

import numpy as np
import pytest

from heliomet.llm import repeats
from heliomet.llm.suffixes import common_prefixes, join, suffix_order


def plain_result(rows: list[tuple], length: int) -> list[tuple]:
    """The rule stated directly: compare every string with those of all documents with smaller ids."""
    rows = [(i, (t or "").encode()) for i, t in rows]
    owners: dict[bytes, float] = {}
    number = {None: float("inf")}
    for i, text in rows:
        for at in range(len(text) - length + 1):
            string = text[at : at + length]
            owners[string] = min(owners.get(string, float("inf")), number.get(i, i))
    result = []
    for i, text in rows:
        gone = bytearray(len(text))
        for at in range(len(text) - length + 1):
            if owners[text[at : at + length]] < number.get(i, i):
                gone[at : at + length] = b"\1" * length
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        result.append((i, len(text), spans, bytes(b for b, g in zip(text, gone) if not g)))
    return sorted(result, key=repr)


@pytest.mark.parametrize("block_bytes", [8_000_000, 9_000])
def test_removes_what_earlier_documents_have(spark, documents, texts, monkeypatch, block_bytes):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", block_bytes)
    rng = random.Random(3)
    passage = "".join(rng.choices("ab cd\0é", k=300))
    cuts = [(rng.randrange(250), rng.randrange(40, 200)) for _ in range(40)]
    made_up = [(1000 + k, f"{k}{passage[a : a + n]}{k * 7}{passage[n : n + 49]}") for k, (a, n) in enumerate(cuts)]
    rows = documents.select("doc_id", "text").unionByName(spark.createDataFrame(made_up, "doc_id long, text string"))
    found = repeats.remove_repeats(rows, length=50).collect()
    got = [(r.id, r.n_bytes, len(r.spans), bytes(r.kept_text)) for r in found]
    assert sorted(got, key=repr) == plain_result([tuple(r) for r in rows.collect()], 50)
    assert all(r.n_bytes - sum(s.end - s.start for s in r.spans) == len(r.kept_text) for r in found)


def test_empty_table(empty):
    assert repeats.remove_repeats(empty).collect() == []


def test_too_short_a_length_is_refused(empty):
    with pytest.raises(ValueError):
        repeats.remove_repeats(empty, length=20)


def test_suffixes_come_in_order():
    rng = random.Random(1)
    for _ in range(100):
        letters = rng.choice([b"ab", b"abc", bytes(range(256)), b"a"])
        strings = [bytes(rng.choices(letters, k=rng.randint(1, 30))) for _ in range(rng.randint(1, 12))]
        codes, starts = join(strings)
        order = suffix_order(codes)
        owner = np.searchsorted(starts, order, "right") - 1
        suffixes = [strings[s][p - starts[s] :] for s, p in zip(owner, order)]
        assert sorted(order.tolist()) == list(range(len(codes)))
        assert suffixes == sorted(suffixes)
        shared = common_prefixes(codes, starts, order, 5)
        for before, suffix, place in zip(suffixes, suffixes[1:], order[1:]):
            if len(suffix) >= 5:
                same = next((k for k in range(5) if before[k : k + 1] != suffix[k : k + 1]), 5)
                assert shared[place] == same
