"""Rearranged texts against cuts counted by a regular expression."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from heliomet.llm import fill_in_middle as fim
from heliomet.llm.fill_in_middle import fill_in_middle, restored


def moved(id, text):
    text = text or ""
    units = [*re.findall(r"[A-Za-z]+|[^A-Za-z]", text)]
    digest = hashlib.sha256(f"1:{'' if id is None else id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("mean, longest", [(1024, 65_536), (3, 10)])
def test_cuts_and_restored_texts(documents, texts, spark, monkeypatch, mean, longest):
    monkeypatch.setattr(fim, "_LONGEST_CHUNK", longest)
    monkeypatch.setattr(fim, "_MEAN_CHUNK", mean)
    for number, text in enumerate([*texts, "a<P>b", "<P", "é" * 100, "ab" * 40 + "中" * 90, "<S <M <P" * 9]):
        data = (text or "").encode() + b" "
        cuts = fim.borders(np.frombuffer(data, np.uint8), np.array([0, len(data)]))
        cuts = np.append(cuts[cuts < len(data) - 1], len(data) - 1) if len(data) > 1 else np.zeros(1, np.int64)
        for id in range(number, number + 12):
            draws = [int(hashlib.sha256(f"1:{id}".encode()).hexdigest()[i : i + 8], 16) for i in (0, 8, 16, 24)]
            got = fim._rearranged(data[:-1], cuts, draws, 90, 20)
            assert (*got[:4], got[4].decode()) == moved(id, text)


def test_every_row_has_a_result(documents, empty):
    found = fill_in_middle(documents, keep=["doc_id", "text"]).withColumn("restored", restored(fim.F.col("form"), fim.F.col("output"))).collect()
    assert len(found) == documents.count() and {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        assert tuple(r[1:6]) == moved(r.document.doc_id, r.document.text) and r.restored == (r.document.text or "")
    assert fill_in_middle(empty).count() == 0


def test_shared_passages_fall_into_the_same_chunks():
    rng = np.random.default_rng(1)
    passage, other = (bytes(rng.integers(97, 123, n, dtype=np.uint8)) for n in (20_000, 777))
    data = passage + b" " + other + passage + b" "
    texts = np.array([0, len(passage) + 1, len(data)])
    cuts = fim.borders(np.frombuffer(data, np.uint8), texts)
    chunks = [[data[a:b] for a, b in zip(cuts, cuts[1:]) if lo <= a < hi] for lo, hi in zip(texts, texts[1:])]
    assert len(set(chunks[0]) & set(chunks[1])) >= len(chunks[0]) - 2 > 5
