"""Exact and near-duplicate groups against plain Python."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from heliomet.llm import near_dedup
from heliomet.llm.components import connected_components
from heliomet.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from heliomet.llm.near_dedup import drop_near_duplicates, near_duplicates

WORD = r"[^\x20\x09-\x0D]+"


def test_exact_groups(documents):
    rows = [(r.doc_id, re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "")) for r in documents.collect()]
    groups = defaultdict(list)
    for id, text in rows:
        groups[text].append(id)
    for size in (8192, 7):
        found = exact_duplicates(documents, block_chars=size).collect()
        got = sorted((str(r.document.doc_id), r.keep_id, r.group_size, r.text_sha256) for r in found)
        assert got == sorted((str(id), min(i for i in groups[t] if i is not None), len(groups[t]),
                              hashlib.sha256(t.encode()).hexdigest()) for id, t in rows)
        assert sum(r.kept for r in found) == len(groups)
        assert all(r.document.doc_id == r.keep_id for r in found if r.kept)


def shingles(text, size):
    words = re.findall(WORD, "".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_near_groups(documents):
    rows = [(r.doc_id, shingles(r.text, 5)) for r in documents.collect()]
    group = list(range(len(rows)))
    for a, (_, x) in enumerate(rows):
        for b, (_, y) in enumerate(rows):
            if x and y and 100 * len(x & y) >= 80 * len(x | y) and group[a] != group[b]:
                group = [group[a] if g == group[b] else g for g in group]
    least = {g: min((i for (i, _), h in zip(rows, group) if h == g and i is not None), default=None) for g in group}
    found = near_duplicates(documents).collect()
    got = sorted((str(r.document.doc_id), r.n_shingles, r.component_id) for r in found)
    assert got == sorted((str(i), len(s), least[g]) for (i, s), g in zip(rows, group))
    assert sum(r.kept for r in found) == len(set(group)) < len(rows) - 4


@pytest.mark.parametrize("block", [1000, 40])
def test_every_link_within_a_bucket_counts(spark, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "_BLOCK", block)
    # Made-up texts, each a slightly changed copy of an earlier one: most pairs are around the threshold.
    rng = random.Random(11)
    texts = [[f"w{rng.randrange(10**6)}" for _ in range(100)]]
    while len(texts) < 400:
        copy = list(rng.choice(texts))
        for _ in range(rng.choice([1, 2, 2, 3])):
            copy[rng.randrange(100)] = f"w{rng.randrange(10**6)}"
        texts.append(copy)
    rng.shuffle(texts)
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)]
    sets = list(near_dedup.shingle_sets(pa.array([text for _, text in rows]), 5))
    keys = np.stack([near_dedup.signature(grams) for grams in sets])
    group = np.arange(len(rows))
    for a in range(len(rows)):
        for b in np.flatnonzero((keys[a + 1 :] == keys[a]).any(axis=1)) + a + 1:
            shared = len(np.intersect1d(sets[a], sets[b]))
            if 100 * shared >= 80 * (len(sets[a]) + len(sets[b]) - shared):
                group[group == max(group[a], group[b])] = min(group[a], group[b])
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.document.doc_id: r.component_id for r in found} == dict(enumerate(group.tolist()))


def test_filters_keep_columns(documents, empty):
    for drop in (drop_exact_duplicates, drop_near_duplicates):
        kept = drop(documents)
        assert kept.schema == documents.schema and 0 < kept.count() < documents.count()
        assert drop(empty).count() == 0


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 300)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame([*chain, *star, (7, 7), (1, 0)], "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 300)}}
