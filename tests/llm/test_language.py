"""Language labels on held-out texts, and the passes over words against sums over all labellings."""

from __future__ import annotations

import itertools
import random

import numpy as np

from heliomet.llm import language

# Made-up languages: words are put together from syllables, some of which both have.
SYLLABLES = {"one": ["ka", "to", "mi", "ren", "sol"], "two": ["ße", "to", "lün", "ren", "gra"], "three": ["çe", "mi", "gra", "oui", "né"]}


def sentence(rng, name, words):
    return " ".join("".join(rng.choices(SYLLABLES[name], k=rng.randint(2, 4))) for _ in range(words)) + "."


def test_messages_give_the_sum_over_all_labellings(monkeypatch):
    monkeypatch.setattr(language, "SPAN", 2)
    rng = np.random.default_rng(1)
    scores, moves, bounds = rng.normal(size=(9, 3)), rng.normal(size=(3, 3)), np.array([0, 5, 5, 6, 9])
    got = language.label_probabilities(*language.messages(scores, bounds, moves))
    for a, b in zip(bounds, bounds[1:]):
        want = np.zeros((b - a, 3))
        for labels in itertools.product(range(3), repeat=b - a):
            if labels:
                start = np.log(np.exp(moves).sum(axis=0))[labels[0]]
                chance = np.exp(start + sum(scores[a + i, x] for i, x in enumerate(labels)) + sum(moves[x, y] for x, y in zip(labels, labels[1:])))
                want[range(b - a), labels] += chance
        assert np.allclose(got[a:b], want / want.sum(axis=1, keepdims=True))


def test_expected_moves_follow_the_likelihood():
    rng = np.random.default_rng(2)
    scores, moves = rng.normal(size=(6, 2)), rng.normal(size=(2, 2))
    around = language.messages(scores, np.array([0, 6]), moves)
    want = np.zeros((2, 2))
    total = 0
    for labels in itertools.product(range(2), repeat=6):
        chance = np.exp(np.log(np.exp(moves).sum(axis=0))[labels[0]] + sum(scores[i, x] for i, x in enumerate(labels))
                        + sum(moves[x, y] for x, y in zip(labels, labels[1:])))
        total += chance
        for pair in zip(labels, labels[1:]):
            want[pair] += chance
    assert np.allclose(language._expected_moves(*around, scores, moves), want / total)


def test_held_out_texts_and_changes_of_language(spark):
    rng = random.Random(3)
    names = list(SYLLABLES)
    rows = [(i, sentence(rng, names[i % 3], rng.choice([4, 30, 300])), names[i % 3]) for i in range(600)]
    mixed = [sentence(rng, "one", 40), sentence(rng, "two", 60)]
    odd = [(1000, None, "one"), (1001, "", "two"), (1002, "12 «!» $", "one"), (1003, "x" * 50_000, None), (1004, "KATO  ÇE\t中文", None), (1005, " ".join(mixed), None), (1005, " ".join(mixed), None)]
    docs = spark.createDataFrame([*rows, *odd], "doc_id long, text string, lang string").selectExpr("*", "1 as language", "2 as score").repartition(3)
    got = [r for r in language.identify_languages(docs, docs.where("doc_id % 4 != 2")).collect()]
    assert len(got) == docs.count()
    found = {r.document.doc_id: r for r in got}
    held_out = [r for r in rows if r[0] % 4 == 2]
    assert np.mean([found[i].language == name for i, _, name in held_out]) >= 0.98
    assert [(found[i].language, found[i].score, found[i].stretches) for i in (1000, 1001, 1002)] == [("und", 0.0, [])] * 3 and found[1003].language in names
    assert all(0 <= r.score <= 1 for r in got)
    first, second = max(found[1005].stretches, key=lambda s: s.end - s.start), found[1005].stretches[0]
    assert (first.language, second.language) == ("two", "one") and abs(second.end - len(mixed[0].encode())) < 30


def test_nothing_to_learn_from(spark, documents, empty):
    unlabelled = documents.selectExpr("doc_id", "text", "cast(null as string) as lang")
    assert {r.language for r in language.identify_languages(documents, unlabelled).collect()} == {"und"}
    assert language.identify_languages(empty, documents).count() == 0
