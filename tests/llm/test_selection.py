"""Quality rules, source mix and URL rules."""

from __future__ import annotations

import re
from collections import Counter
from math import comb

import numpy as np
import pytest

from heliomet.llm import quality
from heliomet.llm.mixing import mix_sources, mixed
from heliomet.llm.url_filter import _edges, judge_urls, spread

WORD = r"[^\x20\x09-\x0D]+"


def counts(text):
    text = text or ""
    words = re.findall(WORD, text)
    seen = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    covered = {j for i in range(len(words) - 7) if seen[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered), sum(a == b for a, b in zip(words, words[1:])))


def test_text_counts(documents, empty):
    want = sorted(counts(r.text) for r in documents.collect())
    assert sorted(tuple(r[1:]) for r in quality.text_counts(documents).collect()) == want
    assert quality.text_counts(empty).count() == 0


def test_binomial_tail_is_exact():
    want = [sum(comb(20, i) * 0.1**i * 0.9 ** (20 - i) for i in range(k + 1)) for k in (0, 1, 3, 20)]
    assert quality._at_most(np.array([0, 1, 3, 20]), 20, 0.1) == pytest.approx(want)


def test_cutoffs_need_proof():
    good, bad = np.zeros(101, int), np.zeros(101, int)
    good[0], bad[40] = 5000, 50
    assert quality.certified_cutoff(good, bad, 0.01, 0.01) == 40
    assert quality.certified_cutoff(good // 100, bad, 0.01, 0.01) is None  # too few labels
    assert quality.certified_cutoff(good + np.roll(good, 40), bad, 0.01, 0.01) is None  # good ones look the same


def test_few_labels_suffice_for_all_rules_together():
    def labelled(n, good_step=0):
        by_rule = {rule: np.zeros((2, 101), int) for rule in quality.RULES}
        for bad, good in by_rule.values():
            good[good_step], bad[0] = n, 20
        by_rule["symbols"][0][[0, 40]] = 0, 20
        return by_rule

    assert quality.choose_cutoffs({"a": labelled(300), "b": labelled(500)}, 0.02, 0.05) == {("a", "symbols"): 40, ("b", "symbols"): 40}
    small = {"a": labelled(120), "b": labelled(130)}
    assert quality.choose_cutoffs(small, 0.02, 0.05) == {("a", "symbols"): 40, ("b", "symbols"): 40}
    assert quality.choose_cutoffs({"a": labelled(120, 40), "b": labelled(130)}, 0.02, 0.05) == {}  # good ones in "a" look the same
    assert quality.choose_cutoffs({"a": labelled(50), "b": labelled(60)}, 0.02, 0.05) == {}
    lent = quality.choose_cutoffs({"a": labelled(50), "b": labelled(500)}, 0.02, 0.05)
    assert lent == {("a", "symbols"): 40, ("b", "symbols"): 40}


def test_rules_together_keep_the_limit():
    rng = np.random.default_rng(3)
    wrong = 0
    for _ in range(400):
        # Every good document is high in one rule at most, so the rejections of the rules add up.
        steps, rules = rng.integers(1, 101, 600), rng.integers(0, 4, 600)
        counts = {r: np.stack([np.bincount([100] * 9 + list(range(1, 101)), minlength=101),
                               np.bincount(np.where(rules == i, steps, 0), minlength=101)]) for i, r in enumerate(quality.RULES)}
        found = quality.choose_cutoffs({"a": counts}, 0.02, 0.05)
        wrong += sum((101 - t) / 400 for t in found.values()) > 0.02
    assert wrong <= 400 * 0.05 + 14


def test_labelled_rule_rejects_symbols(spark, empty):
    rows = [(i, ("word " if i % 10 else "wo$$rd ") * 5 + " ".join(f"w{i}x{j}" for j in range(30)), "en") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 10 > 0)) for i in range(4000)] + [(1, None), (None, 1)], "doc_id long, quality int")
    judged = quality.judge_quality(docs, labels).collect()
    assert {r.document.doc_id for r in judged if not r.kept} == set(range(0, 4000, 10))
    assert quality.drop_low_quality(empty, labels).count() == 0


def test_mix_meets_targets(spark, documents, empty):
    rows = [(i, "w " * (1 + i % 50), None if i % 9 == 0 else "abc"[min(i % 5, 2)]) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found, again = mix_sources(docs).collect(), mix_sources(docs.repartition(5)).collect()
    assert sorted((r.document.doc_id, r.copies) for r in found) == sorted((r.document.doc_id, r.copies) for r in again)
    taken, goals = Counter(), {}
    for r in found:
        source = rows[r.document.doc_id][2]
        taken[source] += r.size * r.copies
        goals[source] = r.target
        assert r.copies <= 3
    assert sum(goals.values()) == pytest.approx(sum(r.size for r in found))
    assert all(abs(taken[s] - goals[s]) <= 50 for s in goals)
    assert mixed(documents).schema == documents.schema
    assert mix_sources(documents).count() == documents.count() and mixed(empty).count() == 0


def test_longer_documents_are_favoured_in_the_order_of_their_ranks(spark):
    rows = [(i, "w " * (10 if i % 2 else 60), "ab"[i % 5 == 0]) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    draws = {r[0]: r[1] for r in docs.selectExpr("doc_id", "(pmod(xxhash64(1, doc_id), 4503599627370496) + 0.5D) / 4503599627370496D").collect()}
    found = {r.document.doc_id: r for r in mix_sources(docs).collect()}
    for source in "ab":
        members = [i for i, _, s in rows if s == source]
        size, target = found[members[0]].source_size, found[members[0]].target
        whole, chance = divmod(target / size, 1)
        mean, words = size / len(members), 0
        # Odds of the draw over the odds of inclusion; documents are taken while their middle lies within the target.
        ranks = {i: draws[i] / (1 - draws[i]) / (chance / (1 - chance) * min(8, max(1 / 8, found[i].size / mean))) for i in members}
        for i in sorted(members, key=ranks.get):
            assert found[i].copies == whole + (words + found[i].size / 2 <= chance * size)
            words += found[i].size
        extra = {long: np.mean([found[i].copies - whole for i in members if (found[i].size == 60) == long]) for long in (True, False)}
        assert extra[True] > extra[False]


def test_url_rules_and_neighbours(spark):
    page = "<a href='https://{}/x'>link</a>"
    # Made-up pages: bad.test is blocked by rule, near.test links to it, fine.test is linked by a trusted host.
    rows = [(1, "http://BAD.test/ads/1?q", None), (2, "http://near.test/p", page.format("bad.test")), (3, "http://good.org/a", page.format("fine.test")),
            (4, "https://fine.test", ""), (5, None, None), (6, "no scheme", None), (7, "http://sub.good.org/private/x#y", None), (7, "http://sub.good.org/private/x#y", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    rules = spark.createDataFrame([("bad.test", "/ads/", "block"), ("org", "/", "allow"), ("good.org", "/private/", "block")],
                                  "host string, path string, verdict string")
    got = {r.page_id: tuple(r[1:]) for r in judge_urls(pages, rules).collect()}
    assert got == {1: ("bad.test", "/ads/1", "bad.test/ads/", "block"), 2: ("near.test", "/p", None, "block"),
                   3: ("good.org", "/a", "org/", "allow"), 4: ("fine.test", "", None, "allow"), 5: ("", "", None, "allow"),
                   6: ("", "", None, "allow"), 7: ("sub.good.org", "/private/x", "good.org/private/", "block")}
    assert judge_urls(pages, rules).count() == 8 and judge_urls(pages.limit(0), rules).count() == 0


def test_scores_settle_like_a_dense_computation(spark):
    rng = np.random.default_rng(6)
    n = 14
    counts = np.triu(rng.integers(0, 3, (n, n)) * (rng.random((n, n)) < 0.3), 1)
    counts[range(n - 1), range(1, n)] = 1
    counts[9, 2] = counts[13, 0] = 2  # cycles
    links = spark.createDataFrame([(f"h{a:02}", f"h{b:02}", int(counts[a, b])) for a, b in np.argwhere(counts)], "a string, b string, n long")
    start = np.zeros((2, n))
    start[0, 0], start[1, 13] = 1.0, 0.5
    seeds = spark.createDataFrame([(f"h{i:02}", *map(float, start[:, i])) for i in (0, 13)], "host string, trust double, distrust double")
    got = {r.host: (r.trust, r.distrust) for r in spread(seeds, _edges(links), damping=0.5, tolerance=1e-4).collect()}
    along, against = (m / np.maximum(m.sum(axis=1, keepdims=True), 1) for m in (counts, counts.T))
    for k, moves in enumerate((along, against)):
        want = 0.5 * start[k] @ np.linalg.inv(np.eye(n) - 0.5 * moves)
        assert [got[f"h{i:02}"][k] for i in range(n)] == pytest.approx(list(want), abs=1e-4)


def test_only_links_carry_distrust(spark):
    # Made-up pages: six hosts are blocked by rule; a chain of hosts leads to one of them, and two have nothing to do with them.
    page = "<a href='http://{}/'>x</a>"
    rows = [(i, f"http://bad{i}.com/ads", None) for i in range(6)] + [(10, "http://innocent.com/", ""), (11, "http://fine.net/", page.format("innocent.com"))]
    rows += [(20 + i, f"http://far{i}.com/", page.format(f"far{i - 1}.com" if i else "bad0.com")) for i in range(14)]
    rules = spark.createDataFrame([("com", "/ads", "block")], "host string, path string, verdict string")
    got = {r.page_id: r.verdict for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()}
    assert {i for i, verdict in got.items() if verdict == "allow"} == {10, 11}
