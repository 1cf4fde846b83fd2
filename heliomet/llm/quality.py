"""Quality rules for documents, with cutoffs that labelled documents certify.

Every document gets counts of its words, symbols, repeated lines, repeated
passages and echoed words.  Fixed limits catch the plainly broken texts.  Beyond
them, each rule compares one share (such as symbols per character) with a cutoff
that is chosen per stratum on labelled documents.  An exact binomial test gives
how many of the highest good documents all rules of a stratum may cut off
together without rejecting more than the allowed part of all good documents.  The
rules share these cuts in a fixed order; the error level is divided among the
strata.  Of the cutoffs that this allows, the one that best tells bad from good
documents is used, or none if none helps.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliomet.llm import spans
from heliomet.session import materialize

REPEAT_WINDOW = 8
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_echo_words"]


def _owned(values: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Keys that are equal only for equal values of the same text."""
    return spans.mix(values + owners.astype(np.uint64) * np.uint64(0xA24BAED4963EE407))


def _repeat_words(hashed: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Whether each word lies in a window of words that its text has twice or more."""
    covered = np.zeros(len(hashed) + 1, np.int64)
    begins = np.flatnonzero(spans.within(owners, REPEAT_WINDOW))
    keys = _owned(spans.windows(hashed, REPEAT_WINDOW)[begins], owners[begins])
    order = np.argsort(keys)
    same = np.diff(keys[order]) == 0
    again = np.append(same, False) | np.insert(same, 0, False) if len(keys) else np.zeros(0, bool)
    found = begins[order[again]]
    np.add.at(covered, found, 1)
    np.add.at(covered, found + REPEAT_WINDOW, -1)
    return np.cumsum(covered)[:-1] > 0


def _dup_lines(data: np.ndarray, texts: np.ndarray, word_starts: np.ndarray) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line."""
    breaks = np.flatnonzero(data == 0x0A)
    starts = np.sort(np.concatenate([texts[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([texts[1:] - 1, breaks]))
    filled = np.searchsorted(word_starts, ends) > np.searchsorted(word_starts, starts)
    starts, ends = starts[filled], ends[filled]
    owners = np.searchsorted(texts, starts, "right") - 1
    _, first = np.unique(_owned(spans.hashes(data, starts, ends), owners), return_index=True)
    n = len(texts) - 1
    return np.bincount(owners, minlength=n) - np.bincount(owners[first], minlength=n)


def _counts(text: str, keep: list[str]):
    """Counts of every text of the struct ``document``, which keeps the columns named by ``keep``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in spans.portions(batches):
            document, found = batch["document"], [np.zeros((len(COUNTS), 0), np.int64)]
            for _, _, data, texts in spans.slices(document.field(text)):
                n = len(texts) - 1
                starts, ends = spans.words(data)
                first = np.searchsorted(starts, texts)
                owners = np.repeat(np.arange(n), np.diff(first))
                hashed = spans.hashes(data, starts, ends)
                echoes = np.flatnonzero((np.diff(hashed) == 0) & (np.diff(owners) == 0)) + 1
                chars = ~spans.SPACES[data] & ((data & 0xC0) != 0x80)
                found.append(np.stack([
                    np.diff(first),
                    np.add.reduceat(chars, texts[:-1], dtype=np.int64),
                    np.add.reduceat(SYMBOLS[data], texts[:-1], dtype=np.int64),
                    _dup_lines(data, texts, starts),
                    np.bincount(owners[_repeat_words(hashed, owners)], minlength=n),
                    np.bincount(owners[echoes], minlength=n),
                ]))
            kept = pa.StructArray.from_arrays([document.field(c) for c in keep], keep)
            yield pa.record_batch([kept, *map(pa.array, np.concatenate(found, axis=1))], ["document", *COUNTS])
    return run


def text_counts(documents: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``document`` (a struct of the columns named by ``keep``) and the counts of its text.

    ``word_chars`` are the characters in words, ``n_symbols`` those of ``#*$%&|<>``,
    ``n_dup_lines`` the lines with a word that equal an earlier one, ``n_repeat_words``
    the words in windows of eight that occur again in the text, and
    ``n_echo_words`` the words that equal the word before.  Null texts count as empty.
    """
    keep = keep or documents.columns
    whole = documents.select(F.struct(*[F.col(f"`{c}`") for c in dict.fromkeys([*keep, text])]).alias("document"))
    kind = documents.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("document")).schema
    for name in COUNTS:
        kind = kind.add(name, "long")
    return whole.mapInArrow(_counts(text, keep), kind)


def base_failed() -> Column:
    """Fewer than 20 words, or more than 30 % of the words in repeated passages."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


# The shares that rules compare with their cutoffs, in hundredths.
STEPS = 100
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "dup_lines": ("n_dup_lines", "n_words"),
    "repeats": ("n_repeat_words", "n_words"),
    "echoes": ("n_echo_words", "n_words"),
}


def _step(rule: str) -> Column:
    part, whole = RULES[rule]
    return F.least(F.lit(STEPS), F.floor(STEPS * F.col(part) / F.greatest(F.col(whole), F.lit(1)))).cast("int")


def _at_most(k: np.ndarray, n: int, p: float) -> np.ndarray:
    """Probability of ``k`` or fewer successes in ``n`` trials of probability ``p``."""
    i = np.arange(int(k.max()))
    logs = n * math.log1p(-p) + np.concatenate([[0], np.cumsum(np.log((n - i) / (i + 1)) + math.log(p / (1 - p)))])
    return np.minimum(1, np.exp(np.logaddexp.accumulate(logs)))[k]


def allowance(n: int, limit: float, level: float) -> int:
    """The largest ``m`` such that cutting off the ``m`` highest of ``n`` good documents is shown to be safe.

    However the cuts are spread over rules, the region beyond ``m`` of them holds
    more than ``limit`` of all good documents with the probability that ``n``
    trials have fewer than ``m`` successes: it has the same distribution as the
    share beyond the ``m``-th highest of ``n`` values.
    """
    return int(np.count_nonzero(_at_most(np.arange(n), n, limit) <= level)) if n else 0


def best_cutoff(good: np.ndarray, bad: np.ndarray, cuts: int) -> int | None:
    """The cutoff that parts good and bad documents best, of those above the ``cuts``-th highest good document.

    ``good`` and ``bad`` count labelled documents by step; a cutoff rejects its
    own step and those above.
    """
    if cuts < 1:
        return None
    rejected, n = np.cumsum(good[::-1])[::-1], int(good.sum())
    lowest = 1 + int(np.flatnonzero(rejected >= cuts)[-1])
    gain = np.cumsum(bad[::-1])[::-1] / max(bad.sum(), 1) - rejected / n
    best = max(range(STEPS, lowest - 1, -1), key=lambda t: gain[t], default=None)
    return best if best is not None and gain[best] > 0 else None


def certified_cutoff(good: np.ndarray, bad: np.ndarray, limit: float, level: float) -> int | None:
    """The best cutoff of a single rule that is shown to reject at most ``limit`` of the good documents."""
    return best_cutoff(good, bad, allowance(int(good.sum()), limit, level))


def choose_cutoffs(counts: dict, limit: float, level: float) -> dict:
    """Cutoffs by ``(stratum, rule)`` from labelled documents by step: ``counts[stratum][rule]`` has bad and good ones.

    The allowance of a stratum is dealt to the rules in their order, one cut each
    in turn.  Strata without any allowance share one set of cutoffs, from their
    own labels and, if these are too few, from those of the next larger strata.
    Shared cutoffs reject no labelled good document.
    """
    size = {s: int(max(by_rule[r][1].sum() for r in by_rule)) for s, by_rule in counts.items()}
    share = level / max(len(size), 1)
    allowed = {s: allowance(n, limit, share) for s, n in size.items()}
    found = {}

    def fit(members: list, lenders: list, cuts: int, most: int) -> None:
        for i, rule in enumerate(RULES):
            bad, good = sum(counts[s][rule] for s in lenders)
            cutoff = best_cutoff(good, bad, min(most, (cuts + len(RULES) - 1 - i) // len(RULES)))
            found.update({(s, rule): cutoff for s in members if cutoff is not None})

    for s, cuts in allowed.items():
        if cuts:
            fit([s], [s], cuts, cuts)
    small = [s for s, cuts in allowed.items() if not cuts and size[s]]
    if small:
        lenders, others = list(small), sorted((s for s in size if allowed[s]), key=lambda s: (size[s], str(s)))
        while not (cuts := allowance(sum(size[s] for s in lenders), limit, share)) and others:
            lenders.append(others.pop(0))
        fit(small, lenders, cuts, 1)
    return found


def fit_cutoffs(labelled: DataFrame, max_false_rejection: float = 0.02, level: float = 0.05) -> dict:
    """Cutoffs by ``(stratum, rule)`` from documents with counts, ``stratum`` and ``good``.

    With probability ``1 - level``, all rules together reject at most
    ``max_false_rejection`` of the good documents of every stratum; strata with
    few labels count together.  What comes to the driver is one count per
    stratum, rule, step and label.
    """
    steps = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), _step(r).alias("step")) for r in RULES])).alias("at")
    rows = labelled.select("stratum", "good", steps).groupBy("stratum", "good", "at.rule", "at.step").count().collect()
    counts = defaultdict(lambda: {r: np.zeros((2, STEPS + 1), np.int64) for r in RULES})
    for r in rows:
        counts[r["stratum"]][r["rule"]][int(r["good"]), r["step"]] += r["count"]
    return choose_cutoffs(counts, max_false_rejection, level)


def _breaks(cutoffs: dict) -> Column:
    """Whether a document breaks a rule of its stratum."""
    by_rule = defaultdict(lambda: defaultdict(list))
    for (stratum, rule), cutoff in cutoffs.items():
        by_rule[rule][cutoff].append(stratum)
    broken = F.lit(False)
    for rule, groups in by_rule.items():
        for cutoff, strata in groups.items():
            member = F.col("stratum").isin([s for s in strata if s is not None])
            member = member | F.col("stratum").isNull() if None in strata else member
            broken = broken | (F.coalesce(member, F.lit(False)) & (_step(rule) >= cutoff))
    return broken


def judge_quality(documents: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", stratum: str = "lang",
                  keep: list[str] | None = None, max_false_rejection: float = 0.02, level: float = 0.05) -> DataFrame:
    """``document``, its counts, ``base_failed`` and ``kept`` for every input row.

    ``labels`` has ``id`` and ``quality`` (1 good, 0 bad); rows with nulls are left
    out.  Strata with too few labels to certify a cutoff share theirs; one without
    good labels gets the fixed limits alone.  ``document`` is a struct of the columns named by ``keep`` (``id`` by default).
    """
    keep = keep or [id]
    counts = materialize(text_counts(documents, text, list(dict.fromkeys([*keep, id, stratum]))), "text-counts")
    counts = counts.withColumn("stratum", F.col("document")[stratum])
    good = labels.where(F.col("quality").isNotNull()).select(F.col(id).alias("labelled"), (F.col("quality") == 1).alias("good"))
    labelled = counts.where(~base_failed()).select(F.col("document")[id].alias("labelled"), "stratum", *COUNTS).join(good, "labelled")
    cutoffs = fit_cutoffs(labelled, max_false_rejection, level)
    document = F.struct(*[F.col("document")[c].alias(c) for c in keep]).alias("document")
    return counts.select(document, *COUNTS, base_failed().alias("base_failed"), (~base_failed() & ~_breaks(cutoffs)).alias("kept"))


def drop_low_quality(documents: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text",
                     stratum: str = "lang") -> DataFrame:
    """The documents that pass all rules; all columns stay."""
    return judge_quality(documents, labels, id, text, stratum, documents.columns).where("kept").select("document.*")
