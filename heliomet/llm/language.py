"""Find the language of every word, and of the whole text, with a conditional random field.

Words (runs of letters) are labelled together: each has a score for every language,
from its beginnings and ends, its short byte sequences and its place in a lexicon of
frequent words, and each language has a score for following another.  The forward and backward
passes over the words give the probability of every label, so a word that could be
of two languages goes with its neighbours, and a text may change its language.

The field is trained on a bounded sample of labelled texts.  Its training sequences
put stretches of different texts one after another, which teaches it how a change
of language looks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliomet.llm import spans

# Rows of the weight table for affixes and byte sequences, which are found by a 16-bit hash.
SLOTS = 2**16
AFFIX, GRAMS = 4, (2, 3)
# Words that are taken in one step of the passes.
SPAN = 64
_LETTERS = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Words of a byte array, and the rows of the weight table that describe them."""

    starts: np.ndarray
    ends: np.ndarray
    fixed: list[np.ndarray]  # the whole word, and each affix
    grams: list[np.ndarray]  # for each length, the sequence that begins at every byte


def lowered(data: np.ndarray) -> np.ndarray:
    """The bytes in lower case, accented Latin letters included."""
    data = _LOWER[data]
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)) + 1
    data[accented] += 0x20
    return data


def find_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of letters."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = _LETTERS[data]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def _slots(code: np.ndarray) -> np.ndarray:
    return (code * _FACTOR >> np.uint64(48)).astype(np.int32)


def describe(data: np.ndarray, lexicon: np.ndarray) -> Words:
    """The words of the bytes with their features; ``lexicon`` has the sorted hashes of the frequent ones."""
    data = lowered(data)
    starts, ends = find_words(data)
    whole = spans.hashes(data, starts, ends)
    at = np.minimum(np.searchsorted(lexicon, whole), len(lexicon) - 1)
    fixed = [SLOTS + np.where(lexicon[at] == whole, at, len(lexicon))]
    wide = data.astype(np.uint64)
    head, tail = np.zeros(len(starts), np.uint64), np.zeros(len(starts), np.uint64)
    for n in range(AFFIX):
        head = head << np.uint64(8) | np.where(starts + n < ends, wide[np.minimum(starts + n, ends - 1)], 0)
        tail |= np.where(ends - n > starts, wide[np.maximum(ends - 1 - n, starts)], 0) << np.uint64(8 * n)
        fixed += [_slots(head << np.uint64(8) | np.uint64(2 * n + 1)), _slots(tail << np.uint64(8) | np.uint64(2 * n + 2))]
    grams, code = [], wide
    for n in GRAMS:
        code = code[:-1] << np.uint64(8) | wide[n - 1 :]
        grams.append(_slots(code << np.uint64(8) | np.uint64(100 + n)))
    return Words(starts, ends, fixed, grams)


def _gram_ends(words: Words, n: int) -> np.ndarray:
    """The place after the last sequence of ``n`` bytes that lies in each word."""
    return np.maximum(words.ends - n + 1, words.starts)


class Field(NamedTuple):
    """A trained field: languages, weights by feature row and language, their transitions, and the lexicon."""

    languages: list
    weights: np.ndarray
    moves: np.ndarray
    lexicon: np.ndarray

    def scores(self, words: Words) -> np.ndarray:
        """Of every word for every language, before its neighbours count."""
        found = np.zeros((len(self.languages), len(words.starts)))
        bounds = [(np.minimum(words.starts, len(rows)), _gram_ends(words, n).clip(0, len(rows)), rows) for n, rows in zip(GRAMS, words.grams)]
        for total, weights in zip(found, self.weights.T.copy()):
            for rows in words.fixed:
                total += weights[rows]
            for begin, end, rows in bounds:
                upto = np.zeros(len(rows) + 1)
                np.cumsum(weights[rows], out=upto[1:])
                total += upto[end] - upto[begin]
        return found.T


def _odds(scores: np.ndarray) -> np.ndarray:
    return np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -50))


def _scaled(values: np.ndarray, axes: int = 1) -> np.ndarray:
    return values / values.max(axis=tuple(range(-axes, 0)), keepdims=True)


def messages(scores: np.ndarray, bounds: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every word and label, what the words up to it say, and what those after it say.

    Text ``k`` has the words from ``bounds[k]`` up to ``bounds[k + 1]``.  Texts are
    cut into spans of equal length.  What a span does to any message that passes it is
    a small matrix, so messages first jump from span to span and then go through all
    spans at once.
    """
    n = scores.shape[1]
    step, sizes = np.exp(moves - moves.max()), np.diff(bounds)
    count = -(-sizes // SPAN)
    first, total = np.cumsum(count) - count, int(count.sum())
    owner = np.repeat(np.arange(len(sizes)), sizes)
    inside = np.arange(len(scores)) - bounds[:-1][owner]
    span = first[owner] + inside // SPAN
    # The longest spans come first, so that those with a word at a place are the first ones.
    length = np.bincount(span, minlength=total)
    rank = np.empty(total, np.int64)
    rank[np.argsort(-length, kind="stable")] = np.arange(total)
    row, place = rank[span], inside % SPAN
    here = np.zeros((SPAN, total, n))
    here[place, row] = _odds(scores)
    filled = [int(np.count_nonzero(length > t)) for t in range(SPAN)]

    through = np.tile(np.eye(n), (total, 1, 1))
    for t, m in enumerate(filled):
        through[:m] = (through[:m].reshape(-1, n) @ step).reshape(-1, n, n) * here[t, :m, None, :]
        if t % 8 == 7:
            through[:m] = _scaled(through[:m], 2)
    ahead, behind = np.ones((total, n)), np.ones((total, n))
    for k in range(1, int(count.max(initial=0))):
        at, before = rank[first[count > k] + k], rank[first[count > k] + k - 1]
        ahead[at] = _scaled((ahead[before][:, None, :] @ through[before])[:, 0])
        last = (first + count)[count > k] - k
        behind[rank[last - 1]] = _scaled((through[rank[last]] @ behind[rank[last]][:, :, None])[:, :, 0])
    forward, backward = np.zeros_like(here), np.zeros_like(here)
    for t, m in enumerate(filled):
        ahead[:m] = forward[t, :m] = (ahead[:m] @ step) * here[t, :m]
        if t % 8 == 7:
            ahead[:m] = _scaled(ahead[:m])
    for t, m in reversed(list(enumerate(filled))):
        backward[t, :m] = behind[:m]
        behind[:m] = (here[t, :m] * behind[:m]) @ step.T
        if t % 8 == 7:
            behind[:m] = _scaled(behind[:m])
    return forward[place, row], backward[place, row]


def label_probabilities(forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    found = forward * backward
    return found / found.sum(axis=1, keepdims=True)


def _expected_moves(forward: np.ndarray, backward: np.ndarray, scores: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """How often each label is expected to follow each other one in a single text."""
    found = forward[:-1, :, None] * np.exp(moves - moves.max()) * (_odds(scores[1:]) * backward[1:])[:, None, :]
    return (found / found.sum(axis=(1, 2), keepdims=True)).sum(axis=0)


def _sequences(rng: np.random.Generator, data: np.ndarray, texts: np.ndarray, truth: np.ndarray, count: int) -> Iterator[tuple]:
    """Bytes and labels of words in ``count`` sequences, in which stretches of 5 to 60 words follow one another."""
    starts, ends = find_words(data)
    owner, cuts = np.searchsorted(texts, starts, "right") - 1, np.zeros(len(starts) + 1, bool)
    cuts[np.cumsum(rng.integers(5, 60, len(cuts) // 5 + 1)).clip(0, len(cuts) - 1)] = True
    cuts[np.flatnonzero(np.diff(owner)) + 1] = cuts[0] = cuts[-1] = True
    edges, raw = np.flatnonzero(cuts), data.tobytes()
    for part in np.array_split(rng.permutation(len(edges) - 1), count):
        if len(part):
            joined = b" ".join(raw[starts[edges[i]] : ends[edges[i + 1] - 1]] for i in part)
            yield np.frombuffer(joined + b" ", np.uint8), np.repeat(truth[owner[edges[part]]], edges[part + 1] - edges[part])


def train(texts: list[str], labels: list, rounds: int = 4, batches: int = 12, rate: float = 0.2, least: int = 4, seed: int = 1) -> Field:
    """Fit a field to labelled texts by gradient steps on the likelihood of their labels.

    The lexicon has the words that occur ``least`` times or more.
    """
    rng, languages = np.random.default_rng(seed), sorted(set(labels))
    _, _, data, starts = next(spans.slices(pa.array(texts), limit=2**62))
    hashed, seen = np.unique(spans.hashes(lowered(data), *find_words(data)), return_counts=True)
    lexicon = np.append(hashed[seen >= least], np.uint64(2**64 - 1))
    truth = np.array([languages.index(label) for label in labels])
    n, size = len(languages), SLOTS + len(lexicon) + 1
    weights, moves = np.zeros((size, n)), np.zeros((n, n))
    squares, move_squares = np.full((size, n), 1e-6), np.full((n, n), 1e-6)
    for _ in range(rounds):
        for part, labelled in _sequences(rng, data, starts, truth, batches):
            words = describe(part, lexicon)
            scores = Field(languages, weights, moves, lexicon).scores(words)
            around = messages(scores, np.array([0, len(labelled)]), moves)
            wrong = label_probabilities(*around)
            wrong[np.arange(len(labelled)), labelled] -= 1
            slope = np.zeros((n, size))
            for total, error in zip(slope, wrong.T):
                for rows in words.fixed:
                    total += np.bincount(rows, error, size)
                for k, rows in zip(GRAMS, words.grams):
                    # The error of a word goes to every sequence that lies in it.
                    change = np.zeros(len(part) + 1)
                    change[words.starts] += error
                    np.subtract.at(change, _gram_ends(words, k), error)
                    total += np.bincount(rows, np.cumsum(change)[: len(rows)], size)
            slope = slope.T / len(labelled) + 1e-7 * weights
            squares += slope**2
            weights -= rate * slope / np.sqrt(squares)
            change = _expected_moves(*around, scores, moves)
            np.subtract.at(change, (labelled[:-1], labelled[1:]), 1)
            move_squares += (change / len(labelled)) ** 2
            moves -= rate * (change / len(labelled)) / np.sqrt(move_squares)
    return Field(languages, weights.astype(np.float32), moves, lexicon)


def sample_texts(labelled: DataFrame, id: str, text: str, label: str, per_label: int, chars: int) -> list[tuple[str, object]]:
    """About ``per_label`` texts of each label, chosen by a hash of their ids, and of longer ones a stretch of ``chars`` characters."""
    rows = labelled.select(F.col(f"`{text}`").alias("text"), F.col(f"`{label}`").alias("label"), F.xxhash64(F.lit(12), f"`{id}`").alias("draw"))
    rows = rows.where(F.col("label").isNotNull() & (F.trim("text") != ""))
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if not sizes:
        return []
    taken = F.pmod("draw", F.lit(2**20)) < F.element_at(
        F.create_map(*[F.lit(v) for kind, n in sizes.items() for v in (kind, min(2**20, -(-per_label * 2**20 // n)))]), F.col("label"))
    begin = 1 + F.pmod(F.shiftright("draw", 20), F.greatest(F.length("text") - chars + 1, F.lit(1)))
    found = rows.where(taken).select(F.substring("text", begin.cast("int"), F.lit(chars)).alias("text"), "label").collect()
    return sorted((r["text"], r["label"]) for r in found)


def judge_texts(field: Field, data: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray], np.ndarray]:
    """Language number and score of every text, and where its language changes.

    The changes are stretches of words of one language, given by their first and
    last byte and language number, and the number of stretches before each text.
    """
    words = describe(data, field.lexicon)
    bounds, scores = np.searchsorted(words.starts, texts), field.scores(words)
    labels = label_probabilities(*messages(scores, bounds, field.moves))
    upto = np.zeros((len(labels) + 1, len(field.languages)))
    np.cumsum(labels, axis=0, out=upto[1:])
    shares = (upto[bounds[1:]] - upto[bounds[:-1]]) / np.maximum(np.diff(bounds), 1)[:, None]
    label, cuts = labels.argmax(axis=1), np.zeros(len(labels) + 1, bool)
    cuts[1:-1] = label[1:] != label[:-1]
    cuts[bounds] = True
    edges = np.flatnonzero(cuts)
    begin, owner = words.starts[edges[:-1]], np.searchsorted(bounds, edges[:-1], "right") - 1
    stretches = [begin - texts[owner], words.ends[edges[1:] - 1] - texts[owner], label[edges[:-1]]]
    return shares.argmax(axis=1), shares.max(axis=1).clip(0, 1), stretches, np.searchsorted(edges, bounds)


def _judged(field: Field):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array([*field.languages, "und"])
        for batch in spans.portions(batches):
            for first, last, data, texts in spans.slices(batch["text"]):
                best, score, (begin, end, label), counts = judge_texts(field, data, texts)
                lettered = np.array(batch["lettered"].slice(first, last - first).to_pylist(), bool)
                stretches = pa.StructArray.from_arrays([pa.array(begin), pa.array(end), names.take(pa.array(label))], ["start", "end", "language"])
                yield pa.record_batch([
                    batch["document"].slice(first, last - first), names.take(pa.array(np.where(lettered, best, len(names) - 1))),
                    pa.array(np.where(lettered, score, 0.0)), pa.ListArray.from_arrays(pa.array(counts, pa.int32()), stretches),
                ], ["document", "language", "score", "stretches"])
    return run


def identify_languages(documents: DataFrame, labelled: DataFrame, id: str = "doc_id", text: str = "text", label: str = "lang",
                       keep: list[str] | None = None, per_label: int = 500, chars: int = 2000) -> DataFrame:
    """The language of every document, learned from ``labelled`` documents with the same columns.

    Returns ``document`` (a struct of the columns named by ``keep``, by default ``id``
    alone), ``language``, ``score`` (the mean probability of that language over the words) and
    ``stretches``: where in the text, in bytes, words of which language follow one another.
    Null texts and those without a letter are ``und`` with a score of 0, as are all texts where nothing is labelled.

    Training takes stretches of at most ``chars`` characters from about ``per_label`` texts
    of each language; what is broadcast has a fixed size for each language.
    """
    carried = F.struct(*[F.col(f"`{c}`") for c in keep or [id]]).alias("document")
    lettered = F.coalesce(F.col(f"`{text}`").rlike(r"\p{L}"), F.lit(False))
    rows = documents.select(carried, F.when(lettered, F.col(f"`{text}`")).alias("text"), lettered.alias("lettered"))
    kind = "array<struct<start: long, end: long, language: string>>"
    sample = sample_texts(labelled, id, text, label, per_label, chars)
    if not sample:
        return rows.select("document", F.lit("und").alias("language"), F.lit(0.0).alias("score"), F.array().cast(kind).alias("stretches"))
    schema = rows.select("document", F.lit("").alias("language"), F.lit(0.0).alias("score"), F.array().cast(kind).alias("stretches")).schema
    return rows.mapInArrow(_judged(train(*zip(*sample))), schema)
