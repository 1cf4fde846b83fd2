"""Exact token counts at every prefix of a text.

Byte-pair encodings have a useful property: of all tokens that end a prefix,
exactly one may follow the encoding of what comes before it.  So one pass over a
word finds the last token, and with it the number of tokens, of each prefix.
Whole texts add up the counts of their words.  With these numbers, questions such
as "how many tokens has the text up to here" or "how much of it fits a budget"
need no further encoding.
"""

from __future__ import annotations

import functools
import itertools
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from heliomet.llm import spans
from heliomet.llm.chunks import ChunkTable, chunks, word_ends


class PrefixCounter:
    """Token counts of prefixes for a byte-pair tokenizer file whose words don't depend on white space around them."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        with open(tokenizer_file, encoding="utf-8") as f:
            model = json.load(f)["model"]
        self.suffix = model.get("end_of_word_suffix") or ""
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.ranks = {tuple(m): rank for rank, m in enumerate(merges)}
        # Tokens that may stand inside a word, and those that end one, without the mark for it.
        self.inner = set(model["vocab"])
        self.final = {t.removesuffix(self.suffix) for t in self.inner if t.endswith(self.suffix)}
        self.longest = max(map(len, self.inner))
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split if self.special else lambda text: [text]
        self.follows: tuple[dict, dict] = ({}, {})
        self.state: tuple[str, list[str], list[int]] = ("", [""], [0])
        self.table = ChunkTable(self._totals, np.int32)

    def _symbols(self, token: str, last: bool) -> list[str]:
        return [*token[:-1], token[-1] + self.suffix] if last else list(token)

    def _may_follow(self, before: str, token: str, last: bool) -> bool:
        """Whether merging both tokens' characters gives the two tokens again."""
        if len(self.follows[last]) > 1_000_000:
            self.follows[last].clear()
        parts = list(before) + self._symbols(token, last)
        while len(parts) > 1:
            ranks = [self.ranks.get(p, np.inf) for p in zip(parts, parts[1:])]
            best = min(ranks)
            if best == np.inf:
                break
            at = ranks.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        found = self.follows[last][before, token] = parts == [p for p in (before, token + self.suffix * last) if p]
        return found

    def _inner(self, word: str) -> tuple[list[str], list[int]]:
        """The last token and the number of tokens of every prefix that more of the word follows.

        What the word before has found for a common beginning is used again.
        """
        before, ends, counts = self.state
        same = 0
        for a, b in zip(before, word):
            if a != b:
                break
            same += 1
        ends, counts = ends[: same + 1], counts[: same + 1]
        for end in range(same + 1, len(word) + 1):
            self._extend(word, end, ends, counts)
        self.state = (word, ends, counts)
        return ends, counts

    def _extend(self, word: str, end: int, ends: list[str], counts: list[int]) -> None:
        """Add the last token and the number of tokens of ``word[:end]``."""
        for begin in range(max(0, end - self.longest), end):
            token = word[begin:end]
            if token in self.inner:
                may = self.follows[False].get((ends[begin], token))
                if may or may is None and self._may_follow(ends[begin], token, False):
                    break
        ends.append(token)
        counts.append(counts[begin] + 1)

    def _whole(self, word: str, end: int, ends: list[str], counts: list[int]) -> int:
        """The number of tokens of ``word[:end]`` taken as a whole word."""
        for begin in range(max(0, end - self.longest), end):
            token = word[begin:end]
            if token in self.final:
                may = self.follows[True].get((ends[begin], token))
                if may or may is None and self._may_follow(ends[begin], token, True):
                    return counts[begin] + 1
        raise ValueError(f"no token ends {word[:end]!r}")

    def word_counts(self, word: str) -> list[int]:
        """Tokens of ``word[:1]``, ``word[:2]`` and so on, each taken as a whole word."""
        found = self._inner(word)
        return [self._whole(word, end, *found) for end in range(1, len(word) + 1)]

    def _count(self, text: str) -> int:
        words = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(text))
        return sum(self._whole(word, len(word), *self._inner(word[:-1])) for word, _ in words)

    def _totals(self, new: list[bytes]) -> list[list[int]]:
        found: list = [None] * len(new)
        for at in sorted(range(len(new)), key=new.__getitem__):  # neighbours begin alike
            found[at] = [self._with_special(new[at].decode())]
        return found

    def _letters(self, text: str) -> list[str]:
        """The text in the smallest pieces that the normaliser changes independently, such as a letter with its marks."""
        clean = self.tokenizer.normalizer.normalize_str
        if text.isascii():  # a chunk has no two blanks side by side
            return list(text)
        found = [text[0]]
        for char in text[1:]:
            if clean(found[-1] + char) != clean(found[-1]) + clean(char):
                found[-1] += char
            else:
                found.append(char)
        return found

    def _word_letters(self, text: str) -> str:
        """Ordinary text within a word as the letters of its tokens."""
        return "".join(word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def _plain_counts(self, text: str) -> list[int]:
        """Token counts up to each character of a text in which special strings are ordinary text."""
        if not text:
            return []
        letters, clean = self._letters(text), self.tokenizer.normalizer.normalize_str
        places, whole = [0, *itertools.accumulate(len(clean(letter)) for letter in letters)], clean(text)
        total, words, counts = 0, [], [0]
        for word, (begin, end) in self.tokenizer.pre_tokenizer.pre_tokenize_str(whole):
            upto, known = self.word_counts(word), self.state[1:]
            sizes = [1] * (end - begin)
            if len(word) > end - begin:  # the word has a letter for each byte; take the last of each character
                sizes = [len(c.encode()) for c in whole[begin:end]]
            at = [0, *itertools.accumulate(sizes)]
            counts += [total] * (begin + 1 - len(counts)) + [total + upto[i - 1] for i in at[1:]]
            words.append((begin, end, word, at, known, total))
            total = counts[-1]
        counts += [total] * (places[-1] + 1 - len(counts))
        found, place = [], 0
        for letter, before, after in zip(letters, places, places[1:]):
            for size in range(1, len(letter)):
                while place < len(words) - 1 and words[place][1] <= before:
                    place += 1
                found.append(self._unfinished(clean(letter[:size]), before, counts[before], words[place] if words else None))
            found.append(counts[after])
        return found

    def _unfinished(self, letter: str, before: int, count: int, word: tuple | None) -> int:
        """Tokens of a text that ends in a letter without some of its marks."""
        more = self._word_letters(letter)
        if not more or word is None or not word[0] < before < word[1]:
            return count + self._count(letter)
        begin, _, letters, at, (ends, counts), total = word
        upto = at[before - begin]
        window = max(0, upto - self.longest)
        ends, counts = ends[window : upto + 1], counts[window : upto + 1]
        part = letters[window:upto] + more
        for end in range(upto - window + 1, len(part)):
            self._extend(part, end, ends, counts)
        return total + self._whole(part, len(part), ends, counts)

    def chunk_counts(self, text: str) -> list[int]:
        """Token counts up to each byte of a chunk; within a character, the count before it holds."""
        counts, total = [], 0
        for part, special in self._parts(text):
            # A special string counts as ordinary text until it is complete.
            upto = self._plain_counts(part + special[:-1])
            counts += [total + n for n in upto]
            if special:
                total += (upto[len(part) - 1] if part else 0) + 1
                counts.append(total)
        if text.isascii():
            return counts
        found, before = [], 0
        for char, count in zip(text, counts):
            found += [before] * (len(char.encode()) - 1) + [count]
            before = count
        return found

    def _parts(self, text: str) -> list[tuple[str, str]]:
        """Ordinary text and the special string after it, from left to right; the last special string is empty."""
        found = self.split_special(text)
        return list(zip(found[::2], [*found[1::2], ""]))

    def _with_special(self, text: str) -> int:
        """Tokens of a text in which special strings count as one each."""
        return sum((self._count(part) if part else 0) + bool(special) for part, special in self._parts(text))

    def counts(self, texts: pa.Array, budget: int) -> np.ndarray:
        """Bytes, tokens, and bytes of the longest prefix within ``budget`` tokens, of every text."""
        found = [np.zeros((3, 0), np.int64)]
        for _, _, data, bounds in spans.slices(texts):
            starts, ends, owners = chunks(bounds, spans.SPACES[data] | word_ends(data, self.special))
            slots = self.table.lookup(data, starts, ends)
            tokens = self.table.values[slots].astype(np.int64)
            sizes, total = np.diff(bounds) - 1, np.bincount(owners, tokens, len(bounds) - 1).astype(np.int64)
            fits, first = sizes.copy(), np.searchsorted(starts, bounds)
            for text in np.flatnonzero(total > budget):
                upto = np.cumsum(tokens[first[text] : first[text + 1]])
                over = int(np.argmax(upto > budget))
                at, rest = first[text] + over, budget - (upto[over - 1] if over else 0)
                inside = self.chunk_counts(data[starts[at] : ends[at]].tobytes().decode())
                fits[text] = starts[at] - bounds[text] + next(i for i, n in enumerate(inside) if n > rest)
            found.append(np.stack([sizes, total, fits]))
        return np.concatenate(found, axis=1)

    def stored(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Bytes and tokens of every chunk of every text; sums over the first chunks are counts of prefixes."""
        found = [[np.zeros(0, np.int64)] * 3]
        for _, _, data, bounds in spans.slices(texts):
            starts, ends, owners = chunks(bounds, spans.SPACES[data] | word_ends(data, self.special))
            slots = self.table.lookup(data, starts, ends)
            found.append([np.bincount(owners, minlength=len(bounds) - 1), ends - starts, self.table.values[slots]])
        sizes, lengths, tokens = map(np.concatenate, zip(*found))
        offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
        return tuple(pa.ListArray.from_arrays(offsets, pa.array(values, pa.int32())) for values in (lengths, tokens))

    def prefix_counts(self, text: str) -> list[int]:
        """The number of tokens of the text up to each of its bytes.

        Between a letter and a mark that belongs to it, the count can be one off
        if both follow an apostrophe.
        """
        found, total = [], 0
        for _, _, data, bounds in spans.slices(pa.array([text])):
            starts, ends, _ = chunks(bounds, spans.SPACES[data] | word_ends(data, self.special))
            for start, end in zip(starts, ends):
                found += [total + n for n in self.chunk_counts(data[start:end].tobytes().decode())]
                total = found[-1]
        return found


@functools.lru_cache(maxsize=2)
def counter(tokenizer_file: str) -> PrefixCounter:
    """The counter of a file, kept by each Python worker."""
    return PrefixCounter(tokenizer_file)


def count_tokens(documents: DataFrame, tokenizer_file: str, budget: int = 2048, text: str = "text",
                 keep: list[str] | None = None) -> DataFrame:
    """``document``, ``n_bytes``, ``n_tokens`` and ``fit_bytes`` of every text.

    ``fit_bytes`` is the length of the prefix that stays within ``budget`` tokens:
    the whole text, or up to the first byte with which the count exceeds it.  Null
    texts count as empty.  ``document`` is a struct of the columns named by ``keep``.
    """
    names = ["n_bytes", "n_tokens", "fit_bytes"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in spans.portions(batches):
            counts = counter(tokenizer_file).counts(batch["text"], budget)
            yield pa.record_batch([batch["document"], *map(pa.array, counts)], ["document", *names])

    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in keep or documents.columns]).alias("document"),
                            F.col(f"`{text}`").alias("text"))
    kind = rows.select("document").schema
    for name in names:
        kind = kind.add(name, "long")
    return rows.mapInArrow(run, kind)


def store_prefix_counts(documents: DataFrame, tokenizer_file: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``document``, ``chunk_bytes`` and ``chunk_tokens`` of every text, from which later questions are answered.

    A text is cut, mostly between words, where no token spans the cut.  The sums over the
    first entries of both arrays are the bytes and exact tokens of a prefix.  Null texts have no chunk.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in spans.portions(batches):
            yield pa.record_batch([batch["document"], *counter(tokenizer_file).stored(batch["text"])], ["document", "chunk_bytes", "chunk_tokens"])

    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in keep or documents.columns]).alias("document"), F.col(f"`{text}`").alias("text"))
    return rows.mapInArrow(run, rows.select("document", F.array().cast("array<int>").alias("chunk_bytes"), F.array().cast("array<int>").alias("chunk_tokens")).schema)


def bytes_within(budget: int, chunk_bytes: str = "chunk_bytes", chunk_tokens: str = "chunk_tokens") -> Column:
    """Bytes of the longest run of whole chunks, from the start of a text, that has at most ``budget`` tokens."""
    start = F.struct(F.lit(0).cast("long").alias("bytes"), F.lit(0).cast("long").alias("tokens"))
    grown = F.aggregate(F.arrays_zip(F.col(chunk_bytes).alias("b"), F.col(chunk_tokens).alias("t")), start, lambda at, chunk: F.struct(
        (at["bytes"] + F.when(at["tokens"] + chunk["t"] <= budget, chunk["b"]).otherwise(0)).alias("bytes"),
        (at["tokens"] + chunk["t"]).alias("tokens")))
    return grown["bytes"]


def tokens_upto(size: Column, chunk_bytes: str = "chunk_bytes", chunk_tokens: str = "chunk_tokens") -> Column:
    """Tokens of the whole chunks within the first ``size`` bytes of a text."""
    start = F.struct(F.lit(0).cast("long").alias("bytes"), F.lit(0).cast("long").alias("tokens"))
    grown = F.aggregate(F.arrays_zip(F.col(chunk_bytes).alias("b"), F.col(chunk_tokens).alias("t")), start, lambda at, chunk: F.struct(
        (at["bytes"] + chunk["b"]).alias("bytes"), (at["tokens"] + F.when(at["bytes"] + chunk["b"] <= size, chunk["t"]).otherwise(0)).alias("tokens")))
    return grown["tokens"]
