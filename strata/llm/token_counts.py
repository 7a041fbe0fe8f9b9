"""Token counts at every prefix of a text, for byte-level BPE tokenizers.

The last token of a text's encoding is the one that ends there and that the merges
leave apart from the token before it. So the count at a prefix is one more than the
count where its last token starts, and one pass from left to right finds the counts
of all prefixes of a word. Words repeat, so a task keeps the counts of those it has
met. A text's counts are stored as steps from one code point to the next. They tell
how many tokens any cut of it has, and which cut fits a budget, without encoding again.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from tokenizers import Tokenizer

KEPT = 500_000  # words, and pairs of tokens, whose results a task keeps
SHORTENED = ("'re", "'ve", "'ll")


class Words:
    """Splits texts into the words that a byte-level tokenizer encodes one by one.

    Characters are sorted into letters, digits, blanks and others as they appear,
    by asking the tokenizer: its version of Unicode may differ from Python's.
    """

    def __init__(self, split):
        self._split = split
        self._letters, self._digits, self._blanks, self._others = "a", "1", " ", "!"
        self._known: set[str] = set()
        self._learn(set())

    def _learn(self, characters: set[str]) -> None:
        for c in characters:
            if len(self._split(f"a{c}a")) == 1:
                self._letters += c
            elif len(self._split(f"1{c}1")) == 1:
                self._digits += c
            elif len(self._split(f"!{c}!")) > 1:
                self._blanks += c
        self._known |= characters
        a, n, s = self._letters, self._digits, self._blanks
        self._word = re.compile(f"'(?:[stmd]|re|ve|ll)| ?[{a}]+| ?[{n}]+| ?[^{s}{a}{n}]+|[{s}]+(?![^{s}])|[{s}]+")
        self._run = re.compile(f"[{s}][{s}]+(?=[^{s}])")

    def of(self, text: str) -> list[str]:
        if not self._known.issuperset(text):
            self._learn(set(text) - self._known)
        return self._word.findall(text)

    def runs(self, text: str) -> Iterator[re.Match]:
        """Two or more blanks before a word, in a text that was split before."""
        return self._run.finditer(text) if text else iter(())


class WordSteps(dict):
    """For each word, how the number of tokens changes from one code point to the next."""

    def __init__(self, tokenizer: Tokenizer):
        self._model, split = tokenizer.model, tokenizer.pre_tokenizer.pre_tokenize_str
        self._vocabulary = frozenset(tokenizer.get_vocab(with_added_tokens=False))
        self._longest = max(map(len, self._vocabulary))
        self._apart: dict[tuple[str, str], bool] = {}
        # the character that stands for each byte in the vocabulary, from texts that hold all bytes there are in UTF-8
        samples = map(chr, [*range(0x800), *range(0x800, 0xD800, 0x800), *range(0xE000, 0x110000, 0x1000)])
        self._coded = {byte: part for c in samples for byte, part in zip(c.encode(), "".join(p for p, _ in split(c)))}

    def _last_token(self, coded: str, last: list[str], end: int) -> tuple[int, str]:
        """Where the last token of the first `end` bytes starts, and the token."""
        for start in range(max(0, end - self._longest), end):
            token = coded[start:end]
            if token in self._vocabulary:
                pair = last[start], token
                if pair not in self._apart:
                    if len(self._apart) >= KEPT:
                        self._apart.clear()
                    self._apart[pair] = [t.value for t in self._model.tokenize("".join(pair))] == [t for t in pair if t]
                if self._apart[pair]:
                    return start, token
        raise ValueError(f"the vocabulary lacks {coded[end - 1]!r}")

    def counts(self, word: str) -> list[int]:
        """Tokens of the first 0, 1, 2, ... code points of one word."""
        if word in SHORTENED:  # only whole ones are words of their own
            return [0, 1, 2, self._counts(word)[-1]]
        counts = self._counts(word)
        return counts if word.isascii() else [counts[at] for at in accumulate((len(c.encode()) for c in word), initial=0)]

    def _counts(self, word: str) -> list[int]:
        coded, apart = word.encode().decode("latin-1").translate(self._coded), self._apart
        counts, last, start = [0], [""], 0
        for end in range(1, len(coded) + 1):
            # most often the last token grows, or a byte starts a new one
            token = coded[start:end]
            if not apart.get((last[start], token)):
                token = coded[end - 1]
                if apart.get((last[end - 1], token)):
                    start = end - 1
                else:
                    start, token = self._last_token(coded, last, end)
            counts.append(counts[start] + 1)
            last.append(token)
        return counts

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KEPT:
            self.clear()
        counts = self.counts(word)
        steps = self[word] = array("h", map(int.__sub__, counts[1:], counts)).tobytes()
        return steps


class PrefixCounts:
    """Exact token counts of the prefixes of texts, as the tokenizer in `file` gives them."""

    def __init__(self, file: str):
        tokenizer = Tokenizer.from_file(file)
        split = tokenizer.pre_tokenizer.pre_tokenize_str
        if split("a b") != [("a", (0, 1)), ("Ġb", (1, 3))]:
            raise ValueError(f"{file} is not a byte-level tokenizer")
        self._words, self._steps = Words(split), WordSteps(tokenizer)
        special = sorted((t.content for t in tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self._special = re.compile(f"({'|'.join(map(re.escape, special))})") if special else None

    def _plain(self, text: str) -> np.ndarray:
        steps = b"".join(map(self._steps.__getitem__, self._words.of(text)))
        counts = np.cumsum(np.frombuffer(steps, np.int16), dtype=np.int64)
        for run in self._words.runs(text):  # the last blank belongs to the next word, unless the prefix ends there
            a, b = run.span()
            counts[b - 1] = (counts[a - 1] if a else 0) + self._steps.counts(run[0])[-1]
        return counts

    def of(self, text: str) -> np.ndarray:
        """Tokens of the first 1, 2, ... code points of `text`. Special tokens count as one where they are complete."""
        parts = self._special.split(text) if self._special else [text]
        found, before = [], 0
        for plain, special in zip(parts[::2], [*parts[1::2], ""]):
            counts = self._plain(plain + special[:-1]) + before
            found.append(counts)
            if special:
                before = (int(counts[len(plain) - 1]) if plain else before) + 1
                found.append(np.array([before]))
        return np.concatenate(found)


def count_tokens(docs: DataFrame, file: str, budget: int = 512, steps: bool = False, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """The id, `n_bytes`, `n_tokens` and `n_fitting` of every row: the size of its text
    in UTF-8, its tokens, and the code points of its longest prefix with at most
    `budget` tokens. With `steps`, the counts at all prefixes follow as well, for
    `tokens_before` and `fitting`.

    `file` is a byte-level BPE tokenizer that every executor can read. No special
    tokens are added; those that a text spells out count as one. Null texts count as
    empty, repeated rows are counted alike, whole texts are read, and other columns
    are ignored.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefixes = PrefixCounts(file)
        for batch in batches:
            texts, totals, fits, stored = batch.column(1), [], [], []
            for text in texts:
                counts = prefixes.of(text.as_py())
                totals.append(int(counts[-1]) if len(counts) else 0)
                fits.append(_longest_within(counts, budget))
                if steps:
                    stored.append(np.diff(counts, prepend=0).astype("<i2").tobytes())
            columns = [batch.column(0), pc.binary_length(texts).cast(pa.int64()), pa.array(totals, pa.int64()), pa.array(fits, pa.int64())]
            names = [id_col, "n_bytes", "n_tokens", "n_fitting"]
            if steps:
                columns, names = [*columns, pa.array(stored, pa.binary())], [*names, "steps"]
            yield pa.RecordBatch.from_arrays(columns, names)

    source = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")))
    id_type = source.schema[0].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, n_bytes long, n_tokens long, n_fitting long" + (", steps binary" if steps else "")
    return source.mapInArrow(count, schema)


def _longest_within(counts: np.ndarray, budget: int) -> int:
    """A longer prefix may have fewer tokens, so the last one that fits counts."""
    within = np.flatnonzero(counts <= budget)
    return int(within[-1]) + 1 if len(within) else 0


@F.pandas_udf(LongType())
def tokens_before(steps: pd.Series, end: pd.Series) -> pd.Series:
    """Tokens of the first `end` code points of a text, by its stored steps."""
    return pd.Series([int(np.frombuffer(s, "<i2")[:e].sum(dtype=np.int64)) for s, e in zip(steps, end)], dtype="int64")


@F.pandas_udf(LongType())
def fitting(steps: pd.Series, budget: pd.Series) -> pd.Series:
    """Code points of the longest prefix of a text with at most `budget` tokens, by its stored steps."""
    counts = (np.cumsum(np.frombuffer(s, "<i2"), dtype=np.int64) for s in steps)
    return pd.Series([_longest_within(c, b) for c, b in zip(counts, budget)], dtype="int64")
