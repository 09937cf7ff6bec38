"""Quality rules on repetition inside a text, from its suffix array.

The suffixes of a text's words are sorted by prefix doubling. Neighbours in that order share the
longest common prefixes, and every interval of equal prefixes is a maximal repeated substring. The
union of their spans gives the share of the text that repeats, the longest prefix the longest repeat.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from idlescope.llm import text_arrays as ta

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
WINDOW = 5


class Limits(NamedTuple):
    """When a text is dropped. Lengths are in words."""

    least_words: int = 10
    most_window_percent: int = 20  #: of words in 5-word windows that occur twice or more
    least_repeat: int = 4  #: shorter repeats are usual in any language, those of WINDOW words count as windows already
    most_repeat_share: float = 0.7  #: of words in repeated substrings; a line said twice covers up to 0.6 of a short good text
    most_repeat: int = 60  #: the longest repeated substring


FIELDS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, repeat_share double, longest_repeat long, base_failed boolean, kept boolean"


def repeat_lengths(words: np.ndarray) -> np.ndarray:
    """For each word of a text, the length of the longest substring from there that occurs twice."""
    n = len(words)
    if n < 2:
        return np.zeros(n, np.int64)
    rank = np.unique(words, return_inverse=True)[1].astype(np.int64)
    levels, size = [rank], 1
    while rank.max() + 1 < n:
        after = np.zeros(n, np.int64)
        after[:-size] = rank[size:] + 1
        rank = np.unique(rank * (n + 1) + after, return_inverse=True)[1]
        levels.append(rank)
        size *= 2
    order = np.argsort(rank)
    left, right = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(n - 1, np.int64)
    for level in range(len(levels) - 1, -1, -1):
        inside = np.maximum(left, right) < n
        same = inside & (levels[level][np.minimum(left, n - 1)] == levels[level][np.minimum(right, n - 1)])
        step = same * (1 << level)
        left, right, shared = left + step, right + step, shared + step
    longest = np.zeros(n, np.int64)
    longest[order[:-1]] = shared
    longest[order[1:]] = np.maximum(longest[order[1:]], shared)
    return longest


def covered(lengths: np.ndarray) -> int:
    """How many places lie in the union of the spans [i, i + lengths[i])."""
    at = np.arange(len(lengths))
    return int((np.maximum.accumulate(at + lengths) > at).sum()) if len(lengths) else 0


def windows_twice(words: np.ndarray, size: int = WINDOW) -> int:
    """How many words lie in windows of `size` words that occur twice or more, the first included."""
    own = ta.windows(words, size)
    if not len(own):
        return 0
    _, where, n = np.unique(own, return_inverse=True, return_counts=True)
    lengths = np.zeros(len(words), np.int64)
    lengths[: len(own)] = np.where(n[where] > 1, size, 0)
    return covered(lengths)


def measure_texts(texts: pa.Array, limits: Limits) -> list[tuple]:
    """The fields of FIELDS for each text of a slice."""
    words, lines = ta.split(texts), ta.split(texts, ta.NEW_LINE)
    begins = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
    chars = np.concatenate([[0], np.cumsum(begins[words.end] - begins[words.start])])
    symbols = np.concatenate([[0], np.cumsum(SYMBOLS[words.data])])
    with_word = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
    rows = []
    for row in range(len(texts)):
        low, high = words.first[row : row + 2]
        own, n = words.hash[low:high], int(high - low)
        said = slice(*lines.first[row : row + 2])
        said = lines.hash[said][with_word[said]]
        twice = windows_twice(own)
        failed = n < limits.least_words or 100 * twice > limits.most_window_percent * n
        lengths = repeat_lengths(own)
        longest = int(lengths.max(initial=0))
        share = covered(np.where(lengths >= limits.least_repeat, lengths, 0)) / max(n, 1)
        rows.append((
            n, int(chars[high] - chars[low]), int(symbols[words.rows[row + 1]] - symbols[words.rows[row]]),
            len(said) - len(np.unique(said)), twice, share, longest, failed,
            not failed and share <= limits.most_repeat_share and longest <= limits.most_repeat,
        ))
    return rows


def measure(text: Column, limits: Limits = Limits()) -> Column:
    """Counts and verdict of each whole text.

    A null text counts as one without words, and fails. base_failed: too few words or too many
    words in repeated 5-word windows. kept: the text passes every limit.
    """
    names = [field.split()[0] for field in FIELDS.split(", ")]

    @F.arrow_udf(FIELDS)
    def measured(texts: pa.Array) -> pa.Array:
        rows = [row for part in ta.slices(texts) for row in measure_texts(part, limits)]
        return pa.StructArray.from_arrays([pa.array(x) for x in zip(*rows)], names)

    return measured(text)
