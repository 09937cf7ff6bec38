"""Language identification by rank-order n-gram profiles.

A language's profile is the list of its most frequent character n-grams (one to three letters,
with word ends), in order of frequency. A text is ranked the same way, and the language whose
profile is nearest by the out-of-place distance wins: the sum, over the text's n-grams, of how far
each stands from its place in the profile, or the full profile length where it is missing.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROFILE_SIZE = 400
UNDETERMINED = "und"

_FLUSH_GRAMS = 1 << 20
_letters: list[np.ndarray] = []


class Profiles(NamedTuple):
    """Ranks of every known n-gram (rows, sorted by n-gram) in every language (columns)."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int


def grams(text: str) -> np.ndarray:
    """All n-grams of one to three characters within the words of a text, as 63-bit integers.

    Letters are lower-cased; everything else separates words. A separator may start or end an
    n-gram, so that beginnings and endings of words count.
    """
    if not _letters:
        _letters.append(np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000))
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4").astype(np.int64)
    codes = np.concatenate([[0], np.where(_letters[0][codes], codes, 0), [0]])
    codes = codes[(codes != 0) | np.concatenate([[True], codes[:-1] != 0])]
    pairs = codes[:-1] | codes[1:] << 21
    triples = (pairs[:-1] | codes[2:] << 42)[codes[1:-1] != 0]
    return np.concatenate([codes[codes != 0], pairs, triples]) if len(codes) > 1 else codes[:0]


def _counted(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, where = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(where, np.concatenate([n for _, n in parts])).astype(np.int64)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of n-grams by language, summed up within a task before they leave it."""
    counts: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

    def rows(lang: str) -> pa.RecordBatch:
        keys, n = _counted(counts.pop(lang))
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(keys), pa.string()), pa.array(keys), pa.array(n)], ["lang", "gram", "n"])

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            own = counts.setdefault(lang, [])
            own.append(np.unique(grams(text.as_py()), return_counts=True))
            if len(own) >= 256:
                counts[lang] = [_counted(own)]
                if len(counts[lang][0][0]) > _FLUSH_GRAMS:
                    yield rows(lang)
    for lang in list(counts):
        yield rows(lang)


def learn(labelled: DataFrame, text: str = "text", lang: str = "lang", size: int = PROFILE_SIZE) -> Profiles:
    """Profiles from every row that has a text and a language.

    Only the profiles reach the driver: `size` n-grams for each language.
    """
    counted = (
        labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text"))
        .dropna()
        .mapInArrow(_count_grams, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    found = counted.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= size).toPandas()
    languages = sorted(found["lang"].unique())
    known = np.unique(found["gram"].to_numpy(np.int64))
    ranks = np.full((len(known) + 1, len(languages)), size, np.int32)
    ranks[np.searchsorted(known, found["gram"]), [languages.index(x) for x in found["lang"]]] = found["place"] - 1
    return Profiles(languages, known, ranks, size)


def nearest(text: str | None, profiles: Profiles) -> tuple[str, float]:
    """The nearest language and how near it is: 1 for the very profile, 0 for nothing in common."""
    keys, n = np.unique(grams(text or ""), return_counts=True)
    if not len(keys) or not profiles.languages:
        return UNDETERMINED, 0.0
    top = keys[np.argsort(-n, kind="stable")[: profiles.size]]
    at = np.searchsorted(profiles.grams, top)
    at[profiles.grams[np.minimum(at, len(profiles.grams) - 1)] != top] = len(profiles.grams)
    ranks = profiles.ranks[at]
    moved = np.where(ranks < profiles.size, np.abs(ranks - np.arange(len(top))[:, None]), profiles.size).sum(0)
    best = int(np.argmin(moved))
    return profiles.languages[best], 1 - float(moved[best]) / (len(top) * profiles.size)


def _size(text: Column) -> Column:
    """Texts up to twice as long as each other count as equally long."""
    return F.floor(F.log2(F.length(text))).cast("int")


def usual_scores(labelled: DataFrame, profiles: Profiles, text: str = "text", lang: str = "lang") -> dict[str, list[float]]:
    """The median score of each language's own texts, by size: a text's length sways its score.

    Only texts that are recognised as what their label says count. A size without any takes the
    value of the nearest one that has some.
    """
    found = identify(F.col(text), profiles)
    scored = labelled.select(F.col(lang).alias("lang"), _size(F.col(text)).alias("size"), found.alias("found"))
    own = F.when(F.col("found.lang") == F.col("lang"), F.col("found.score"))
    medians: dict[str, dict[int, float]] = {}
    for row in scored.groupBy("lang", "size").agg(F.percentile_approx(own, 0.5, 1000).alias("median")).collect():
        if row["median"] is not None:
            medians.setdefault(row["lang"], {})[row["size"]] = row["median"]
    return {x: [known[min(known, key=lambda k: (abs(k - size), k))] for size in range(32)] for x, known in medians.items()}


def usual_score(text: Column, lang: Column, usual: dict[str, list[float]]) -> Column:
    """What texts of this language and length usually score; 0 for a language without such texts."""
    score = F.lit(0.0)
    for name, by_size in usual.items():
        score = F.when(lang == name, F.get(F.lit(by_size), _size(text))).otherwise(score)
    return score


def identify(text: Column, profiles: Profiles) -> Column:
    """struct(lang, score) of each whole text.

    A null text, or one without any letter, gives `und` and 0. Of equally near languages the first
    by name is taken.
    """

    @F.pandas_udf("lang string, score double")
    def identified(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([nearest(x, profiles) for x in texts], columns=["lang", "score"])

    return identified(text)
