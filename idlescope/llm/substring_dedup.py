"""Substring dedup by seeds and windows: remove passages that also stand elsewhere in a corpus.

Seeds are winnowed anchors: of all runs of SEED words inside a window of `size` words, the one with
the smallest hash. Equal windows have equal anchors at equal places, so every repeated window holds
a repeated seed. Seeds are counted over all texts; every window that a shared seed anchors is hashed,
and windows with equal hashes are merged into maximal repeats. No pairs of occurrences are formed, so a passage in a third of all
documents costs no more than its length times its copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idlescope.llm import text_arrays as ta
from idlescope.llm.distinct_texts import distinct_texts, text_key

SEED = 12


def anchors(words: np.ndarray, size: int) -> np.ndarray:
    """For each window of `size` word hashes, where the seed that anchors it begins."""
    if len(words) < size:
        return np.zeros(0, np.int64)
    seeds = ta.windows(words, min(SEED, size))
    choices = np.lib.stride_tricks.sliding_window_view(seeds, size - min(SEED, size) + 1)
    return choices.argmin(1) + np.arange(len(choices))


def remove_repeats(documents: DataFrame, text: str = "text", size: int = 35) -> DataFrame:
    """The documents with kept_text, n_words and n_removed after them.

    A word goes if a window of `size` words around it also begins at any other place, in the same
    document or another; all occurrences go. Windows are judged on the input. Words are runs of
    bytes that are no ASCII white space; the kept ones are joined by one space. A null text has no
    words, and texts shorter than a window stay as they are. Columns of the documents with these
    three names are replaced.
    """

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, words in _sliced(batch):
                found = [[], [], []]
                for row, key in enumerate(keys):
                    own = words.hash[words.first[row] : words.first[row + 1]]
                    at = np.unique(anchors(own, size))
                    found[0].append(ta.windows(own, min(SEED, size))[at])
                    found[1].append(np.full(len(at), key))
                    found[2].append(at)
                yield _rows(found, ["seed", "key", "at"])

    def extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared = batch.column("seeds")
            done = 0
            for keys, words in _sliced(batch):
                found = [[], [], []]
                for row, key in enumerate(keys):
                    own = words.hash[words.first[row] : words.first[row + 1]]
                    start = np.flatnonzero(np.isin(anchors(own, size), shared[done + row].values.to_numpy()))
                    found[0].append(ta.span_hashes(own, start, start + size, ta.WINDOW_BASE))
                    found[1].append(np.full(len(start), key))
                    found[2].append(start)
                done += len(keys)
                yield _rows(found, ["window", "key", "start"])

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, whole, copies, starts in zip(*(batch.column(x) for x in ("key", "text", "copies", "starts"))):
                words = whole.as_py().encode().split()
                stays = np.full(len(words), copies.as_py() < 2 or len(words) < size)
                if starts.is_valid and len(words):
                    change = np.zeros(len(words) + 1, np.int64)
                    at = starts.values.to_numpy()
                    np.add.at(change, at, 1)
                    np.add.at(change, at + size, -1)
                    stays &= np.cumsum(change[:-1]) == 0
                rows.append((key.as_py(), b" ".join(compress(words, stays)).decode(), len(words), int((~stays).sum())))
            columns = [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.int64(), pa.int64()))]
            if rows:
                yield pa.RecordBatch.from_arrays(columns, ["key", "kept_text", "n_words", "n_removed"])

    texts = distinct_texts(documents, text)
    seeded = texts.mapInArrow(seeds, "seed long, key long, at int")
    repeated = seeded.groupBy("seed").count().filter("count > 1").select("seed")
    shared = seeded.join(repeated, "seed").groupBy("key").agg(F.collect_list("at").alias("seeds"))
    stretched = texts.join(shared, "key").mapInArrow(extended, "window long, key long, start int")
    elsewhere = stretched.groupBy("window").count().filter("count > 1").select("window")
    repeats = stretched.join(elsewhere, "window").groupBy("key").agg(F.collect_list("start").alias("starts"))
    result = texts.join(repeats, "key", "left").mapInArrow(kept, "key long, kept_text string, n_words long, n_removed long")
    left = documents.drop("kept_text", "n_words", "n_removed")
    keyed = left.withColumn("_text_key", text_key(F.col(text)))
    return keyed.join(result.withColumnRenamed("key", "_text_key"), "_text_key").drop("_text_key")


def _sliced(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ta.Words]]:
    keys, done = batch.column("key").to_numpy(), 0
    for part in ta.slices(batch.column("text")):
        yield keys[done : done + len(part)], ta.split(part)
        done += len(part)


def _rows(columns: list[list[np.ndarray]], names: list[str]) -> pa.RecordBatch:
    first, key, at = (np.concatenate(x) for x in columns)
    return pa.RecordBatch.from_arrays([pa.array(first.view(np.int64)), pa.array(key), pa.array(at.astype(np.int32))], names)
