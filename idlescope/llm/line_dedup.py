"""Line dedup: remove passages of two lines or more that also stand in other documents.

A rolling hash over every two neighbouring lines finds what may be repeated, and equal hashes are
compared by their bytes. All repeated pairs of a text together cover its repeated passages from the
first line to the last, however short they are and whatever stands around them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idlescope.llm import text_arrays as ta
from idlescope.llm.distinct_texts import distinct_texts, text_key


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of every two neighbouring lines, and which line of the text is the first of them."""
    for batch in batches:
        keys, done = batch.column("key").to_numpy(), 0
        for part in ta.slices(batch.column("text")):
            lines = ta.split(part, ta.NEW_LINE)
            row = np.repeat(np.arange(len(part)), np.diff(lines.first))
            at = np.flatnonzero(row[1:] == row[:-1])
            columns = [ta.windows(lines.hash, 2)[at].view(np.int64), keys[done + row[at]], at - lines.first[row[at]]]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["hash", "key", "place"])
            done += len(part)


def _lines(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, bytes]]:
    """First and last byte of each text's lines, and the text. Empty lines do not count."""
    for part in ta.slices(texts):
        lines = ta.split(part, ta.NEW_LINE)
        for row in range(len(part)):
            own = slice(*lines.first[row : row + 2])
            yield lines.start[own] - lines.rows[row], lines.end[own] - lines.rows[row], part[row].as_py()


def _bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kinds = pa.binary(), batch.schema.field("first").type, pa.int64(), pa.int64()
        rows, size = [], 0
        for key, first, places, (start, end, whole) in zip(*(batch.column(x) for x in ("key", "first", "places")), _lines(batch.column("text"))):
            for at in places.as_py():
                rows.append((whole[start[at] : end[at]] + b"\n" + whole[start[at + 1] : end[at + 1]], first.as_py(), key.as_py(), at))
                size += len(rows[-1][0])
                if size > ta.SLICE_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds)], ["pair", "first", "key", "place"])
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds)], ["pair", "first", "key", "place"])


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, removed = [], []
        for places, (start, end, whole) in zip(batch.column("places"), _lines(batch.column("text"))):
            goes = np.zeros(len(start) + 2, np.int8)
            pairs = places.values.to_numpy() + 1
            goes[pairs] = goes[pairs + 1] = 1
            edges = np.diff(goes)
            parts, at = [], 0
            for first, last in zip(np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1):
                parts.append(whole[at : start[first]])
                at = end[last] + (whole[end[last] : end[last] + 1] == b"\n")
            texts.append(b"".join([*parts, whole[at:]]).decode())
            removed.append(int(goes.sum()))
        yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(texts, pa.string()), pa.array(removed, pa.int64())], ["key", "text", "removed"])


def remove_repeated_chunks(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with repeated passages cut out of their texts, and n_removed_lines after them.

    A line goes if it and a neighbour stand, in the same order, in a document with a smaller id or
    further up in the same one (without a line in common), so every line stays where it stands first.
    Empty lines between two lines are ignored. A text of several lines that is equal to one with a
    smaller id becomes empty; such copies are told by 128 bits of hashes, all other passages by their
    bytes. Repeated rows of one id count as one. A null text stays null; texts of less than two lines
    never change. A column named n_removed_lines is replaced.
    """
    own = F.coalesce(F.col(text), F.lit(""))
    seal = F.xxhash64(F.lit(1), own)
    row = F.struct(F.col(id).isNull().alias("unnamed"), F.col(id).alias("id"), seal.alias("seal"))
    held = documents.groupBy(text_key(F.col(text)).alias("key")).agg(F.min(row).alias("row"), F.count(F.lit(1)).alias("n"))
    firsts = held.select("key", F.col("row.id").alias("first"))
    texts = distinct_texts(documents.filter(F.instr(own, "\n") > 0), text)
    hashed = texts.mapInArrow(_hashed, "hash long, key long, place long")
    twice = hashed.groupBy("hash").count().filter("count > 1").select("hash")
    suspects = hashed.join(twice, "hash").groupBy("key").agg(F.collect_list("place").alias("places")).join(firsts, "key")
    id_type = documents.schema[id].dataType.simpleString()
    pairs = texts.join(suspects, "key").mapInArrow(_bytes, f"pair binary, first {id_type}, key long, place long")
    place = F.struct(F.col("first").isNull(), "first", "key", "place")
    stays = pairs.groupBy("pair").agg(F.min(place).alias("stays"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    goes = pairs.join(stays, "pair").filter((F.col("key") != F.col("stays.key")) | (F.col("place") > F.col("stays.place") + 1))
    cut = texts.join(goes.groupBy("key").agg(F.collect_list("place").alias("places")), "key")
    cut = cut.mapInArrow(_without, "key long, text string, removed long")
    copied = held.filter("n > 1").select("key", F.col("row.id").alias("_first"), F.col("row.seal").alias("_seal"))
    changes = cut.select("key", F.col("text").alias("_cut"), "removed").join(copied, "key", "full")
    is_copy = (F.col("_seal") == seal) & ~F.col(id).eqNullSafe(F.col("_first")) & own.rlike(r"[^\n]\n+[^\n]")
    lines = F.regexp_count(own, F.lit(r"[^\n]+")).cast("long")
    return (
        documents.drop("n_removed_lines").withColumn("_text_key", text_key(F.col(text)))
        .join(changes.withColumnsRenamed({"key": "_text_key", "removed": "n_removed_lines"}), "_text_key", "left")
        .withColumn("n_removed_lines", F.when(is_copy, lines).otherwise(F.coalesce("n_removed_lines", F.lit(0))))
        .withColumn(text, F.when(is_copy, F.lit("")).otherwise(F.coalesce("_cut", text)))
        .drop("_text_key", "_cut", "_first", "_seal")
    )
