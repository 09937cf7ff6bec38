"""Collocations: phrases whose words stand together more often than their parts suggest.

Phrases are mined as in SON partitioning. The corpus is split into a few shards. A phrase that is
frequent in all of it must be frequent in one shard, for a support lowered to the shard's share. So
each shard is mined completely first, and then all phrases that any shard found are counted exactly
over the whole corpus. Shards are mined by all executors together, and a longer phrase is looked at
only if every two neighbouring words in it were found before.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from idlescope.llm import text_arrays as ta
from idlescope.plans.publish import checkpoint_root

#: Every shard lowers the support and so adds phrases to the second count that are rare in the whole corpus.
#: A shard's number takes 1 bit of a key, its support 5.
SHARDS, SHARD_BITS, SUPPORT_BITS = 2, 1, 5
#: Bits of a key that are shuffled. Phrases that share a key are counted together, which only lets more through.
KEY_BITS = 48
MOST_SUPPORT = (1 << SUPPORT_BITS) - 1
LONGEST = 4
#: Bits of the filter that carries the phrases found to all tasks (16 MB). A fuller one lets more through, never less.
FILTER_BITS = 1 << 27
#: Where a key's two places in the filter begin: its lowest and its highest 27 bits of hash. One place alone lets
#: through rare phrases in proportion to the phrases found, so their number would grow with the square of the corpus.
PLACES = SHARD_BITS + SUPPORT_BITS, KEY_BITS - 27
#: Words held at a time, and bytes of text split into words at a time.
HELD, SLICE_BYTES = 1 << 20, 1 << 19

_BREAK = ta.byte_set((0x0A, 0x0D)) | np.isin(np.arange(256), list(b".,;:!?"))
_SEPARATOR = _BREAK | ta.byte_set((0x20, 0x20), (0x09, 0x09))
_BLOCK = 1 << 15  #: bits in one row of Spark's bitmap functions


class Slice(NamedTuple):
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray  #: of each word
    piece: np.ndarray  #: number of the piece of text that a word stands in
    row: np.ndarray  #: of the batch


def _slices(texts: pa.Array) -> Iterator[Slice]:
    done = 0
    for part in ta.slices(texts, SLICE_BYTES):
        words = ta.split(part, _SEPARATOR, ta.LOWER)
        row = np.repeat(np.arange(len(part)), np.diff(words.first))
        breaks = np.concatenate([[0], np.cumsum(_BREAK[words.data])])
        yield Slice(words.data, words.start, words.end, words.hash, breaks[words.start] + row, done + row)
        done += len(part)


def _phrases(part: Slice, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first word of every phrase of `size` words, and the phrases' hashes."""
    n = max(0, len(part.hash) - size + 1)
    at = np.flatnonzero(part.piece[:n] == part.piece[size - 1 : size - 1 + n])
    return at, (ta.windows(part.hash, size) if size > 1 else part.hash)[at]


def _in_language(hashes: np.ndarray, language: np.ndarray) -> np.ndarray:
    return ta.mix(hashes + language)


def _found(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Whether both places of each hash are set."""
    at = np.arange(len(hashes))
    for shift in PLACES:
        place = (hashes[at] >> np.uint64(shift)) & np.uint64(FILTER_BITS - 1)
        at = at[(bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1]
    found = np.zeros(len(hashes), bool)
    found[at] = True
    return found


def _known_pairs(part: Slice, language: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """How many of the pairs of neighbouring words before each word were found; one more place at the end."""
    at, pairs = _phrases(part, 2)
    known = np.zeros(len(part.hash) + 1, np.int64)
    known[at + 1] = _found(_in_language(pairs, language[part.row[at]]), bits)
    return np.cumsum(known)


def _in_parts(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Batches that Spark can take over without holding many rows at once."""
    for start in range(0, rows.num_rows, 1 << 16):
        yield rows.slice(start, 1 << 16)


def _miner(sizes: tuple[int, ...], pairs):
    """Counts phrases of some sizes for each shard; with a filter of pairs, those made of found pairs only."""
    hashed = np.uint64((1 << KEY_BITS) - (1 << (SHARD_BITS + SUPPORT_BITS)))

    def count(held: list[np.ndarray]) -> pa.RecordBatch:
        keys, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])

    def mined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, words = [], 0
        for batch in batches:
            language = batch.column("language").to_numpy().view(np.uint64)
            mark = batch.column("mark").to_numpy().astype(np.uint64)
            for part in _slices(batch.column("text")):
                known = _known_pairs(part, language, pairs.value) if pairs else None
                for size in sizes:
                    at, hashes = _phrases(part, size)
                    if pairs:
                        whole = known[at + size - 1] - known[at] == size - 1
                        at, hashes = at[whole], hashes[whole]
                    row = part.row[at]
                    held.append((_in_language(hashes, language[row]) & hashed) | mark[row])
                words += len(part.hash)
                if words > HELD:
                    yield from _in_parts(count(held))
                    held, words = [], 0
        if held:
            yield from _in_parts(count(held))

    return mined


def _counter(filters):
    """Counts the phrases that the filters let through, as text; the phrase '' counts all words."""

    def flush(held: list[tuple], languages: np.ndarray, texts: list[np.ndarray]) -> pa.RecordBatch:
        hashes, *places = zip(*held)
        _, first, n = np.unique(np.concatenate(hashes), return_index=True, return_counts=True)
        number, start, end, language = (np.concatenate(x)[first].tolist() for x in places)
        names = languages[language]
        raw = [x.tobytes() for x in texts]
        said = [b" ".join(raw[i][a:b].split()).decode() for i, a, b in zip(number, start, end)]
        rows = pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(said, pa.string()), pa.array(n)], ["lang", "phrase", "n"])
        # Neighbours that begin alike take less room in the shuffle.
        return rows.sort_by([("lang", "ascending"), ("phrase", "ascending")])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, code = np.unique(np.array(batch.column("lang").to_pylist(), object), return_inverse=True)
            language = batch.column("language").to_numpy().view(np.uint64)
            held, texts, words = [], [], 0
            totals = np.zeros(len(names), np.int64)
            for part in _slices(batch.column("text")):
                totals += np.bincount(code[part.row], minlength=len(names))
                for size in range(1, LONGEST + 1):
                    at, hashes = _phrases(part, size)
                    hashes = _in_language(hashes, language[part.row[at]])
                    passed = _found(hashes, filters[size > 2].value)
                    at = at[passed]
                    places = np.full(len(at), len(texts)), part.start[at], part.end[at + size - 1], code[part.row[at]]
                    held.append((hashes[passed], *(x.astype(np.int32) for x in places)))
                texts.append(part.data)
                words += len(part.hash)
                if words > HELD:
                    yield from _in_parts(flush(held, names, texts))
                    held, texts, words = [], [], 0
            if held:
                yield from _in_parts(flush(held, names, texts))
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array([""] * len(names)), pa.array(totals)], ["lang", "phrase", "n"])

    return counted


def _shared_filter(found: DataFrame):
    """The keys of a frame as a broadcast bitmap of FILTER_BITS, whatever their number."""
    places = F.array(*(F.shiftrightunsigned("key", shift).bitwiseAND(F.lit(FILTER_BITS - 1)) + 1 for shift in PLACES))
    # Spark's bitmap functions count places and blocks from 1.
    rows = found.select(F.explode(places).alias("place")).groupBy(F.bitmap_bucket_number("place").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")
    )
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in rows.toLocalIterator():
        start = (row["block"] - 1) * _BLOCK // 8
        bits[start : start + _BLOCK // 8] |= np.frombuffer(row["bits"], np.uint8)
    return found.sparkSession.sparkContext.broadcast(bits)


def frequent_phrases(documents: DataFrame, text: str = "text", lang: str = "lang", support: int = 30) -> DataFrame:
    """lang, phrase and n for every phrase of 1 to 4 words said `support` times or more in a language.

    Texts are lower-cased (A-Z) and end a phrase at `.,;:!?` and line breaks; overlapping places all
    count. A null text is empty, a null language `und`. The phrase '' holds the number of all words.
    """
    spark = documents.sparkSession
    own = F.coalesce(F.col(text), F.lit(""))
    named = documents.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), own.alias("text"), F.pmod(F.xxhash64(own), F.lit(SHARDS)).alias("shard"))
    sizes = named.groupBy("lang", "shard").agg(F.sum(F.length("text")).alias("size"))
    whole = sizes.groupBy("lang").agg(F.sum("size").alias("whole"))
    # A few rows for each language. Any shares that add up to one keep every frequent phrase.
    share = F.greatest(F.lit(1), F.ceil(F.lit(min(support, MOST_SUPPORT)) * F.col("size") / F.greatest("whole", F.lit(1)) - 1e-9))
    marks = sizes.join(whole, "lang").select("lang", "shard", (F.col("shard") * (MOST_SUPPORT + 1) + share).cast("long").alias("mark"))
    known = {(row["lang"], row["shard"]): row["mark"] for row in marks.collect()}
    names = F.create_map(*(F.lit(x) for (name, shard), mark in known.items() for x in (f"{shard} {name}", mark))) if known else None
    mark = names[F.concat_ws(" ", "shard", "lang")] if known else F.lit(1).cast("long")
    given = named.select("lang", F.xxhash64("lang").alias("language"), mark.alias("mark"), "text")

    filters = []
    for lengths in ((1, 2), tuple(range(3, LONGEST + 1))):
        mined = given.drop("lang").mapInArrow(_miner(lengths, filters[0] if filters else None), "key long, n long")
        local = mined.groupBy("key").agg(F.sum("n").alias("n"))
        filters.append(_shared_filter(local.filter(F.col("n") >= F.col("key").bitwiseAND(F.lit(MOST_SUPPORT)))))
    counted = given.drop("mark").mapInArrow(_counter(filters), "lang string, phrase string, n long")
    return counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).filter((F.col("n") >= support) | (F.col("phrase") == ""))


def collocations(documents: DataFrame, text: str = "text", lang: str = "lang", support: int = 30, most: int = 2000) -> DataFrame:
    """The `most` best phrases of 2 to 4 words of each language, by how firmly their parts hold together.

    score is 2000000 * a / (l + r), rounded down, where a counts the phrase and l and r the two parts
    of the cut that gives the lowest score (the first such cut). A phrase is left out if a longer one
    around it is said at least 80 % as often. n counts all words of the language. Ties go to the
    higher count, then to the first phrase in byte order. Empty without frequent phrases.
    """
    checkpoint_root(documents.sparkSession)
    counts = frequent_phrases(documents, text, lang, support).checkpoint()
    frequent = counts.filter("phrase != ''")
    words = F.split("phrase", " ")
    candidates = frequent.filter(F.instr("phrase", " ") > 0).select("lang", "phrase", F.col("n").alias("a"), words.alias("words"))

    def joined(first, length):
        return F.array_join(F.slice("words", first, length), " ")

    size = F.size("words")
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1))).select(
        "lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("left"), joined(F.col("k") + 1, size - F.col("k")).alias("right")
    )
    lefts = frequent.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    rights = frequent.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    score = F.expr("CAST(a AS DECIMAL(20, 0)) * 2000000BD div (CAST(l AS DECIMAL(20, 0)) + r)")
    scored = cuts.join(lefts, ["lang", "left"]).join(rights, ["lang", "right"]).withColumn("score", score)
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda first: F.array_join(F.slice("words", first, n), " "))))
    around = candidates.filter(size > 2).select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    own = lowest.join(around, ["lang", "phrase"], "left")
    # 100 * longer >= 80 * a, without passing 64 bits.
    kept = own.filter(F.col("longer").isNull() | (F.col("longer").cast("decimal(20,0)") * 5 < F.col("a").cast("decimal(20,0)") * 4))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
    totals = counts.filter("phrase = ''").select("lang", "n")
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
