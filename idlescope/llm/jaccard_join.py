"""Similarity groups of documents by the Jaccard similarity of their word n-grams, exactly.

The join is size-aware. Light sets enumerate subsets of a fixed size: two sets that are similar
enough share one whole. Heavy sets go through inverted lists: ordered from rare to frequent, similar
sets share an element among their first ones, so each set enters only the lists of these. Where
light ends and heavy begins follows from what both would cost on the data at hand.

Groups need no all-pairs comparison. In each list the set with the fewest rare elements, the likely
source of the others, is compared with every other one; links merge sets into components. Then only
members of one list that are still in different components are compared. Every comparison counts
the whole intersection.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idlescope.llm import text_arrays as ta
from idlescope.llm.distinct_texts import distinct_texts, text_key
from idlescope.operators.components import connected_components
from idlescope.plans.publish import checkpoint_root

WORDS, PERCENT = 5, 80

#: The most frequent elements, so many at most, are ordered by how frequent they are; all others come
#: before them.
MOST_FREQUENT = 1 << 21

#: So many text keys (8 bytes each) are sent to every task; more are joined by a shuffle.
BROADCAST_KEYS = 1 << 20

_TASK_COUNTS = 1 << 22


def shingle_set(words: np.ndarray, size: int = WORDS) -> np.ndarray:
    """Hashes of the distinct runs of `size` words, sorted; of all words at once if there are fewer."""
    return np.unique(ta.windows(words, min(size, len(words)))) if len(words) else words


def least_partner(n: int, percent: int = PERCENT) -> int:
    """The smallest set that a set of n elements can be similar to; they share that many at least."""
    return -(-percent * n // 100)


def subset_sizes(n: int, percent: int = PERCENT) -> list[int]:
    """Sizes of subsets by which a set of n elements meets all similar sets, smaller and larger."""
    return sorted({least_partner(m, percent) for m in range(n, 100 * n // percent + 1)} & set(range(1, n + 1)))


def heaviest_light(list_length: float, percent: int = PERCENT) -> int:
    """The largest size at which enumerating subsets costs no more than scanning inverted lists.

    A subset costs one entry; a list costs an entry and a comparison with each set already in it.
    """
    n = 1
    while sum(comb(n + 1, k) for k in subset_sizes(n + 1, percent)) <= (n + 2 - least_partner(n + 1, percent)) * (1 + list_length):
        n += 1
    return n


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[tuple[int, np.ndarray]]:
    keys, at = batch.column("key").to_numpy(), 0
    for part in ta.slices(batch.column("text")):
        words = ta.split(part, fold=ta.LOWER)
        for row in range(len(part)):
            yield keys[at + row], shingle_set(words.hash[words.first[row] : words.first[row + 1]], size)
        at += len(part)


def _frequencies(size: int):
    """In how many sets elements are; those met once in a task are left out.

    The counts only choose an order of elements, and any order leaves the join correct. A row without
    an element holds the number of all elements of all sets.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, waiting = [], 0

        def rows() -> pa.RecordBatch:
            keys, n = np.unique(np.concatenate(sets), return_counts=True)
            keys, often = keys[n > 1].view(np.int64), n[n > 1]
            return pa.RecordBatch.from_arrays(
                [pa.array([*keys.tolist(), None], pa.int64()), pa.array([*often.tolist(), waiting], pa.int64())], ["element", "n"]
            )

        for batch in batches:
            for _, own in _sets(batch, size):
                sets.append(own)
                waiting += len(own)
                if waiting > _TASK_COUNTS:
                    yield rows()
                    sets, waiting = [], 0
        if sets:
            yield rows()

    return counted


def _entries(size: int, percent: int, frequent: np.ndarray, level: np.ndarray, light: int):
    """The signatures of every set: subsets of light ones, first elements of heavy ones."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signatures, keys, shapes = [], [], []
            for key, own in _sets(batch, size):
                n = len(own)
                if not n:
                    continue
                place = np.minimum(np.searchsorted(frequent, own), len(frequent) - 1)
                often = np.where(frequent[place] == own, level[place], 0) if len(frequent) else np.zeros(n, np.int8)
                found, ranks = [], []
                if n <= light:
                    found = [ta.sequence(np.array(x)) for k in subset_sizes(n, percent) for x in combinations(own, k)]
                    ranks = [1] * len(found)
                if n > least_partner(light + 1, percent) - 1:
                    head = own[np.argsort(often, kind="stable")][: n - least_partner(n, percent) + 1]
                    found, ranks = [*found, *head.tolist()], [*ranks, *range(1, len(head) + 1)]
                signatures.append(np.array(found, np.uint64))
                keys.append(np.full(len(found), key))
                shapes.append(np.stack([np.full(len(found), n), ranks]))
            if signatures:
                n, rank = np.concatenate(shapes, 1).astype(np.int32)
                columns = [np.concatenate(signatures).view(np.int64), np.concatenate(keys), n, rank]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["signature", "key", "n", "rank"])

    return signed


def _can_link(a: str, b: str, percent: int) -> Column:
    """Whether two sets can be similar, if the shared element is the first they share."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    rest = F.least(n - F.col(f"{a}.rank"), m - F.col(f"{b}.rank"))
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & ((100 + percent) * (rest + 1) >= percent * (n + m))


def _links(pairs: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of text keys whose sets are similar, by their whole intersection."""

    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(*(_set_column(texts, size) for texts in (left, right))):
            both = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * both >= percent * (len(x) + len(y) - both))
        return pa.array(out, pa.bool_())

    needed = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    if needed.count() <= BROADCAST_KEYS:
        needed = F.broadcast(needed)  # keeps all other texts out of the shuffle
    texts = distinct_texts(documents.withColumn("key", text_key(F.col("text"))).join(needed, "key", "left_semi"), "text")
    left = pairs.join(texts.select(F.col("key").alias("a"), F.col("text").alias("x")), "a")
    both = left.join(texts.select(F.col("key").alias("b"), F.col("text").alias("y")), "b")
    return both.filter(similar("x", "y")).select("a", "b")


def _set_column(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    for part in ta.slices(texts):
        words = ta.split(part, fold=ta.LOWER)
        for low, high in zip(words.first, words.first[1:]):
            yield shingle_set(words.hash[low:high], size)


def similar_texts(documents: DataFrame, text: str = "text", size: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """node and component (text keys) of every distinct text that is similar to another one."""
    checkpoint_root(documents.sparkSession)
    documents = documents.select(F.col(text).alias("text"))
    keyed = documents.select(text_key(F.col("text")).alias("key"), "text")
    counts = keyed.mapInArrow(_frequencies(size), "element long, n long").groupBy("element").agg(F.sum("n").alias("n")).checkpoint()
    total = counts.filter("element IS NULL").agg(F.sum("n")).first()[0] or 0
    squares = counts.filter("element IS NOT NULL").agg(F.sum(F.col("n").cast("double") * F.col("n"))).first()[0] or 0.0
    levels = counts.filter("element IS NOT NULL").withColumn("level", F.floor(F.log2("n")).cast("int"))
    known, lowest = 0, 64
    for level, n in levels.groupBy("level").count().orderBy(F.desc("level")).collect():
        known += n
        if known > MOST_FREQUENT:
            break
        lowest = level
    frequent = levels.filter(F.col("level") >= lowest).select("element", F.col("level").cast("tinyint")).toArrow()
    elements = frequent["element"].to_numpy().view(np.uint64)
    order = np.argsort(elements)
    elements, level = elements[order], frequent["level"].to_numpy()[order]
    light = heaviest_light(squares / max(total, 1), percent)

    # Both sides of the join read one exchange, so every text is signed and every entry moved once.
    entries = keyed.mapInArrow(_entries(size, percent, elements, level, light), "signature long, key long, n int, rank int").repartition("signature")
    shared = entries.groupBy("signature").agg(F.min("key").alias("low"), F.max(F.struct("key", "n", "rank")).alias("high"))
    entries = entries.join(shared.filter("low < high.key").select("signature"), "signature").distinct().checkpoint()

    # The fewer elements come before the shared one, the fewer rare ones a set has.
    source = entries.groupBy("signature").agg(F.min(F.struct("rank", "key", "n")).alias("source"))
    spokes = (
        entries.alias("own").join(source, "signature")
        .filter((F.col("own.key") != F.col("source.key")) & _can_link("own", "source", percent))
        .select(F.least("own.key", "source.key").alias("a"), F.greatest("own.key", "source.key").alias("b"))
        .distinct().checkpoint()
    )
    links = _links(spokes, documents, size, percent).checkpoint()
    merged = connected_components(links)

    placed = entries.join(merged.withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    split = placed.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    placed = placed.join(split.select("signature"), "signature")
    rest = (
        placed.alias("own").join(placed.alias("other"), "signature")
        .filter((F.col("own.key") < F.col("other.key")) & (F.col("own.component") != F.col("other.component")) & _can_link("own", "other", percent))
        .select(F.col("own.key").alias("a"), F.col("other.key").alias("b"))
        .distinct().join(spokes, ["a", "b"], "left_anti").checkpoint()
    )
    return connected_components(links.union(_links(rest, documents, size, percent)))


def similarity_groups(documents: DataFrame, id: str = "doc_id", text: str = "text", size: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The documents with n_shingles and component_id after them.

    Words are runs of bytes that are no ASCII white space, A-Z lower-cased. A document's set holds
    its distinct runs of `size` words, or all its words as one if there are fewer. Two documents are
    linked if 100 * shared >= percent * union; component_id is the smallest id that links lead to,
    the document's own included. A document without words has an empty set and no links. Rows with a
    null id take part and have the group's smallest id, or null if there is none. Columns of the
    documents with these two names are replaced.
    """

    @F.arrow_udf("long")
    def set_size(texts: pa.Array) -> pa.Array:
        return pa.array([len(x) for x in _set_column(texts, size)], pa.int64())

    groups = similar_texts(documents, text, size, percent).select(F.col("node").alias("_text_key"), F.col("component").alias("_group"))
    keyed = documents.drop("n_shingles", "component_id").withColumn("_text_key", text_key(F.col(text)))
    least = (
        keyed.filter(F.col(text).rlike(r"[^\x20\x09-\x0D]")).groupBy("_text_key").agg(F.min(id).alias("_least"))
        .join(groups, "_text_key", "left").withColumn("_group", F.coalesce("_group", "_text_key"))
    )
    smallest = least.groupBy("_group").agg(F.min("_least").alias("component_id"))
    by_text = least.join(smallest, "_group").select("_text_key", "component_id")
    return (
        keyed.withColumn("n_shingles", set_size(F.col(text))).join(by_text, "_text_key", "left")
        .withColumn("component_id", F.coalesce("component_id", id)).drop("_text_key")
    )
