"""Benchmark decontamination: find test items that leaked into training documents.

The test items form an inverted index with BM25 weights. Every passage of every document is a query
against it, answered with block-max WAND over whole batches: a passage is skipped if the largest
weights of its words could not reach the threshold, then each block of items by the largest weights
inside that block, and only what is left is scored item by item. Nothing above the threshold is
missed. Hits are verified by how much of the item's question and answer stands in the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idlescope.llm import text_arrays as ta

#: Words are runs of ASCII letters and digits and of all other characters beyond ASCII.
BETWEEN_WORDS = ta.byte_set((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))

K1, B = 1.2, 0.75
BLOCK = 16
ITEMS_AT_ONCE = 20_000
RUN = 3  #: words in a row that count as overlap

HITS = "array<struct<item: long, score: double, question_overlap: double, answer_overlap: double>>"


class Postings(NamedTuple):
    """For each term (sorted) a list of targets, items or blocks of items, with weights."""

    first: np.ndarray
    target: np.ndarray
    weight: np.ndarray


class Index(NamedTuple):
    terms: np.ndarray
    most: np.ndarray  #: largest weight of each term
    blocks: Postings
    items: Postings
    length: int  #: words in the longest item
    question: list[np.ndarray]
    answer: list[np.ndarray]


class Statistics(NamedTuple):
    """Of all items, for an index that holds a part of them."""

    n_items: int
    mean_length: float
    longest: int
    terms: np.ndarray  #: sorted; those of the part at least
    held_by: np.ndarray  #: how many items hold each term


def _hashes(texts: list[str | None]) -> list[np.ndarray]:
    out = []
    for part in ta.slices(pa.array(texts, pa.string())):
        words = ta.split(part, BETWEEN_WORDS, ta.LOWER)
        out += [words.hash[low:high] for low, high in zip(words.first, words.first[1:])]
    return out


def _postings(n_terms: int, term: np.ndarray, target: np.ndarray, weight: np.ndarray) -> Postings:
    """The largest weight of each pair of term and target."""
    order = np.lexsort((-weight, target, term))
    term, target, weight = term[order], target[order], weight[order]
    new = np.concatenate([[True], (term[1:] != term[:-1]) | (target[1:] != target[:-1])])[: len(term)]
    return Postings(np.searchsorted(term[new], np.arange(n_terms + 1)), target[new], weight[new])


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        both = [np.concatenate(x) for x in zip(*(_hashes(batch.column(x).to_pylist()) for x in ("q", "a")))]
        terms = pa.array([np.unique(x).view(np.int64) for x in both], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([batch.column("part"), pa.array([len(x) for x in both], pa.int64()), terms], ["part", "length", "terms"])


def statistics(items: DataFrame, part: int) -> Statistics:
    """Over all items (part, q, a); only the terms of one part reach the driver."""
    counted = items.select("part", "q", "a").mapInArrow(_item_terms, "part long, length long, terms array<long>")
    sizes = counted.agg(F.count(F.lit(1)), F.avg("length"), F.max("length")).first()
    terms = counted.select("part", F.explode("terms").alias("term"))
    held = terms.groupBy("term").agg(F.count(F.lit(1)).alias("n"), F.max(F.col("part") == part).alias("own")).filter("own").toPandas()
    own = held["term"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(own)
    return Statistics(*sizes, own[order], held["n"].to_numpy(np.int64)[order])


def build_index(questions: list[str | None], answers: list[str | None], whole: Statistics | None = None) -> Index:
    """BM25 weights of the items' words, as shares of the score that the whole item would reach.

    Without statistics of the whole benchmark, the given items are all there are.
    """
    question, answer = _hashes(questions), _hashes(answers)
    both = [np.concatenate(x) for x in zip(question, answer)]
    lengths = np.array([len(x) for x in both], float)
    counted = [np.unique(x, return_counts=True) for x in both]
    item = np.repeat(np.arange(len(both)), [len(x) for x, _ in counted])
    words = np.concatenate([x for x, _ in counted] or [np.zeros(0, np.uint64)])
    often = np.concatenate([n for _, n in counted] or [np.zeros(0)])
    terms, term, held_by = np.unique(words, return_inverse=True, return_counts=True)
    n_items, mean, longest = len(both), lengths.mean() if len(both) else 1, int(lengths.max(initial=1))
    if whole:
        n_items, mean, longest = whole.n_items, whole.mean_length, whole.longest
        held_by = whole.held_by[np.searchsorted(whole.terms, terms)]
    idf = np.log1p((n_items - held_by + 0.5) / (held_by + 0.5))
    share = often * (K1 + 1) / (often + K1 * (1 - B + B * lengths[item] / max(mean, 1)))
    weight = idf[term] * share
    weight /= np.bincount(item, weight, len(both))[item]
    most = np.zeros(len(terms))
    np.maximum.at(most, term, weight)
    return Index(terms, most, _postings(len(terms), term, item // BLOCK, weight), _postings(len(terms), term, item, weight),
                 max(1, longest), question, answer)


def _sums(passage: np.ndarray, term: np.ndarray, postings: Postings, width: int) -> tuple[np.ndarray, np.ndarray]:
    """passage * width + target, and the summed weights of the passage's terms in that target."""
    n = postings.first[term + 1] - postings.first[term]
    at = np.arange(n.sum()) + np.repeat(postings.first[term] - np.concatenate([[0], np.cumsum(n)[:-1]]), n)
    keys, where = np.unique(np.repeat(passage, n) * width + postings.target[at], return_inverse=True)
    return keys, np.bincount(where, postings.weight[at], len(keys))


def search(words: ta.Words, index: Index, threshold: float) -> dict[tuple[int, int], float]:
    """(text, item) to the best score of any of the text's passages, for all that reach the threshold.

    Passages are twice as long as the longest item and begin one such length apart, so each place
    where an item can stand lies within one of them.
    """
    row = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    term = np.minimum(np.searchsorted(index.terms, words.hash), len(index.terms) - 1)
    known = np.flatnonzero(index.terms[term] == words.hash)
    segment = (known - words.first[row[known]]) // index.length
    begins = np.concatenate([[0], np.cumsum(np.diff(words.first) // index.length + 1)])
    segment += begins[row[known]]
    before = segment > begins[row[known]]
    pairs = np.unique(np.concatenate([segment, segment[before] - 1]) * len(index.terms) + np.concatenate([term[known], term[known][before]]))
    passage, term = pairs // len(index.terms), pairs % len(index.terms)

    hopeful = np.bincount(passage, index.most[term], begins[-1]) >= threshold
    passage, term = passage[hopeful[passage]], term[hopeful[passage]]
    n_items = len(index.question)
    n_blocks = -(-n_items // BLOCK)
    keys, bound = _sums(passage, term, index.blocks, n_blocks)
    open_blocks = keys[bound >= threshold]
    left = np.isin(passage, open_blocks // n_blocks)
    keys, score = _sums(passage[left], term[left], index.items, n_items)
    hit = (score >= threshold) & np.isin(keys // n_items * n_blocks + keys % n_items // BLOCK, open_blocks)
    found: dict[tuple[int, int], float] = {}
    for key, value in zip(keys[hit], score[hit]):
        at = int(np.searchsorted(begins, key // n_items, "right") - 1), int(key % n_items)
        found[at] = max(found.get(at, 0.0), float(value))
    return found


def overlap(part: np.ndarray, words: np.ndarray) -> float:
    """The share of a question's or answer's runs of RUN words that stand in a text; 1 if it is empty."""
    size = min(RUN, len(part))
    return float(np.isin(ta.windows(part, size), ta.windows(words, size)).mean()) if size else 1.0


def leaks(text: Column, index: Index, threshold: float, least_overlap: float) -> Column:
    """The items that stand in each whole text, as HITS; an empty list for a null text."""

    @F.arrow_udf(HITS)
    def found(texts: pa.Array) -> pa.Array:
        out: list[list[dict]] = []
        for part in ta.slices(texts):
            words = ta.split(part, BETWEEN_WORDS, ta.LOWER)
            rows: list[list[dict]] = [[] for _ in range(len(part))]
            for (row, item), score in sorted(search(words, index, threshold).items()) if len(words.hash) and len(index.terms) else ():
                own = words.hash[words.first[row] : words.first[row + 1]]
                question, answer = overlap(index.question[item], own), overlap(index.answer[item], own)
                if min(question, answer) >= least_overlap:
                    rows[row].append({"item": item, "score": score, "question_overlap": question, "answer_overlap": answer})
            out += rows
        kind = pa.struct([("item", pa.int64()), ("score", pa.float64()), ("question_overlap", pa.float64()), ("answer_overlap", pa.float64())])
        return pa.array(out, pa.list_(kind))

    return found(text)


def contaminated(documents: DataFrame, items: DataFrame, id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                 question: str = "question", answer: str = "answer", threshold: float = 0.6, least_overlap: float = 0.6) -> DataFrame:
    """One row (id, item_id, score, question_overlap, answer_overlap) per document and leaked item.

    score is the share of the item's own BM25 score that the best passage reaches. Items are taken
    ITEMS_AT_ONCE at a time, so the index sent to the tasks has a bounded size however many there
    are; weights and passages follow from all of them. Items without words never match; an empty answer counts as found.
    """
    blocks = max(1, -(-items.count() // ITEMS_AT_ONCE))
    parts = []
    chosen = items.select(F.col(item_id).alias("item_id"), F.col(question).alias("q"), F.col(answer).alias("a"))
    chosen = chosen.withColumn("part", F.pmod(F.xxhash64("item_id", "q", "a"), F.lit(blocks)))
    for block in range(blocks):
        own = chosen.filter(F.col("part") == block).toPandas()
        index = build_index(own["q"].tolist(), own["a"].tolist(), statistics(chosen, block) if blocks > 1 else None)
        ids = F.lit(own["item_id"].tolist()) if len(own) else F.array().cast(f"array<{chosen.schema['item_id'].dataType.simpleString()}>")
        hits = documents.select(F.col(id).alias(id), F.explode(leaks(F.col(text), index, threshold, least_overlap)).alias("hit"))
        parts.append(hits.select(id, F.get(ids, F.col("hit.item").cast("int")).alias("item_id"), "hit.score", "hit.question_overlap", "hit.answer_overlap"))
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    return found
