"""A sparse matrix of documents and words, in shards of compressed rows.

Each shard holds some documents and the words in them: a list of word numbers, and for every document
the places in that list of its words, with how often each occurs. Word numbers are the same in all
shards. They come from one dictionary over all documents, built from the shards' own lists, and are in
the order of the words. So a shard's words, sorted, and their numbers, sorted, are the same list.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idlescope.llm import text_arrays as ta
from idlescope.plans.publish import checkpoint_root

#: Text in one shard; a longer text has one of its own.
SHARD_BYTES = 1 << 23


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        done = 0
        for part in ta.slices(batch.column("text"), SHARD_BYTES):
            split = pc.ascii_split_whitespace(part.cast(pa.large_string()))
            words = split.flatten().dictionary_encode()
            rows = pc.list_parent_indices(split).to_numpy()
            codes = words.indices.to_numpy()
            empty = pc.index(words.dictionary, pa.scalar("", pa.large_string())).as_py()
            if empty >= 0:  # what stands before leading white space and after trailing
                rows, codes = rows[codes != empty], codes[codes != empty]
            order = pc.sort_indices(words.dictionary)
            rank = np.empty(len(order), np.int64)
            rank[order.to_numpy()] = np.arange(len(order))
            listed = words.dictionary.take(order)
            if empty >= 0:
                rank, listed = rank - 1, listed.slice(1)
            width = max(1, len(listed))
            pairs, counts = np.unique(rows.astype(np.int64) * width + rank[codes], return_counts=True)
            starts = np.searchsorted(pairs, np.arange(len(part) + 1) * width)
            cells = (batch.column("row").slice(done, len(part)), starts.astype(np.int32), listed.cast(pa.string()),
                     (pairs % width).astype(np.int32), counts.astype(np.int32))
            lists = [pa.ListArray.from_arrays([0, len(x)], pa.array(x) if isinstance(x, np.ndarray) else x) for x in cells]
            yield pa.RecordBatch.from_arrays([pa.array([number]), *lists], ["shard", "rows", "starts", "words", "places", "counts"])
            number, done = number + 1, done + len(part)


def term_matrix(documents: DataFrame, text: str = "text") -> tuple[DataFrame, DataFrame]:
    """The matrix of all documents, and the dictionary (word, term) that numbers its words.

    Words are runs of anything but ASCII white space, as they stand. The matrix has one row for each
    shard: rows (the documents' other columns), terms (word numbers), and in compressed form starts,
    places and counts: document i owns the entries from starts[i] to starts[i + 1] of the other two,
    places leading into terms. A null text has no words. Shards are stored in the checkpoint folder.
    """
    spark = documents.sparkSession
    kept = [c for c in documents.columns if c != text]
    given = documents.select(F.struct(*kept).alias("row") if kept else F.struct(F.lit(0).alias("none")).alias("row"), F.col(text).alias("text"))
    row = given.schema["row"].dataType.simpleString()
    folder = f"{checkpoint_root(spark)}/terms-{uuid.uuid4().hex}"
    shards = given.mapInArrow(
        _shards, f"shard long, rows array<{row}>, starts array<int>, words array<string>, places array<int>, counts array<int>"
    )
    shards.write.parquet(f"{folder}/shards")
    shards = spark.read.parquet(f"{folder}/shards")
    listed = shards.select("shard", F.explode("words").alias("word"))
    numbered = listed.select("word").distinct().sort("word").select("word", F.monotonically_increasing_id().alias("term"))
    numbered.write.parquet(f"{folder}/dictionary")
    dictionary = spark.read.parquet(f"{folder}/dictionary")
    terms = listed.join(dictionary, "word").groupBy(F.col("shard").alias("_shard")).agg(F.sort_array(F.collect_list("term")).alias("terms"))
    matrix = shards.join(terms, F.col("shard") == F.col("_shard"), "left").drop("words", "_shard")
    return matrix, dictionary


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, starts, counts, width in zip(*(batch.column(x) for x in ("rows", "starts", "counts", "width"))):
            at = starts.values.to_numpy()
            total = np.concatenate([[0], np.cumsum(counts.values.to_numpy(), dtype=np.int64)])
            distinct = np.minimum(np.diff(at), width.as_py()).astype(np.int64)
            columns = [rows.values, pa.array(total[at[1:]] - total[at[:-1]]), pa.array(distinct)]
            yield pa.RecordBatch.from_arrays(columns, ["row", "n_words", "n_distinct"])


def row_sums(matrix: DataFrame) -> DataFrame:
    """The documents' columns, with n_words (the sum of each row) and n_distinct (its entries)."""
    row = matrix.schema["rows"].dataType.elementType.simpleString()
    given = matrix.select("rows", "starts", "counts", F.coalesce(F.size("terms"), F.lit(0)).alias("width"))
    return given.mapInArrow(_sums, f"row {row}, n_words long, n_distinct long").select("row.*", "n_words", "n_distinct")
