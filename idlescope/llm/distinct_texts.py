"""Texts stored once, however many documents hold them.

Operators that compare documents work on distinct texts: a group of copies, even one with a third
of all documents, then costs as much as a single one. The table is partitioned by its key, so joins
on the key move only the other side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_key(text: Column) -> Column:
    """64 bits that stand for a whole text; a null text counts as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def distinct_texts(documents: DataFrame, text: str) -> DataFrame:
    """key, text and the number of rows that hold it, for every distinct text."""
    own = F.coalesce(F.col(text), F.lit(""))
    return (
        documents.select(text_key(F.col(text)).alias("key"), own.alias("text"))
        .groupBy("key")
        .agg(F.first("text").alias("text"), F.count(F.lit(1)).alias("copies"))
    )
