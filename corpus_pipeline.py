"""The corpus pipeline: from raw documents to token ids, stage by stage.

Each stage takes (spark, documents, tables_dir). Its result is written as Parquet and read again as
the next one's documents. All stages but the last keep the columns of the documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idlescope.llm import byte_bpe, decontamination, jaccard_join, jobs, language_id, line_dedup
from idlescope.llm.distinct_texts import text_key
from idlescope.plans.publish import checkpoint_root

#: Texts that score less than this share of what is usual for their language and length are no prose in it.
LEAST_LANGUAGE_SHARE = 0.65

#: A text of which repeated lines leave less than this share is a near copy of earlier ones.
LEAST_LEFT = 0.2


def known_language(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps texts in a language of the corpus; those without letters or unlike all of them go."""
    profiles = language_id.learn(documents)
    usual = language_id.usual_scores(documents, profiles)
    found = documents.withColumn("_found", language_id.identify(F.col("text"), profiles))
    least = LEAST_LANGUAGE_SHARE * language_id.usual_score(F.col("text"), F.col("_found.lang"), usual)
    kept = found.filter((F.col("_found.lang") != language_id.UNDETERMINED) & (F.col("_found.score") >= least))
    return kept.drop("_found")


def without_repeated_lines(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts out passages of lines that an earlier document holds. Texts of which little is left go,
    and so do those without a word, null ones included."""
    cut = line_dedup.remove_repeated_chunks(documents.withColumn("_before", F.length("text")))
    cut = cut.filter(F.col("text").rlike(r"\S") & (F.length("text") >= LEAST_LEFT * F.col("_before")))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(documents.columns)


def one_of_similar(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates: the one with the smallest id, and of
    those without an id or with the same one, that with the smallest hash of its text."""
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), text_key(F.col("text")).alias("key"))
    grouped = jaccard_join.similarity_groups(documents.withColumn("_row", row), id="_row")
    return grouped.filter(F.col("_row").eqNullSafe(F.col("component_id"))).dropDuplicates(["_row"]).select(documents.columns)


def without_benchmarks(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold test items."""
    keyed = documents.withColumn("_text_key", text_key(F.col("text")))  # unlike an id, never null
    leaked = decontamination.contaminated(keyed, jobs.benchmark_items(spark, tables_dir), id="_text_key").select("_text_key").distinct()
    return keyed.join(leaked, "_text_key", "left_anti").select(documents.columns)


def tokenized(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """doc_id, packed token ids and their number."""
    ranks = byte_bpe.rank_file(jobs.RANK_FILE)
    encoded = documents.select("doc_id", "lang", "source", byte_bpe.encode(F.col("text"), ranks).alias("token_ids"))
    return encoded.withColumn("n_tokens", byte_bpe.token_count(F.col("token_ids")))


STAGES = [
    ("language", known_language),
    ("line dedup", without_repeated_lines),
    ("near duplicates", one_of_similar),
    ("decontamination", without_benchmarks),
    ("tokens", tokenized),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table.

    Results between them go to the shared checkpoint folder; each is removed once the next one is
    complete, and the last stays."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    documents = jobs.read(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}.parquet"
        stage(spark, documents, tables_dir).write.parquet(path)
        documents = spark.read.parquet(path)
        if number:
            done = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{number - 1}.parquet")
            done.getFileSystem(spark._jsc.hadoopConfiguration()).delete(done, True)
    return documents
