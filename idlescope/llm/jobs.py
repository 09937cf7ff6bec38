"""Corpus jobs: each applies one operator to the whole tables of a folder, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idlescope.llm import byte_bpe, chat_format, collocations, decontamination, filter_audit, jaccard_join, language_id
from idlescope.llm import license_scan, line_dedup, main_text, repetition_rules, substring_dedup, url_filter
from idlescope.llm.url_filter import Rule

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

URL_RULES = (
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
)


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups: each document's shingle count and the smallest id of its group."""
    return jaccard_join.similarity_groups(read(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Formats conversations (conv_id, turn, role, text) and describes what reads back from the output."""
    rows = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("content"))
    records = conversations.groupBy("conv_id").agg(F.to_json(F.struct(F.array_sort(F.collect_list(rows)).alias("messages"))).alias("record"))
    turns = records.select("conv_id", chat_format.canonical_turns(F.col("record")).alias("turns"))
    written = turns.select("conv_id", chat_format.format_turns(F.col("turns")).alias("formatted"), chat_format.loss_spans(F.col("turns")).alias("spans"))
    again = written.select("conv_id", "formatted", chat_format.read_turns(F.col("formatted")).alias("turns"),
                           chat_format.masked_text(F.col("formatted"), F.col("spans")).alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return again.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def line_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents without passages of lines that an earlier document holds too."""
    return line_dedup.remove_repeated_chunks(read(spark, tables_dir, "documents").select("doc_id", "text"))


def repetition_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether it is kept."""
    measured = repetition_rules.measure(F.col("text")).alias("m")
    return read(spark, tables_dir, "documents").select("doc_id", measured).select("doc_id", "m.*")


def tokenized_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encodes each document, decodes the ids again, and describes both."""
    ranks = byte_bpe.rank_file(RANK_FILE, tokenizer_dir)
    encoded = read(spark, tables_dir, "documents").select("doc_id", byte_bpe.encode(F.col("text"), ranks).alias("ids"))
    return encoded.select(
        "doc_id", byte_bpe.token_count(F.col("ids")).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, by rule or by the character models."""
    return url_filter.judge(read(spark, tables_dir, "pages").select("page_id", "url"), URL_RULES).drop("url")


def benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The test items. They have no answers of their own, so each counts as a whole."""
    return read(spark, tables_dir, "benchmark").select("item_id", F.col("text").alias("question"), F.lit("").alias("answer"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that hold test items, one row for each item."""
    return decontamination.contaminated(read(spark, tables_dir, "documents").select("doc_id", "text"), benchmark_items(spark, tables_dir))


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from two thirds of the labelled ones."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    profiles = language_id.learn(documents.filter(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), language_id.identify(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is left once passages that stand elsewhere too are removed."""
    kept = substring_dedup.remove_repeats(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases, tags and labels of each document."""
    found = read(spark, tables_dir, "documents").select("doc_id", license_scan.scan(F.col("text")).alias("s")).select("doc_id", "s.*")
    return found.select(
        "doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score", "permitted",
    )


def article_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each page, without what surrounds it."""
    pages = read(spark, tables_dir, "pages").select("page_id", "url", main_text.main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def best_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 firmest phrases of each language."""
    return collocations.collocations(read(spark, tables_dir, "documents").select("text", "lang"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five quality filters remove from each language, in every order of applying them."""
    documents, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    return filter_audit.interactions(filter_audit.failures(documents, labels))
