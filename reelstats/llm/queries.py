"""The corpus analyses over a folder of tables: documents, benchmark, pages and labels.

Each function takes (spark, folder), reads ``<folder>/<table>.parquet`` and
returns one row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import (
    byte_bpe, chat_tree, decontamination, fill_in_middle, interpolated_lm, jaccard_join, language_id, periodic_runs, quality_rules, span_dedup,
    toxicity, warc,
)
from reelstats.session import work_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_passages(documents, _table(spark, folder, "benchmark"))
    return decontamination.with_contamination(found).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )


def byte_bpe_round_trip(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the bytes they decode to."""
    ranks = byte_bpe.load_ranks(spark, f"{vocabulary or os.environ['TOKENIZER_DIR']}/{RANK_FILE}")
    encoded = byte_bpe.encode(_table(spark, folder, "documents").select("doc_id", "text"), ranks)
    decoded = byte_bpe.decode(encoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), "ids",
    ), ranks)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of each document and whether the quality rules keep it."""
    judged = quality_rules.judge(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page into a WARC archive and list the records read back from it."""
    archive = work_path(spark, "page-archive")
    warc.write_archive(_table(spark, folder, "pages"), archive)
    return warc.captures(warc.read_records(spark, archive))


def _held_out(doc_id: str, parts: int) -> Column:
    """True for one in ``parts`` documents, by a checksum of the id."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % parts == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from four in five of the labelled ones."""
    documents = _table(spark, folder, "documents").withColumn("held_out", _held_out("doc_id", 5))
    model = language_id.train(documents.where(~F.col("held_out")))
    found = language_id.identify(documents.select("doc_id", "text", "held_out"), model)
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Probabilities of good quality and of toxicity for each document, and whether it is toxic."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    chain = toxicity.train(documents, _table(spark, folder, "labels"), ["quality", "toxic"])
    return toxicity.score(documents, chain).withColumn("toxic", F.col("p_toxic") >= 0.5)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The size of each document's set of five-word runs and its group of near copies."""
    return jaccard_join.link_documents(_table(spark, folder, "documents"))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without passages of several sentences that an earlier document has."""
    return span_dedup.remove_repeated_spans(_table(spark, folder, "documents").select("doc_id", "text"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each document is to a language model of nine in ten documents."""
    documents = _table(spark, folder, "documents").withColumn("held_out", _held_out("doc_id", 10))
    return interpolated_lm.score_texts(documents)


def run_summary(documents: DataFrame) -> DataFrame:
    """Of each document: number and digest of its runs of repeated words, the strongest run, and the digest of the text without repetitions."""
    found = periodic_runs.collapse_repetitions(documents.select("doc_id", "text"))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    strongest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"] / r["period"], -r["start"], -r["period"], r["length"].alias("length"))))
    found = found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), strongest.alias("best"),
        F.sha2(F.concat_ws("", F.transform(lines, lambda line: F.concat(line, F.lit("\n")))), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
    start, period, length = -F.col("best.col2"), -F.col("best.col3"), F.col("best.length")
    return found.select(
        "doc_id", "n_runs", start.alias("start"), length.alias("length"), period.alias("period"),
        F.expr("1000 * best.length div -best.col3").alias("exponent_milli"), "runs_sha256", "collapsed_sha256",
    )


def fill_in_middle_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's fill-in-the-middle example and of the text restored from it."""
    made = fill_in_middle.fill_in_middle(_table(spark, folder, "documents").select("doc_id", "text"))
    return made.select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("example", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restore("example", "form"), 256).alias("restored_sha256"),
    )


def conversation_summary(conversations: DataFrame) -> DataFrame:
    """Write conversations as training sequences, and give digests of each one as read back from them."""
    spark = conversations.sparkSession
    folder = work_path(spark, "chat-sequences")
    chat_tree.write_sequences(conversations, folder)
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    found = chat_tree.read_conversations(spark, folder).select(
        "code", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars",
    )
    members = spark.read.parquet(f"{folder}/members")
    return members.join(found, "code").select("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")
