"""Clean a corpus for language-model training, from raw documents to token ids.

Each stage takes (spark, docs, folder) and works on everything that the stage
before it kept. All but the last return the columns of ``documents``. ``run``
applies them to ``<folder>/documents.parquet``; between stages the documents are
written to the checkpoint folder, so a failure costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import byte_bpe, decontamination, jaccard_join, language_id, line_dedup
from reelstats.llm.queries import RANK_FILE
from reelstats.session import work_path


def keep_identified_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without text or letters, and name the language of those that lack one."""
    found = language_id.identify(docs, language_id.train(docs)).where(F.col("lang_pred") != language_id.UNDETERMINED)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that an earlier document has; documents that are left without a word go, null texts too."""
    cleaned = line_dedup.remove_repeated_lines(docs).where(F.col("text").rlike(r"[^\x09-\x0D ]"))
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies, keep the document with the smallest id.

    Empty and null texts are no copies and stay.
    """
    groups = jaccard_join.link_documents(docs)
    others = groups.where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are contaminated with benchmark text. Null texts stay."""
    benchmark = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    found = decontamination.find_benchmark_passages(docs, benchmark)
    return decontamination.with_contamination(found).where(~F.col("contaminated")).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each text, and whether they decode to the same bytes. A null text has no tokens."""
    ranks = byte_bpe.load_ranks(spark, f"{os.environ['TOKENIZER_DIR']}/{RANK_FILE}")
    digest = F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256")
    encoded = byte_bpe.encode(docs.select("doc_id", "lang", "source", digest, "text"), ranks)
    decoded = byte_bpe.decode(encoded.withColumn("tokens", F.col("ids")), ranks)
    return decoded.select(
        "doc_id", "lang", "source", "tokens", F.size("tokens").cast("bigint").alias("n_tokens"),
        (F.sha2("decoded", 256) == F.col("text_sha256")).alias("round_trip"),
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_copies", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("byte_bpe", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = work_path(spark, f"corpus-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
