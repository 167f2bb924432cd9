"""Word counts over the review notes and the shared documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats.operators import words
from reelstats.plans.tables import LineTables


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    return words.word_count(LineTables(spark, folder).lines("text_lines"))


def word_count_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts over ``documents.text`` (null text gives no words)."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    return words.word_count(docs, "text")


def word_count_per_file(spark: SparkSession, folder: str) -> DataFrame:
    return words.word_count_per_file(LineTables(spark, folder).lines("text_lines"))


def top_words(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    return words.top_words(LineTables(spark, folder).lines("text_lines"), k)


def top_words_approx(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    return words.top_words_approx(LineTables(spark, folder).lines("text_lines"), k)


def distinct_words_approx(spark: SparkSession, folder: str) -> DataFrame:
    return words.distinct_words_approx(LineTables(spark, folder).lines("text_lines"))
