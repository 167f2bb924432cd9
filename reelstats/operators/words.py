"""Word counts over free text.

A word is a maximal run of characters other than space, tab, LF, CR and form
feed; case, punctuation and Unicode are kept. Counting is a ``groupBy`` with a
map-side partial count, so a very common word is combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.text import words
from reelstats.operators.stats import top_by, with_rank


def tokenize(df: DataFrame, text_col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per word occurrence; null or blank text gives none."""
    return df.select(*keep, F.explode(words(F.col(text_col))).alias("word"))


def count_by(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def word_count(df: DataFrame, text_col: str = "value") -> DataFrame:
    return count_by(tokenize(df, text_col), "word")


def word_count_per_file(df: DataFrame, text_col: str = "value") -> DataFrame:
    return count_by(tokenize(df, text_col, keep=("file",)), "file", "word")


def top_words(df: DataFrame, k: int = 20, text_col: str = "value") -> DataFrame:
    """The k most frequent words, ties to the smaller word in byte order."""
    return with_rank(top_by(word_count(df, text_col), "n", "word", k), "n", "word").select("rank", "word", "n")


def distinct_words_approx(df: DataFrame, text_col: str = "value", lg_config_k: int = 16) -> DataFrame:
    """Estimated number of distinct words from a mergeable HLL sketch.

    ``lg_config_k=16`` keeps 65,536 registers per partial sketch, a relative
    standard error near 0.4% at any input size.
    """
    return tokenize(df, text_col).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("word", lg_config_k)).cast("double").alias("n_words")
    )


def top_words_approx(df: DataFrame, k: int = 20, text_col: str = "value", capacity: int = 4096) -> DataFrame:
    """Approximate k most frequent words with estimated counts, in bounded memory.

    Every partition keeps a Misra-Gries summary of ``capacity`` counters
    (memory independent of the data size); the summaries are summed per word by
    a normal aggregate and the k largest estimates are returned. Estimates
    undercount by at most (total tokens)/(capacity+1), about 0.025% of all
    tokens with the default capacity.
    """

    def frequent_items(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Misra-Gries summary of one partition: each Arrow batch is counted
        # exactly and merged in; past ``capacity`` counters, all counters drop
        # by the (capacity+1)-th largest and non-positive ones go.
        summary = pd.Series(dtype="int64")
        for batch in batches:
            summary = summary.add(batch["word"].value_counts(), fill_value=0)
            if len(summary) > capacity:
                cut = summary.nlargest(capacity + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        if len(summary):
            yield pd.DataFrame({"word": summary.index.astype(str), "n": summary.to_numpy().astype("int64")})

    summaries = tokenize(df, text_col).mapInPandas(frequent_items, schema="word string, n long")
    merged = summaries.groupBy("word").agg(F.sum("n").cast("double").alias("n"))
    return top_by(merged, "n", "word", k).select("word", "n")
