"""Typed views of the line tables in one folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelstats.operators import ingest
from reelstats.sources.lines import tables_in


@dataclass
class LineTables:
    """The raw line tables of a folder and their default typed forms."""

    spark: SparkSession
    folder: str

    def lines(self, name: str) -> DataFrame:
        return tables_in(self.spark, self.folder, name)

    def ratings(self, **kwargs) -> DataFrame:
        return ingest.ingest_ratings(self.lines("rating_lines"), **kwargs)

    def movies(self, **kwargs) -> DataFrame:
        return ingest.ingest_movies(self.lines("movie_lines"), **kwargs)

    def users(self, **kwargs) -> DataFrame:
        return ingest.ingest_users(self.lines("user_lines"), **kwargs)
