"""Weeks in which a movie gets far more ratings than usual, from a stream of rating files.

The stream keeps the number of ratings of each movie and week. When a file
changes a movie's numbers, its spikes are found again and compared with those
before; only what changed is written. So a spike is reported once, corrected if
late ratings change its numbers, and withdrawn if they end it. A restarted stream
goes on with the numbers of its checkpoint.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelstats.operators import ingest, raters
from reelstats.streaming import streams

LEAST_RATINGS = 5
TIMES_USUAL = 3
USUAL_WEEKS = 8
CHANGE_SCHEMA = "movie_id string, week_start date, n_ratings bigint, usual double, is_spike boolean"


def find_spikes(weeks: dict[int, int]) -> dict[int, tuple[int, float]]:
    """Ratings and usual ratings of each week that is a spike, from all numbers of a movie."""
    first, found = min(weeks, default=0), {}
    for week, n in weeks.items():
        usual = sum(weeks.get(week - i, 0) for i in range(1, USUAL_WEEKS + 1)) / USUAL_WEEKS
        if n >= LEAST_RATINGS and n >= TIMES_USUAL * usual and week >= first + USUAL_WEEKS:
            found[week] = n, usual
    return found


def _monday(week: int) -> datetime.date:
    """The first day of a week; week 0 has the first day of 1970, a Thursday."""
    return datetime.date(1970, 1, 1) + datetime.timedelta(days=7 * week - 3)


def _changes(key: tuple[str], counts: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    weeks = dict(zip(*state.get)) if state.exists else {}
    before = find_spikes(weeks)
    for part in counts:
        for week, n in zip(part["week"].tolist(), part["n"].tolist()):
            weeks[week] = weeks.get(week, 0) + n
    state.update((list(weeks), list(weeks.values())))
    after = find_spikes(weeks)
    rows = [(key[0], _monday(week), *found, True) for week, found in after.items() if before.get(week) != found]
    rows += [(key[0], _monday(week), weeks[week], found[1], False) for week, found in before.items() if week not in after]
    if rows:
        yield pd.DataFrame(rows, columns=["movie_id", "week_start", "n_ratings", "usual", "is_spike"])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Numbers per movie and week of a part of the lines, so that a very popular movie is few rows."""
    for batch in batches:
        counts = pa.Table.from_batches([batch]).group_by(["movie_id", "week"]).aggregate([([], "count_all")])
        yield from counts.rename_columns(["movie_id", "week", "n"]).to_batches()


def spike_changes(lines: DataFrame) -> DataFrame:
    """The stream of new, corrected and withdrawn spikes for a stream of rating lines."""
    week = F.floor((F.floor(F.col("ts") / raters.DAY) + 3) / 7).cast("int").alias("week")
    weeks = raters.dated_ratings(ingest.ingest_ratings(lines)).select("movie_id", week)
    counts = weeks.mapInArrow(_counted, "movie_id string, week int, n long")
    return counts.groupBy("movie_id").applyInPandasWithState(
        _changes, CHANGE_SCHEMA, "weeks array<int>, numbers array<long>", "update", "NoTimeout")


def start_spike_stream(
    spark: SparkSession, landing_path: str, checkpoint_path: str, output_path: str, available_now: bool = True, max_files_per_trigger: int = 1
) -> StreamingQuery:
    lines = streams.read_line_stream(spark, landing_path, max_files_per_trigger)
    return streams.start_totals(spark, spike_changes(lines), checkpoint_path, output_path, available_now)


def read_spikes(spark: SparkSession, output_path: str) -> DataFrame:
    """The spikes that stand after everything the stream has read."""
    latest = streams.latest_rows(spark, output_path, ["movie_id", "week_start"], CHANGE_SCHEMA)
    return latest.where("is_spike").drop("is_spike")
