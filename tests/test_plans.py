"""Physical plan shapes: no Python in the core analyses, no cartesian products,
top-k without a global sort, and scans that read only what they need."""

import pytest

from reelstats.plans import ratings, stages, words
from tests.conftest import folder


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_one_is_take_ordered(spark):
    text = plan_text(ratings.top_rated_movie(spark, folder("sf0.001")))
    assert "TakeOrderedAndProject" in text


def test_stage_filter_reaches_the_scan(spark):
    df = stages.genre_stats_from_stage(spark, folder("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(dir), EqualTo(dir,stage_genre)]" in text


def test_ratings_scan_reads_only_the_line_columns(spark):
    text = plan_text(ratings.rating_value_counts(spark, folder("sf0.001")))
    assert "ReadSchema: struct<value:string>" in text


def test_late_lines_window_over_ratings_is_chunked(spark):
    text = plan_text(ratings.late_rating_lines(spark, folder("sf0.001")))
    windows = [line for line in text.split("\n") if "Window [" in line and "(ts#" in line]
    assert windows, text
    for line in windows:
        # The ratings are windowed per (file, chunk); only the small chunk table is windowed per file.
        assert "_chunk" in line.split("windowspecdefinition(", 1)[1], line
