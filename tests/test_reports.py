import os
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from reelstats.functions.numbers import exact_sum, mean_half_up
from reelstats.plans import reports as report_plans
from tests.conftest import lines_of

MOVIES = "1, Crime Film, Crime\n2, Empty, Drama"
# Made-up ratings: four of movie 1 with an exact mean of 3.775, which a double prints as 3.77.
RATINGS = "1, 1, 3.5, 1\n2, 1, 4.0, 2\n3, 1, 3.6, 3\n4, 1, 4.0, 4"


@pytest.mark.parametrize("ratings, text", [
    ([3.5, 4.0, 3.6, 4.0], "3.78"),
    ([-2.675], "-2.68"),
    ([4.0049999], "4.00"),
    ([1e35, 3.0], "50000000000000000000000000000000000.00"),
])
def test_means_are_rounded_half_up_over_every_rating(spark, ratings, text):
    df = spark.createDataFrame([(r,) for r in ratings], "r double")
    agg = df.agg(exact_sum(F.col("r")).alias("s"), F.count("r").alias("n"), F.avg("r").alias("mean"))
    assert agg.select(mean_half_up("s", "n", "mean")).first()[0] == text


def test_mean_of_nothing(spark):
    empty = spark.createDataFrame([], "s decimal(38,6), n bigint, mean double")
    agg = empty.agg(F.sum("s").alias("s"), F.count("n").alias("n"), F.avg("mean").alias("mean"))
    assert agg.select(mean_half_up("s", "n", "mean", "NaN")).first()[0] == "NaN"


def _write_inputs(spark, base):
    for name, text, file in (("rating_lines", RATINGS, "r.txt"), ("movie_lines", MOVIES, "m.txt")):
        lines_of(spark, text, file=file).write.parquet(os.path.join(base, f"{name}.parquet"))


def _read_text(folder):
    parts = sorted(p for p in os.listdir(folder) if p.startswith("part-"))
    out = []
    for p in parts:
        with open(os.path.join(folder, p), encoding="utf-8") as fh:
            out += fh.read().splitlines()
    return out


def test_movie_report_job_writes_lines_in_order_and_refuses_overwrite(spark, scratch):
    _write_inputs(spark, scratch)
    out = os.path.join(scratch, "out")
    rows = report_plans.run_movie_rating_report(
        spark, os.path.join(scratch, "rating_lines.parquet"), os.path.join(scratch, "movie_lines.parquet"), out, 1
    )
    assert rows.count() == 4
    assert _read_text(out) == [
        "Crime Film: \t\tAverageRating: 3.78 (Total ratings: 4)",
        "Empty: \t\tAverageRating: NaN (Total ratings: 0)",
        "\t" + "-" * 57,
        "Summary:\tCrime Film is the highest rated movie with an average rating of 3.78 among movies with at least 1 ratings.",
    ]
    with pytest.raises(Exception):
        report_plans.run_movie_rating_report(
            spark, os.path.join(scratch, "rating_lines.parquet"), os.path.join(scratch, "movie_lines.parquet"), out
        )


def test_genre_report_job_replaces_output(spark, scratch):
    _write_inputs(spark, scratch)
    out = os.path.join(scratch, "genres")
    args = (spark, os.path.join(scratch, "rating_lines.parquet"), os.path.join(scratch, "movie_lines.parquet"), out)
    report_plans.run_genre_rating_report(*args)
    with pytest.raises(Exception):
        report_plans.run_genre_rating_report(*args)
    report_plans.run_genre_rating_report(*args, mode="overwrite")
    assert _read_text(out) == ["Crime\tAvg: 3.78 (Count: 4)"]


def test_report_from_text_files(spark, scratch):
    ratings_dir = os.path.join(scratch, "ratings")
    os.makedirs(ratings_dir)
    with open(os.path.join(ratings_dir, "ratings_1.txt"), "w", newline="") as fh:
        fh.write(RATINGS.replace("\n", "\r\n"))
    with open(os.path.join(scratch, "movies.txt"), "w") as fh:
        fh.write(MOVIES)
    out = os.path.join(scratch, "text_out")
    report_plans.run_movie_rating_report(spark, ratings_dir, os.path.join(scratch, "movies.txt"), out)
    assert _read_text(out)[0] == "Crime Film: \t\tAverageRating: 3.78 (Total ratings: 4)"


# Made-up users, one for each age band.
USERS = "1, M, 17\n2, F, 18\n3, F, 40\n4, M, 70"


def test_demographic_and_word_jobs_write_ordered_lines_and_leave_nothing_else(spark, scratch):
    _write_inputs(spark, scratch)
    lines_of(spark, USERS, file="u.txt").write.parquet(os.path.join(scratch, "user_lines.parquet"))
    lines_of(spark, "b a b\n\nC b", file="t.txt").write.parquet(os.path.join(scratch, "text_lines.parquet"))
    ratings, movies, users, text = (os.path.join(scratch, f"{n}_lines.parquet") for n in ("rating", "movie", "user", "text"))
    checkpoints = urlparse(spark.sparkContext.getCheckpointDir()).path
    before = sorted(os.listdir(checkpoints))
    outputs = [os.path.join(scratch, n) for n in ("gender", "ages", "words")]
    jobs = [
        lambda: report_plans.run_gender_rating_report(spark, ratings, users, movies, outputs[0]),
        lambda: report_plans.run_age_group_rating_report(spark, ratings, movies, users, outputs[1]),
        lambda: report_plans.run_word_count(spark, text, outputs[2]),
    ]
    for job, output in zip(jobs, outputs):
        rows = job()
        written = _read_text(output)
        if "key" in rows.columns:
            assert written == [f"{r.key}\t{r.value}" for r in rows.orderBy("sort_key").collect()]
        with pytest.raises(FileExistsError):
            job()
    assert _read_text(outputs[0])[0].startswith("Crime Film")
    assert _read_text(outputs[1])[0].startswith("Crime Film")
    assert _read_text(outputs[2]) == ["C\t1", "a\t1", "b\t3"]
    assert sorted(os.listdir(checkpoints)) == before
