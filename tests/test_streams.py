"""Streams and merges over files that land while the jobs stop and restart."""

import os
import shutil

import pytest

from reelstats.operators import ingest
from reelstats.streaming import ledger, streams, upserts
from tests.conftest import lines_of

# Made-up rating files for the test, one with a bad line and one in the header form.
FILE_A = "1, 10, 4.0, 1\n2, 10, 3.0, 2\nbad line\n3, 11, 5.0, 3"
FILE_B = "userId,movieId,rating,timestamp\n4,10,2,4\n5,12,4.5,5\n5,12,4.5,5"


def _land(frame, landing, name):
    frame.coalesce(1).write.parquet(os.path.join(landing, name))


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def _files(spark):
    return lines_of(spark, FILE_A, file="r_0.txt"), lines_of(spark, FILE_B, file="r_1.txt")


def test_movie_stats_stream_resumes_without_double_counting(spark, scratch):
    a, b = _files(spark)
    landing, ckpt, out = (os.path.join(scratch, d) for d in ("landing", "ckpt", "out"))
    _land(a, landing, "r_0")
    _run(streams.start_movie_rating_stats_stream(spark, landing + "/*", ckpt, out))
    _land(b, landing, "r_1")
    _run(streams.start_movie_rating_stats_stream(spark, landing + "/*", ckpt, out))
    _run(streams.start_movie_rating_stats_stream(spark, landing + "/*", ckpt, out))
    got = {r["movie_id"]: (r["n_ratings"], r["sum_rating"]) for r in streams.read_movie_rating_stats(spark, out).collect()}
    assert got == {"10": (3, 9.0), "11": (1, 5.0), "12": (2, 9.0)}


def test_incremental_ingest_takes_each_file_once(spark, scratch):
    a, b = _files(spark)
    landing, ckpt, table, quarantine, ledger = (
        os.path.join(scratch, d) for d in ("landing", "ckpt", "table", "quarantine", "ledger")
    )

    def run():
        _run(streams.start_rating_ingest_stream(spark, landing + "/*", ckpt, table, quarantine, ledger))

    _land(a, landing, "r_0")
    run()
    _land(b, landing, "r_1")
    _land(a, landing, "r_0_again")
    run()
    got = sorted(tuple(r) for r in streams.read_rating_table(spark, table).collect())
    want = sorted(tuple(r) for r in ingest.ingest_ratings(a.unionByName(b)).collect())
    assert got == want
    assert streams.read_quarantine(spark, quarantine).select("reason").distinct().count() == 2


def test_movie_totals_merge_is_idempotent(spark, scratch):
    a, b = _files(spark)
    table = os.path.join(scratch, "totals")
    assert upserts.merge_movie_totals(spark, table, a) == 0
    assert upserts.merge_movie_totals(spark, table, b) == 1
    assert upserts.merge_movie_totals(spark, table, a) is None
    got = {r["movie_id"]: (r["n_ratings"], r["avg_rating"]) for r in upserts.read_movie_totals(spark, table).collect()}
    assert got == {"10": (3, 3.0), "11": (1, 5.0), "12": (2, 4.5)}


def test_movie_totals_merge_adds_only_the_new_lines_of_a_batch(spark, scratch):
    a, b = _files(spark)
    table = os.path.join(scratch, "totals")
    assert upserts.merge_movie_totals(spark, table, a.where("line_no < 3")) == 0
    assert upserts.merge_movie_totals(spark, table, a.unionByName(b)) == 1
    got = {r["movie_id"]: (r["n_ratings"], r["avg_rating"]) for r in upserts.read_movie_totals(spark, table).collect()}
    assert got == {"10": (3, 3.0), "11": (1, 5.0), "12": (2, 4.5)}


def test_catalogue_upsert_later_line_wins_in_any_order(spark, scratch):
    old = lines_of(spark, "5, Old, Drama\n6, Six, Horror", file="movies_0000.txt")
    new = lines_of(spark, "5, New, Comedy", file="movies_0001.txt")
    table = os.path.join(scratch, "catalogue")
    upserts.upsert_movie_lines(spark, table, new)
    upserts.upsert_movie_lines(spark, table, old)
    upserts.upsert_movie_lines(spark, table, new)
    got = sorted(tuple(r) for r in upserts.read_catalogue(spark, table).collect())
    assert got == sorted(tuple(r) for r in ingest.ingest_movies(old.unionByName(new)).collect())


def _without_last_commit(checkpoint):
    """A copy of a checkpoint as a crash leaves it between a batch's output and its commit."""
    commits = os.path.join(checkpoint, "commits")
    last = str(max(int(n) for n in os.listdir(commits) if n.isdigit()))

    def last_commit(folder, names):
        return [last, f".{last}.crc"] if folder == commits else []

    return shutil.copytree(checkpoint, checkpoint + "-crashed", ignore=last_commit)


@pytest.mark.parametrize("total", ["movies", "genres", "words"])
def test_running_totals_survive_a_crash_before_the_commit(spark, scratch, total):
    landing, ckpt, out = (os.path.join(scratch, d) for d in ("landing", "ckpt", "out"))
    movies = ingest.ingest_movies(lines_of(spark, "10, Ten, Drama\n11, Eleven, Drama|Crime", file="m.txt"))

    def run(checkpoint):
        if total == "movies":
            _run(streams.start_movie_rating_stats_stream(spark, landing + "/*", checkpoint, out))
            return {r.movie_id: r.n_ratings for r in streams.read_movie_rating_stats(spark, out).collect()}
        if total == "genres":
            _run(streams.start_genre_rating_stats_stream(spark, landing + "/*", movies, checkpoint, out))
            return {r.genre: r.n_ratings for r in streams.read_genre_rating_stats(spark, out).collect()}
        _run(streams.start_word_count_stream(spark, landing + "/*", checkpoint, out))
        return {r.word: r.n for r in streams.read_word_count(spark, out).where("word in ('10,', '5,12,4.5,5', 'bad')").collect()}

    for frame, name in zip(_files(spark), ("r_0", "r_1")):
        _land(frame, landing, name)
    want = {"movies": {"10": 3, "11": 1, "12": 2}, "genres": {"Drama": 4, "Crime": 1}, "words": {"10,": 2, "5,12,4.5,5": 2, "bad": 1}}[total]
    assert run(ckpt) == want
    assert run(_without_last_commit(ckpt)) == want


@pytest.mark.parametrize("per_batch", [1, 10])
def test_ingest_takes_all_lines_of_a_file_landed_in_parts(spark, scratch, per_batch):
    lines, _ = _files(spark)
    landing, ckpt, table, quarantine, ledger = (
        os.path.join(scratch, d) for d in ("landing", "ckpt", "table", "quarantine", "ledger")
    )
    for part in ("line_no <= 2", "line_no > 2", "line_no > 1"):
        _land(lines.where(part), landing, part.replace(" ", ""))
    _run(streams.start_rating_ingest_stream(
        spark, landing + "/*", ckpt, table, quarantine, ledger, max_files_per_trigger=per_batch))
    got = sorted(tuple(r) for r in streams.read_rating_table(spark, table).collect())
    assert got == sorted(tuple(r) for r in ingest.ingest_ratings(lines).collect())
    assert [r.line_no for r in streams.read_quarantine(spark, quarantine).collect()] == [3]


def test_new_lines_are_found_without_a_shuffle_of_the_batch(spark):
    def lines(*numbers):
        return spark.createDataFrame([("a.txt", n, f"line {n}") for n in numbers], "file string, line_no bigint, value string")

    def found(batch, known, once):
        compared = ledger.compare(batch, known)
        new = ledger.new_lines(batch, compared, once)
        taken = [(r.chunk, r.lines) for r in ledger.taken_lines(compared).collect()]
        compared.unpersist()
        return new, sorted(taken)

    nothing = spark.createDataFrame([], ledger.LEDGER_SCHEMA)
    new, taken = found(lines(1, 2, 64), nothing, once=True)
    assert "Exchange" not in new._jdf.queryExecution().executedPlan().toString()
    assert new.count() == 3 and taken == [(0, 6), (1, 1)]

    known = spark.createDataFrame([("a.txt", 0, 6), ("b.txt", 1, 1)], ledger.LEDGER_SCHEMA)
    batch = lines(2, 3, 3, 64, 130, 130)
    for once, want in ((True, [3, 64, 130]), (False, [3, 3, 64, 130, 130])):
        new, taken = found(batch, known, once)
        assert sorted(r.line_no for r in new.collect()) == want
        assert taken == [(0, 8), (1, 1), (2, 4)]
