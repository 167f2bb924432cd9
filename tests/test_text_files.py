"""Analyses that start from a folder of text files."""

import datetime
import os
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from reelstats.operators import ingest, tastes
from reelstats.plans import reports, text_files
from reelstats.sources.lines import lines_of_kind, read_text_folder
from reelstats.streaming import spikes, streams
from tests.conftest import lines_of
from tests.test_streams import _land, _run, _without_last_commit

# Made-up files with every kind of line end, a byte order mark and a file of another kind.
FILES = {
    "a/ratings/part 1+.txt": "﻿1, 10, 4.0, 1\r\n2, 10, 3.5, 2\r\r\n3, 11, 5.0, 3",
    "b/ratings/part 1+.txt": "userId,movieId,rating,timestamp\n4,10,2,4\n5,12,4.5,5\n",
    "a/movies/m.txt": "10, Ten, Drama|War\n11, Eleven, War\n",
    "b/movies/m.txt": "10, Ten again, Drama\n13, Unrated, Crime",
    "a/users/u.txt": "1, M, 20\n2, F, 40\n3, f, 60\n4, M, 10",
    "a/notes/n.txt": "the end x\x0bthe\tthe\r\n\n",
    "a/notes/empty.txt": "",
    "a/other/o.txt": "the 1, 10, 4.0, 1",
}


def _write(root, files=FILES):
    for path, text in files.items():
        os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
        with open(f"{root}/{path}", "w", newline="", encoding="utf-8") as file:
            file.write(text)


def test_lines_of_a_folder(spark, scratch):
    _write(f"{scratch}/in")
    found = sorted(tuple(r) for r in read_text_folder(spark, f"{scratch}/in").where("file like '%/ratings/%' or file like '%/notes/%'").collect())
    assert found == [
        ("a/notes/n.txt", 1, "the end x\x0bthe\tthe"), ("a/notes/n.txt", 2, ""),
        ("a/ratings/part 1+.txt", 1, "1, 10, 4.0, 1"), ("a/ratings/part 1+.txt", 2, "2, 10, 3.5, 2"), ("a/ratings/part 1+.txt", 3, ""),
        ("a/ratings/part 1+.txt", 4, "3, 11, 5.0, 3"), ("b/ratings/part 1+.txt", 1, "userId,movieId,rating,timestamp"),
        ("b/ratings/part 1+.txt", 2, "4,10,2,4"), ("b/ratings/part 1+.txt", 3, "5,12,4.5,5"),
    ]


def test_all_reports_equal_those_of_the_single_jobs(spark, scratch):
    _write(f"{scratch}/in")
    for kind, table in (("ratings", "rating_lines"), ("movies", "movie_lines"), ("users", "user_lines"), ("notes", "text_lines")):
        lines_of_kind(read_text_folder(spark, f"{scratch}/in"), kind).write.parquet(f"{scratch}/tables/{table}.parquet")
    found = [tuple(r) for r in text_files.run_all_reports(spark, f"{scratch}/in", f"{scratch}/out").collect()]
    jobs = {
        "genres": reports.genre_rating_report_job, "gender": reports.gender_rating_report_job, "age_groups": reports.age_group_rating_report_job,
    }
    expected = [(name, r.sort_key, r.key, r.value) for name, job in jobs.items() for r in job(spark, f"{scratch}/tables").collect()]
    sections = {"movie": "movies", "summary": "summary"}
    expected += [(sections[r.section], r.sort_key, r.key, r.value) for r in reports.movie_rating_report_job(spark, f"{scratch}/tables").collect()]
    expected += [("words", r.word, r.word, str(r.n)) for r in reports.word_count_job(spark, f"{scratch}/tables").collect()]
    assert sorted(found) == sorted(expected)
    # The written lines are in order, the best movie last, and nothing else is there.
    folders = {"movies": ("movies", "summary"), "genres": ("genres",), "gender": ("gender",), "age_groups": ("age_groups",), "words": ("words",)}
    assert {name for name in os.listdir(f"{scratch}/out") if name.startswith("folder=")} == {f"folder={name}" for name in folders}
    for name, parts in folders.items():
        folder = f"{scratch}/out/folder={name}"
        written = "".join(open(f"{folder}/{part}", encoding="utf-8").read() for part in sorted(os.listdir(folder)) if part.startswith("part-"))
        rows = sorted((r for r in expected if r[0] in parts), key=lambda r: (r[0], r[1].encode()))
        assert written == "".join(f"{key}\t{value}\n" for _, _, key, value in rows)
    with pytest.raises(FileExistsError):
        text_files.run_all_reports(spark, f"{scratch}/in", f"{scratch}/out")


def test_totals_of_arriving_text_files_survive_a_crash(spark, scratch):
    root, checkpoint, out = (f"{scratch}/{name}" for name in ("in", "checkpoint", "out"))
    movies = ingest.ingest_movies(lines_of(spark, "10, Ten, Drama|War\n11, Eleven, War"))

    def run(folder):
        _run(streams.start_text_totals_stream(spark, root, movies, folder, out))
        return {(r.total_of, r.key): (r.n, r.avg_rating) for r in streams.read_text_totals(spark, out).collect()}

    _write(root, {path: text for path, text in FILES.items() if path.startswith("b/")})
    assert run(checkpoint) == {("movie", "10"): (1, 2.0), ("movie", "12"): (1, 4.5), ("genre", "Drama"): (1, 2.0), ("genre", "War"): (1, 2.0)}
    _write(root, {path: text for path, text in FILES.items() if path.startswith("a/")})
    expected = {
        ("movie", "10"): (3, 9.5 / 3), ("movie", "11"): (1, 5.0), ("movie", "12"): (1, 4.5), ("genre", "Drama"): (3, 9.5 / 3), ("genre", "War"): (4, 14.5 / 4),
        ("word", "the"): (2, None), ("word", "end x\x0bthe"): (1, None),
    }
    assert run(checkpoint) == expected
    assert run(_without_last_commit(checkpoint)) == expected


def test_spikes_are_reported_once_and_withdrawn(spark, scratch):
    week = 7 * 86_400
    landing, checkpoint, out = (f"{scratch}/{name}" for name in ("landing", "checkpoint", "out"))

    def land(name, moments):
        _land(lines_of(spark, "\n".join(f"1, 7, 4.0, {at}" for at in moments), name), landing, name)
        _run(spikes.start_spike_stream(spark, landing + "/*", checkpoint, out))
        return [tuple(r) for r in spikes.read_spikes(spark, out).collect()]

    monday = datetime.date(1970, 1, 1) + datetime.timedelta(days=7 * 20 - 3)
    assert land("a", [0, *[20 * week] * 6]) == [("7", monday, 6, 0.0)]
    # Late ratings of the weeks before first change what is usual, then end the spike.
    assert land("b", [19 * week, 17 * week] * 4) == [("7", monday, 6, 1.0)]
    assert land("c", [18 * week, 16 * week, 15 * week] * 4) == []
    changes = spark.read.parquet(f"{out}/batch=*/attempt=*").where(F.col("week_start") == monday).collect()
    assert sorted((r.usual, r.is_spike) for r in changes) == [(0.0, True), (1.0, False), (1.0, True)]


def test_movies_liked_by_the_same_people(spark):
    # Made-up likes; user 0 likes every movie, and likes are paired in pieces of three.
    chance = random.Random(4)
    likes = {(str(u), f"m{m}") for u in range(40) for m in range(14) if u == 0 or chance.random() < 0.4}
    lines = [f"{u}, {m}, {4 + chance.randrange(3) / 2}, 1" for u, m in sorted(likes)] + ["0, m1, 1.0, 2", "99, m1, 3.5, 2"]
    ratings = ingest.ingest_ratings(lines_of(spark, "\n".join(lines)))
    people = {f"m{m}": {u for u, movie in likes if movie == f"m{m}"} for m in range(14)}
    expected = {}
    for a, b in combinations(people, 2):
        both = len(people[a] & people[b])
        if both >= 5:
            expected[a, b] = expected[b, a] = (both, both / len(people[a] | people[b]))
    found = {(r.movie_id, r.other_movie_id): (r.n_both, r.similarity) for r in tastes.similar_movies(ratings, paired=3).collect()}
    assert found == expected
    ranked = tastes.also_liked_movies(ratings, length=3).where("movie_id = 'm2'").orderBy("rank").collect()
    assert [r.other_movie_id for r in ranked] == sorted((b for a, b in expected if a == "m2"), key=lambda b: (-expected["m2", b][1], b))[:3]


def test_predictions_follow_tastes_and_ignore_held_out_stars(spark):
    # Made-up viewers of two tastes: even ones like even movies, odd ones odd movies.
    chance = random.Random(6)

    def line(u, m, later, stars=None):
        return f"{u}, {m}, {stars or (4.5 if (u + m) % 2 == 0 else 1.5)}, {100 if later else 1}"

    pairs = [(u, m, chance.random() < 0.2) for u in range(40) for m in range(20)]
    extra = ["99, 1, 3.0, 200", "1, 99, 3.0, 200", "1, 1, 77, 1"]

    def predict(stars=None):
        text = "\n".join([line(u, m, later, stars if later else None) for u, m, later in pairs] + extra)
        found = tastes.predict_later_ratings(ingest.ingest_ratings(lines_of(spark, text)), since=50).collect()
        return {r.line_no: (r.rating, r.predicted) for r in found}

    first, second = predict(), predict(stars=1.0)
    assert len(first) == sum(later for _, _, later in pairs) + 2
    assert {n: p for n, (_, p) in first.items()} == pytest.approx({n: p for n, (_, p) in second.items()}, abs=1e-4)
    errors = [abs(rating - predicted) for rating, predicted in first.values()]
    assert sum(errors) / len(errors) < 0.5 and all(0.5 <= p <= 5 for _, p in first.values())
