"""Retention, sessions, history, adjusted scores and large ratings, against rows worked out by hand or in plain Python."""

import re
from collections import defaultdict

import pytest

from reelstats.operators import ingest, raters, reports, stats, tastes
from reelstats.streaming import summaries, upserts
from tests.conftest import lines_of

DAY = 86_400

# Made-up ratings: user 1 comes back after 30 days and again a day later, user 2 in the next year.
VISITS = f"""1, 7, 4.0, 100
1, 8, 3.0, {100 + 30 * DAY}
1, 7, 3.5, {101 + 60 * DAY}
2, 7, 5.0, {20 * DAY}
2, 9, 1.0, {400 * DAY}
2, 9, 1.0, {400 * DAY}
3, 9, 2.0
4, 9, 2.0, -5"""


def _ratings(spark, text):
    return ingest.ingest_ratings(lines_of(spark, text))


def test_retention_counts_each_rater_once_a_month(spark):
    found = {tuple(r) for r in raters.rater_retention(_ratings(spark, VISITS)).collect()}
    assert found == {("1970-01", 0, 2, 2, 1.0), ("1970-01", 2, 1, 2, 0.5), ("1970-01", 13, 1, 2, 0.5)}


def test_sessions_end_after_a_pause_of_more_than_the_gap(spark):
    found = {tuple(r) for r in raters.rating_sessions(_ratings(spark, VISITS)).collect()}
    assert found == {
        ("1", 100, 100 + 30 * DAY, 2, 2), ("1", 101 + 60 * DAY, 101 + 60 * DAY, 1, 1),
        ("2", 20 * DAY, 20 * DAY, 1, 1), ("2", 400 * DAY, 400 * DAY, 2, 1),
    }
    with pytest.raises(ValueError):
        raters.rating_sessions(_ratings(spark, VISITS), gap=60)


def test_history_takes_only_earlier_moments(spark):
    text = "1, 7, 4.0, 50\n2, 7, 2.0, 50\n1, 7, 3.0, 90\n1, 8, 5.0, 200000\n1, 7, 9.0, 1\n1, 7, 1.0"
    found = {r.line_no: (r.user_n, r.user_avg, r.movie_n, r.movie_avg) for r in raters.rating_history_features(_ratings(spark, text)).collect()}
    assert found == {1: (0, None, 0, None), 2: (0, None, 0, None), 3: (1, 4.0, 2, 3.0), 4: (2, 3.5, 0, None)}


def test_adjusted_scores_equal_plain_rounds(spark):
    rows = [("1", "7", 5.0), ("1", "8", 4.5), ("2", "7", 2.0), ("2", "9", 1.0), ("3", "8", 4.0), ("3", "9", 3.0), ("3", "9", 3.0), ("4", "7", 9.0)]
    movies = ingest.ingest_movies(lines_of(spark, "7, Seven, Drama\n8, Eight"))
    text = "\n".join(f"{u}, {m}, {r}, 1" for u, m, r in rows)
    found = {r.movie_id: r for r in tastes.rater_adjusted_movie_scores(_ratings(spark, text), movies).collect()}
    offsets = defaultdict(float)
    for _ in range(10):
        of_movies, of_users = defaultdict(list), defaultdict(list)
        for user, movie, rating in rows[:-1]:
            of_movies[movie].append(rating - offsets[user])
        scores = {m: sum(v) / len(v) for m, v in of_movies.items()}
        for user, movie, rating in rows[:-1]:
            of_users[user].append(rating - scores[movie])
        offsets = defaultdict(float, {u: sum(v) / len(v) for u, v in of_users.items()})
    assert {m: r.score for m, r in found.items()} == pytest.approx(scores)
    assert tuple(found["9"])[:4] == ("9", "", 3, pytest.approx(7 / 3)) and found["7"].title == "Seven"


@pytest.mark.parametrize("large", ["1e12", "1e20", "1e27", "1e30", "9e31", "1e35"])
def test_large_ratings_keep_their_mean(spark, large):
    ratings = _ratings(spark, f"1, 7, {large}, 1\n1, 7, {large}, 2\n1, 8, 4.0, 3")
    movies, users = ingest.ingest_movies(lines_of(spark, "7, Seven, Drama\n8, Eight, War")), ingest.ingest_users(lines_of(spark, "1, M, 30"))
    full = stats.movie_rating_stats_full(ratings, movies)
    assert {r.movie_id: r.avg_rating for r in full.collect()} == {"7": float(large), "8": 4.0}
    rendered = [
        reports.report_movie_stats(full), reports.report_genres(stats.genre_rating_stats_full(ratings, movies)),
        reports.report_gender(stats.movie_ratings_by_gender_full(ratings, users, movies)),
        reports.report_age_groups(stats.movie_ratings_by_age_group_full(ratings, users, movies)),
    ]
    for report in rendered:
        printed = {float(number) for r in report.collect() for number in re.findall(r"\d+\.\d\d", r.value)}
        assert {float(large), 4.0} <= printed


def test_late_lines_with_extreme_timestamps(spark):
    ends = 2**63 - 1
    text = f"1, 7, 4.0, {ends}\n1, 7, 4.0, {-ends}\n1, 7, 4.0, {ends}\n1, 7, 4.0, 5"
    assert [r.line_no for r in stats.late_rating_lines(_ratings(spark, text)).collect()] == [2, 4]


def test_totals_take_all_lines_of_a_file_in_parts(spark, scratch):
    lines = lines_of(spark, "\n".join(f"{i}, 10, 4.0, {i}" for i in range(200)))
    for part in ("line_no % 3 = 0", "line_no <= 70", "line_no > 0", "line_no > 5"):
        upserts.merge_movie_totals(spark, f"{scratch}/totals", lines.where(part))
    assert [tuple(r) for r in upserts.read_movie_totals(spark, f"{scratch}/totals").collect()] == [("10", 200, 800.0, 4.0)]


def test_quartiles_from_the_summaries_of_single_files(spark, scratch):
    # Made-up ratings of one movie over three files; another has no timestamp.
    files = [lines_of(spark, "\n".join(f"1, 7, {i / 100}, {i}" for i in range(start, 3000, 3)), f"f{start}") for start in range(3)]
    files.append(lines_of(spark, "1, 8, 3.0", "f3"))
    for number, lines in enumerate([*files, files[0]]):
        summaries.add_rating_files(spark, f"{scratch}/summaries", lines, number)
    found = {r.movie_id: tuple(r)[1:] for r in summaries.read_rating_quartiles(spark, f"{scratch}/summaries").collect()}
    assert found["8"] == (1, 3.0, 3.0, 3.0, None, None, None) and found["7"][0] == 3000
    assert all(abs(v - 3000 * p) <= 30 for v, p in zip(found["7"][4:], (0.25, 0.5, 0.75)))


def test_history_deals_out_the_ratings_once_for_each_key(spark):
    plan = raters.rating_history_features(_ratings(spark, VISITS))._jdf.queryExecution().executedPlan().toString()
    # By user and day, then by movie and day; the sums of days take the others.
    assert plan.count("Exchange hashpartitioning(") <= 8
