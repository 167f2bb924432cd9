"""Approximate word statistics against exact counts on the sf0.01 notes."""


from reelstats.operators import words
from reelstats.sources.lines import tables_in
from tests.conftest import folder


def _exact(spark):
    lines = tables_in(spark, folder("sf0.01"), "text_lines")
    exact = {r["word"]: r["n"] for r in words.word_count(lines).collect()}
    return lines, exact, sum(exact.values())


def test_summary_error_bound_with_small_capacity(spark):
    lines, exact, total = _exact(spark)
    # A small capacity forces the summaries to evict: each estimate may only
    # undercount, by at most total / (capacity + 1).
    got = words.top_words_approx(lines.repartition(4), capacity=200).collect()
    assert len(got) == 20
    for r in got:
        assert exact[r["word"]] - total / 201 - 1e-9 <= r["n"] <= exact[r["word"]]


def test_top_words_approx_meets_accuracy(spark):
    lines, exact, total = _exact(spark)
    got = words.top_words_approx(lines.repartition(16), capacity=1000).collect()
    assert len(got) == 20
    for r in got:
        assert abs(r["n"] - exact[r["word"]]) <= 0.001 * total
    twentieth = sorted(exact.values(), reverse=True)[19]
    listed = {r["word"] for r in got}
    assert all(w in listed for w, c in exact.items() if c > twentieth + 0.002 * total)


def test_top_words_approx_default_capacity_on_one_partition(spark):
    lines, exact, total = _exact(spark)
    got = words.top_words_approx(lines.coalesce(1)).collect()
    for r in got:
        assert 0 <= exact[r["word"]] - r["n"] <= total / 4097


def test_distinct_words_within_two_percent(spark):
    lines = tables_in(spark, folder("sf0.01"), "text_lines")
    exact = words.word_count(lines).count()
    est = words.distinct_words_approx(lines).first()["n_words"]
    assert abs(est - exact) <= 0.02 * exact
