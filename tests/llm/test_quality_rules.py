"""The certified cutoffs, with plain Python for the binomial bound."""

import math

import pytest
from pyspark.sql import functions as F

from reelstats.llm import quality_rules


def test_binomial_tail_is_exact(spark):
    cases = [(0, 1), (0, 436), (3, 1000), (9, 1000), (12, 1000), (40, 5000), (0, 20), (5, 5)]
    rows = spark.createDataFrame(cases, "k long, n long").select("k", "n", quality_rules.binomial_tail(F.col("k"), F.col("n"), 0.01).alias("p")).collect()
    for k, n, p in rows:
        exact = sum(math.comb(n, i) * 0.01**i * 0.99 ** (n - i) for i in range(k + 1))
        assert p == (pytest.approx(exact, rel=1e-8) if k < n * 0.01 else 1.0)


def test_cutoffs_reject_junk_and_spare_good_documents(spark):
    # Made-up texts: good ones have a few symbols, junk has many; "xx" has too few labels for a cutoff.
    def text(i, symbols):
        return " ".join(f"{'#' if k < symbols else ''}w{(i * 7 + k * k) % 997}k{k}" for k in range(60))

    rows = [(i, text(i, i % 5), "aa") for i in range(600)] + [(1000 + i, text(i, 40), "aa") for i in range(50)]
    rows += [(2000 + i, text(i, 40 if i > 80 else 2), "xx") for i in range(100)] + [(3000, None, "aa"), (3001, "", None), (3002, text(1, 40), None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i < 600 or 2000 <= i <= 2080)) for i, _, _ in rows] + [(5, 1)], "doc_id long, quality int")
    found = {r.doc_id: r for r in quality_rules.judge(documents, labels).collect()}
    assert len(found) == len(rows)
    assert all(found[i].kept for i in range(600)) and not any(found[1000 + i].kept for i in range(50))
    assert all(found[2000 + i].kept for i in range(100)) and found[3002].kept
    assert not found[3000].kept and found[3001].base_failed
    none = quality_rules.judge(documents, labels.limit(0)).where("kept = base_failed")
    assert none.count() == 0 and quality_rules.judge(documents.limit(0), labels).count() == 0
