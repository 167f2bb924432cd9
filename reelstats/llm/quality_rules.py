"""Quality rules whose cutoffs keep false rejections under a stated risk.

Every document gets plain measures of its text. A document is rejected if any of
them lies above the cutoff of its stratum. Cutoffs come from labelled documents:
they are tried from loose to strict, and an exact binomial test has to show of
each that all rules together reject at most ``risk`` of the good documents. At
the first cutoff that fails, the one before it is taken. Since no cutoff is tried
after a failure, only the strata have to share the probability ``error`` of any
mistake. A stratum needs at least log(error / strata) / log(1 - risk) labelled
good documents to get a cutoff, 436 with four strata; with fewer, the rules
reject nothing there.

Everything is built from native expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.session import work_path

SPACE_RUN = r"[\x09-\x0D ]+"
SPACES = " \t\n\x0b\f\r"
SYMBOL = "[#*$%&|<>]"
MIN_WORDS = 50
RISK = 0.01
ERROR = 0.05

# What each rule measures, in hundredths, and the cutoffs from loose to strict.
RULES = {
    "symbols_per_word": "100 * n_symbols / n_words",
    "exclamations_per_word": "100 * n_exclamations / n_words",
    "capitals_per_character": "100 * n_capitals / word_chars",
    "repeated_words": "100 * n_repeat_words / n_words",
}
CUTOFFS = (90, 75, 60, 50, 40, 30, 20, 15, 10, 5)


def measures(documents: DataFrame, text: str = "text") -> DataFrame:
    """The columns of ``documents`` without ``text``, and measures of the whole text (all long).

    ``n_words``; ``word_chars``, characters in words; ``n_symbols``;
    ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``, words inside three-word windows that the text has at
    least twice; ``n_exclamations``; ``n_capitals`` (A-Z). Null counts as empty.
    Columns with these names are replaced.
    """
    made = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_exclamations", "n_capitals")
    kept = [F.col(f"`{c}`") for c in documents.columns if c.lower() not in made and c != text]
    t = F.coalesce(F.col(text), F.lit(""))
    # One projection a step: each result is made once and then used several times.
    df = documents.select(*kept, t.alias("_t"), F.btrim(t, F.lit(SPACES)).alias("_trimmed"))
    words = F.when(F.col("_trimmed") == "", F.array().cast("array<string>")).otherwise(F.split("_trimmed", SPACE_RUN))
    lines = F.filter(F.split("_t", "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    df = df.select(*kept, "_t", words.alias("_words"), lines.alias("_lines"))
    # The position of a window takes the low bits of its code, as many as the text needs.
    windows = F.when(F.size("_words") >= 3, F.transform(
        F.sequence(F.lit(0), F.size("_words") - 3),
        lambda i: F.call_function("shiftleft", F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)), F.col("_bits"))
        .bitwiseOR(i.cast("bigint")),
    ))
    df = df.select(*kept, "_t", "_words", "_lines", F.length(F.bin(F.size("_words"))).alias("_bits"))
    df = df.select(
        *kept, "_bits",
        F.size("_words").cast("bigint").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count("_t", F.lit(SYMBOL)).cast("bigint").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        F.regexp_count("_t", F.lit("!")).cast("bigint").alias("n_exclamations"),
        F.regexp_count("_t", F.lit("[A-Z]")).cast("bigint").alias("n_capitals"),
        # Equal windows become neighbours.
        F.sort_array(windows).alias("_windows"),
    )

    def same(w: Column, other: Column) -> Column:
        return F.call_function("shiftrightunsigned", w.bitwiseXOR(F.get("_windows", other)), F.col("_bits")) == 0

    repeated = F.filter("_windows", lambda w, i: same(w, i - 1) | same(w, i + 1))
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("_bits")) - 1
    df = df.withColumn("_repeated", F.sort_array(F.transform(repeated, lambda w: w.bitwiseAND(mask).cast("int"))))
    # A repeated window adds the words that the one before it doesn't cover.
    covered = F.aggregate(
        "_repeated", F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(-3).alias("last")),
        lambda done, at: F.struct((done["n"] + F.least(F.lit(3), at - done["last"])).alias("n"), at.alias("last")),
    )["n"]
    return df.select(
        *kept, "n_words", "word_chars", "n_symbols", "n_dup_lines", F.coalesce(covered, F.lit(0)).cast("bigint").alias("n_repeat_words"), "n_exclamations", "n_capitals",
    )


def base_failed() -> Column:
    """Too few words, or more than half of the words in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _log_factorial(n: Column) -> Column:
    """ln(n!) to about twelve digits: Stirling's series, begun eight steps further on."""
    x = n.cast("double") + 9
    series = (x - 0.5) * F.log(x) - x + 0.9189385332046727 + 1 / (12 * x) - 1 / (360 * F.pow(x, F.lit(3))) + 1 / (1260 * F.pow(x, F.lit(5)))
    steps = reduce(lambda a, b: a * b, [n.cast("double") + i for i in range(1, 9)])
    return series - F.log(steps)


def binomial_tail(k: Column, n: Column, risk: float) -> Column:
    """The probability of at most ``k`` successes in ``n`` trials that each succeed with ``risk``.

    The terms are summed from the k-th down, as far as they can count. ``k`` is
    meant to lie below the mean; above it the result is 1, which no test passes.
    """
    top = _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
    top = top + k * F.log(F.lit(risk)) + (n - k) * F.log(F.lit(1 - risk))
    reach = F.least(k, F.ceil(60 * F.sqrt(n * F.lit(risk))) + 60)
    total = F.aggregate(
        F.sequence(F.lit(0).cast("bigint"), reach.cast("bigint")),
        F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("sum")),
        lambda done, i: F.struct(
            (done["term"] * (k - i) * (1 - risk) / ((n - k + i + 1) * risk)).alias("term"),
            (done["sum"] + done["term"]).alias("sum"),
        ),
    )["sum"]
    return F.when(k >= n * F.lit(risk), F.lit(1.0)).otherwise(F.exp(top) * total)


def _over(cutoff: Column) -> Column:
    """Whether any rule rejects the document at this cutoff."""
    return reduce(lambda a, b: a | b, [F.coalesce(F.expr(measure) > cutoff, F.lit(False)) for measure in RULES.values()])


def certified_cutoffs(good: DataFrame, stratum: str, risk: float = RISK, error: float = ERROR) -> DataFrame:
    """One row per stratum of the good documents with ``cutoff``, the strictest certified one, or null.

    A cutoff is certified if it and each looser one reject so few good documents
    that, were the true share above ``risk``, this would happen with a probability
    of at most ``error`` divided by the number of strata.
    """
    rejected = [F.struct(F.lit(i).alias("place"), F.lit(cutoff).alias("cutoff"), F.count_if(_over(F.lit(cutoff))).alias("k")) for i, cutoff in enumerate(CUTOFFS)]
    counted = good.groupBy(stratum).agg(F.count(F.lit(1)).alias("n"), F.array(*rejected).alias("tests"))
    strata = max(1, good.select(stratum).distinct().count())
    tested = counted.select(stratum, "n", F.inline("tests"))
    tested = tested.withColumn("passed", binomial_tail(F.col("k"), F.col("n"), risk) <= error / strata)
    failure = tested.groupBy(stratum).agg(F.min(F.when(~F.col("passed"), F.col("place"))).alias("failure"))
    before = F.coalesce(F.col("failure"), F.lit(len(CUTOFFS))) - 1
    return failure.select(stratum, F.when(before >= 0, F.get(F.array(*map(F.lit, CUTOFFS)), before)).alias("cutoff"))


def judge(documents: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = RISK, error: float = ERROR) -> DataFrame:
    """Measures of every document with ``base_failed`` and ``kept``.

    ``documents`` has doc_id, text and ``stratum`` (null is a stratum of its
    own); ``labels`` has doc_id and quality, 1 for good documents. Repeated
    labels of a document count once, and documents without a label are judged
    like any other. Each row of ``documents`` is judged, repeated ids too.
    """
    spark = documents.sparkSession
    folder = work_path(spark, "text-measures")
    measured = documents.select("doc_id", F.col("text"), F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"))
    measures(measured).withColumn("base_failed", base_failed()).write.parquet(folder)
    measured = spark.read.parquet(folder)
    good_ids = labels.where("quality = 1").select("doc_id").distinct()
    good = measured.where(~F.col("base_failed")).join(good_ids, "doc_id", "left_semi")
    judged = measured.join(certified_cutoffs(good, "stratum", risk, error), "stratum", "left")
    rejected = F.when(F.col("base_failed"), F.lit(True)).otherwise(_over(F.col("cutoff")))
    return judged.withColumn("kept", ~rejected)
