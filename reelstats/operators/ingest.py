"""Parse raw line tables into typed ratings, movies, users and stage pairs.

Every function takes a DataFrame of lines with ``file``, ``line_no`` and
``value`` (``pair_lines`` adds ``dir``) and works row by row with native
expressions, so parsing is a narrow projection that never shuffles. Only the
"later line wins" rule for movies and users groups by id, and it does so with a
partial aggregate (``max_by``) that stays cheap for a hot id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.functions.text import (
    DECIMAL_NUMBER,
    HEADER_PREFIXES,
    INTEGER_NUMBER,
    NON_FINITE_NUMBER,
    WHITE_SPACE_RUN,
    field,
    is_header,
    split_all,
    trim_control,
)

LINE_ID = ["file", "line_no"]
RATING_COLUMNS = ["file", "line_no", "user_id", "movie_id", "rating", "ts"]
MOVIE_COLUMNS = ["movie_id", "title", "genres"]
USER_COLUMNS = ["user_id", "gender", "age"]


def rows_where(df: DataFrame, cond: Column, cols: list[str]) -> DataFrame:
    """The ``cols`` of the rows where ``cond`` holds.

    Written as an explode of a zero-or-one element array rather than a filter:
    the optimizer pushes a filter below the parsing projections and inlines
    every parsed field into it, which repeats the trim, split and regex work
    per reference. A generator is not rewritten that way, so the condition is
    evaluated once over the already-parsed columns. The columns travel inside
    a struct: later filters on them cannot be pushed back into the parse
    either. The price is that the scan reads every listed column, even ones
    a query does not use (``file`` and ``line_no`` are small next to
    ``value``); passing the columns through the generator instead measured
    two to four times slower on the demographic queries.
    """
    packed = F.when(cond, F.array(F.struct(*[F.col(c) for c in cols])))
    return df.select(F.explode(packed).alias("_row")).select(*[F.col(f"_row.{c}").alias(c) for c in cols])


def _first_reason(*cases: tuple[Column, str]) -> Column:
    expr = None
    for cond, reason in cases:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def _trimmed_parts(lines: DataFrame, split, keep: list[str]) -> DataFrame:
    # Two projection steps so the trim and the split run once per line: Spark
    # does not merge a projection into the next one when that would repeat an
    # expensive expression, and the parts are read several times below.
    trimmed = lines.select(*keep, trim_control(F.col("value")).alias("_t"))
    return trimmed.select(*keep, "_t", split(F.col("_t")).alias("_p"))


def classify_rating_lines(lines: DataFrame, min_fields: int = 3) -> DataFrame:
    """Parse every rating line and attach ``reason``, null for a kept line.

    Reasons, first that applies: blank, header, too_few_fields,
    non_finite_rating, bad_rating. A line is trimmed, split at every comma,
    trailing empty fields are removed and each field is trimmed.
    """
    keep = ["file", "line_no", "value"]
    parts = _trimmed_parts(lines, split_all, keep)
    fields = parts.select(
        *keep, "_t",
        F.size("_p").alias("_n"),
        field(F.col("_p"), 0).alias("user_id"),
        field(F.col("_p"), 1).alias("movie_id"),
        field(F.col("_p"), 2).alias("_rating"),
        field(F.col("_p"), 3).alias("_ts"),
    )
    typed = fields.select(
        *keep, "_t", "_n", "user_id", "movie_id", "_rating",
        F.col("_rating").try_cast("double").alias("rating"),
        F.when(F.col("_ts").rlike(INTEGER_NUMBER), F.col("_ts").try_cast("bigint")).alias("ts"),
    )
    rating_text, rating, t = F.col("_rating"), F.col("rating"), F.col("_t")
    non_finite = F.isnan(rating) | (F.abs(rating) == float("inf")) | rating.isNull()
    # The common case (a plain number) is decided by the fourth test with one
    # regex; the spelled-out NaN and infinities are only looked for after it.
    reason = _first_reason(
        (t == "", "blank"),
        (is_header(t), "header"),
        (F.col("_n") < F.lit(max(min_fields, 3)), "too_few_fields"),
    ).when(
        rating_text.rlike(DECIMAL_NUMBER), F.when(non_finite, F.lit("non_finite_rating"))
    ).when(
        rating_text.rlike(NON_FINITE_NUMBER), F.lit("non_finite_rating")
    ).otherwise(F.lit("bad_rating"))
    return typed.select(*keep, "user_id", "movie_id", "rating", "ts", reason.alias("reason"))


def valid_lines(classified: DataFrame) -> DataFrame:
    """The lines of a classified table with no reason, minus the reason column."""
    cols = [c for c in classified.columns if c != "reason"]
    return rows_where(classified, F.col("reason").isNull(), cols)


def ingest_ratings(lines: DataFrame, min_fields: int = 3, on_bad: str = "drop") -> DataFrame:
    """Typed ratings, one row per kept line.

    ``min_fields`` is 3 by default; 4 requires the timestamp field too.
    ``on_bad="fail"`` makes the job fail on a line whose rating is not a finite
    number, instead of dropping it; blank, header and short lines are still
    dropped silently.
    """
    if on_bad not in ("drop", "fail"):
        raise ValueError(f"on_bad must be 'drop' or 'fail', not {on_bad!r}")
    parsed = classify_rating_lines(lines, min_fields)
    keep = F.col("reason").isNull()
    if on_bad == "fail":
        bad = F.col("reason").isin("non_finite_rating", "bad_rating")
        message = F.concat(
            F.lit("bad rating in "), F.col("file"), F.lit(" line "),
            F.col("line_no").cast("string"), F.lit(": "), F.col("value"),
        )
        keep = F.when(bad, F.raise_error(message)).otherwise(keep)
    return rows_where(parsed, keep, RATING_COLUMNS)


def rating_line_rejects(lines: DataFrame, min_fields: int = 3) -> DataFrame:
    """Every rating line the ingest drops, untouched, with its reason."""
    return rows_where(
        classify_rating_lines(lines, min_fields), F.col("reason").isNotNull(), ["file", "line_no", "value", "reason"]
    )


def classify_movie_lines(lines: DataFrame, min_fields: int = 2, title_mode: str = "field") -> DataFrame:
    """Parse every movie line and attach ``reason``, null for a valid line.

    The line is split at its first two commas only, so a comma inside a title
    pushes the rest into the genres (``title_mode="field"``). With
    ``title_mode="rest"`` the title is everything after the first comma.
    """
    if title_mode not in ("field", "rest"):
        raise ValueError(f"title_mode must be 'field' or 'rest', not {title_mode!r}")
    keep = ["file", "line_no", "value"]
    parts = _trimmed_parts(lines, lambda t: F.split(t, ",", 3), keep)
    if title_mode == "field":
        title = field(F.col("_p"), 1)
    else:
        title = field(F.split(F.col("_t"), ",", 2), 1)
    fields = parts.select(
        *keep, "_t", F.size("_p").alias("_n"),
        field(F.col("_p"), 0).alias("movie_id"), title.alias("title"), field(F.col("_p"), 2).alias("genres"),
    )
    t = F.col("_t")
    reason = _first_reason(
        (t == "", "blank"),
        (is_header(t), "header"),
        ((F.col("_n") < F.lit(min_fields)) | (F.col("movie_id") == ""), "too_few_fields"),
    )
    return fields.select(*keep, "movie_id", "title", "genres", reason.alias("reason"))


def classify_user_lines(lines: DataFrame, min_fields: int = 2) -> DataFrame:
    """Parse every user line and attach ``reason``, null for a valid line.

    A bad age is not a reason: it becomes null and the user stays.
    """
    keep = ["file", "line_no", "value"]
    parts = _trimmed_parts(lines, split_all, keep)
    fields = parts.select(
        *keep, "_t", F.size("_p").alias("_n"),
        field(F.col("_p"), 0).alias("user_id"), field(F.col("_p"), 1).alias("gender"),
        field(F.col("_p"), 2).alias("_age"),
    )
    t = F.col("_t")
    reason = _first_reason(
        (t == "", "blank"),
        (is_header(t), "header"),
        ((F.col("_n") < F.lit(min_fields)) | (F.col("user_id") == ""), "too_few_fields"),
    )
    return fields.select(
        *keep, "user_id", "gender",
        F.when(F.col("_age").rlike(INTEGER_NUMBER), F.col("_age").try_cast("int")).alias("age"),
        reason.alias("reason"),
    )


def latest_per_key(df: DataFrame, key: str, attrs: list[str], order: list[str] = LINE_ID) -> DataFrame:
    """One row per key: the attributes of the row with the greatest ``order``.

    ``max_by`` is a partial aggregate, so a key repeated on many lines is
    reduced on the map side before the shuffle.
    """
    return (
        df.groupBy(key)
        .agg(F.max_by(F.struct(*attrs), F.struct(*order)).alias("_latest"))
        .select(key, *[F.col(f"_latest.{a}").alias(a) for a in attrs])
    )


def superseded_lines(valid: DataFrame, key: str) -> DataFrame:
    """Valid lines whose key has a later valid line (by file, then line_no)."""
    winners = (
        valid.groupBy(key)
        .agg(F.max(F.struct(*LINE_ID)).alias("_w"))
        .select(key, F.col("_w.file").alias("file"), F.col("_w.line_no").alias("line_no"))
    )
    return valid.join(winners, [key, *LINE_ID], "left_anti")


def ingest_movies(lines: DataFrame, min_fields: int = 2, title_mode: str = "field") -> DataFrame:
    """One typed row per movie id; the later line wins a repeated id."""
    valid = valid_lines(classify_movie_lines(lines, min_fields, title_mode))
    attrs = ["title", "genres"] if title_mode == "field" else ["title"]
    return latest_per_key(valid, "movie_id", attrs)


def ingest_users(lines: DataFrame, min_fields: int = 2) -> DataFrame:
    """One typed row per user id; the later line wins a repeated id."""
    valid = valid_lines(classify_user_lines(lines, min_fields))
    return latest_per_key(valid, "user_id", ["gender", "age"])


def _dimension_rejects(classified: DataFrame, key: str) -> DataFrame:
    invalid = rows_where(classified, F.col("reason").isNotNull(), ["file", "line_no", "value", "reason"])
    valid = valid_lines(classified)
    superseded = superseded_lines(valid, key).select(
        "file", "line_no", "value", F.lit("superseded").alias("reason")
    )
    return invalid.unionByName(superseded)


def movie_line_rejects(lines: DataFrame, min_fields: int = 2) -> DataFrame:
    """Movie lines that do not reach the catalogue, with the reason."""
    return _dimension_rejects(classify_movie_lines(lines, min_fields), "movie_id")


def user_line_rejects(lines: DataFrame, min_fields: int = 2) -> DataFrame:
    """User lines that do not reach the user table, with the reason."""
    return _dimension_rejects(classify_user_lines(lines, min_fields), "user_id")


def ingest_key_values(lines: DataFrame) -> DataFrame:
    """Tab-separated key and value pairs saved by a first job stage.

    A line is split at runs of tabs; with fewer than two parts it is split at
    runs of white space instead. Lines still short are dropped.
    """
    cols = [c for c in ("dir", "file", "line_no") if c in lines.columns]
    trimmed = lines.select(*cols, trim_control(F.col("value")).alias("_t"))
    tabbed = trimmed.select(*cols, "_t", F.split(F.col("_t"), "\t+").alias("_tabs"))
    parts = tabbed.select(
        *cols, "_t",
        F.when(F.size("_tabs") >= 2, F.col("_tabs")).otherwise(F.split(F.col("_t"), WHITE_SPACE_RUN)).alias("_p"),
    )
    return rows_where(
        parts.select(*cols, "_t", "_p", field(F.col("_p"), 0).alias("key"), field(F.col("_p"), 1).alias("value")),
        (F.col("_t") != "") & (F.size("_p") >= 2),
        [*cols, "key", "value"],
    )


def ingest_quality_summary(rating_lines: DataFrame, movie_lines: DataFrame, user_lines: DataFrame) -> DataFrame:
    """Kept and rejected line counts per source, file and outcome."""
    ratings = classify_rating_lines(rating_lines).select(
        F.lit("ratings").alias("source"), "file", F.coalesce("reason", F.lit("kept")).alias("outcome")
    )

    def dimension(classified: DataFrame, key: str, source: str) -> DataFrame:
        # A valid line that is not the latest of its key is superseded, so counting
        # all valid lines and the latest ones per file is enough: no line is joined.
        outcome = F.coalesce("reason", F.lit("superseded")).alias("outcome")
        lines = classified.groupBy("file", outcome).agg(F.count(F.lit(1)).alias("n"))
        latest = valid_lines(classified).groupBy(key).agg(F.max(F.struct(*LINE_ID)).alias("_latest"))
        kept = latest.groupBy(F.col("_latest.file").alias("file")).agg(F.count(F.lit(1)).alias("n"))
        moved = kept.select("file", F.inline(F.array(
            F.struct(F.lit("kept").alias("outcome"), F.col("n")),
            F.struct(F.lit("superseded").alias("outcome"), (-F.col("n")).alias("n")),
        )))
        counts = lines.unionByName(moved).groupBy("file", "outcome").agg(F.sum("n").alias("n"))
        return counts.select(F.lit(source).alias("source"), "file", "outcome", "n")

    rating_counts = ratings.groupBy("source", "file", "outcome").agg(F.count(F.lit(1)).alias("n"))
    out = (
        rating_counts
        .unionByName(dimension(classify_movie_lines(movie_lines), "movie_id", "movies"))
        .unionByName(dimension(classify_user_lines(user_lines), "user_id", "users"))
    )
    return out.where(F.col("n") > 0).select("source", "file", "outcome", F.col("n").cast("bigint").alias("n"))


def split_fields(lines: DataFrame, names: list[str], sep: str = ",", limit: int = -1) -> DataFrame:
    """Split each trimmed line and name its first fields, trimmed; missing fields are null.

    ``limit=-1`` splits at every separator and drops trailing empty fields;
    a positive limit splits into at most that many fields and keeps the rest
    of the line in the last one.
    """
    t = trim_control(F.col("value"))
    parts = split_all(t, sep) if limit < 0 else F.split(t, sep, limit)
    keep = [c for c in lines.columns if c != "value"]
    staged = lines.select(*keep, parts.alias("_p"))
    return staged.select(*keep, *[field(F.col("_p"), i).alias(n) for i, n in enumerate(names)],
                         F.size("_p").alias("n_fields"))


def drop_headers(lines: DataFrame, prefixes=None) -> DataFrame:
    """Lines whose trimmed text does not start with a header prefix."""
    header = is_header(trim_control(F.col("value")), prefixes or HEADER_PREFIXES)
    return rows_where(lines, ~header, lines.columns)
