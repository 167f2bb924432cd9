"""Reference SQL (DuckDB dialect) stating what each analysis returns.

These queries run over the raw line tables registered as views named
``rating_lines``, ``movie_lines``, ``user_lines``, ``text_lines``,
``pair_lines`` and ``documents``. They re-state the parsing rules in plain SQL
so the Spark plans can be compared with an independent engine. Report means
are rounded with integer arithmetic on exact decimal sums.
"""

from __future__ import annotations


def _trim(x: str) -> str:
    # Strip characters U+0000..U+0020 from both ends.
    return f"regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


_HEADER = "(starts_with(t, 'userId') OR starts_with(t, 'UserID') OR starts_with(t, 'movieId') OR starts_with(t, 'MovieID'))"
_NUMBER = "'[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?'"
_NON_FINITE = "'[+-]?(?i:nan|inf|infinity)'"
_INTEGER = "'[+-]?[0-9]+'"


def _rating_cte(min_fields: int = 3) -> str:
    return f"""
rating_split AS (
  SELECT file, line_no, value, t,
         list_transform(string_split(regexp_replace(t, ',+$', ''), ','), lambda x: {_trim('x')}) AS p
  FROM (SELECT file, line_no, value, {_trim('value')} AS t FROM rating_lines)
),
rating_classified AS (
  SELECT file, line_no, value, p[1] AS user_id, p[2] AS movie_id, p[3] AS rating_text, p[4] AS ts_text,
    CASE
      WHEN t = '' THEN 'blank'
      WHEN {_HEADER} THEN 'header'
      WHEN len(p) < {min_fields} THEN 'too_few_fields'
      WHEN regexp_full_match(p[3], {_NON_FINITE}) THEN 'non_finite_rating'
      WHEN NOT regexp_full_match(p[3], {_NUMBER}) THEN 'bad_rating'
      WHEN TRY_CAST(p[3] AS DOUBLE) IS NULL OR isinf(TRY_CAST(p[3] AS DOUBLE)) THEN 'non_finite_rating'
    END AS reason
  FROM rating_split
),
ratings AS (
  SELECT file, line_no, user_id, movie_id, CAST(rating_text AS DOUBLE) AS rating,
         CASE WHEN regexp_full_match(ts_text, {_INTEGER}) THEN TRY_CAST(ts_text AS BIGINT) END AS ts
  FROM rating_classified WHERE reason IS NULL
)"""


_MOVIE_CTE = f"""
movie_cut AS (
  SELECT file, line_no, value, t, instr(t, ',') AS c1,
         CASE WHEN instr(t, ',') = 0 THEN 0 ELSE instr(substr(t, instr(t, ',') + 1), ',') END AS c2
  FROM (SELECT file, line_no, value, {_trim('value')} AS t FROM movie_lines)
),
movie_classified AS (
  SELECT file, line_no, value,
    {_trim("CASE WHEN c1 = 0 THEN t ELSE substr(t, 1, c1 - 1) END")} AS movie_id,
    CASE WHEN c1 = 0 THEN NULL WHEN c2 = 0 THEN {_trim('substr(t, c1 + 1)')}
         ELSE {_trim('substr(t, c1 + 1, c2 - 1)')} END AS title,
    CASE WHEN c1 = 0 THEN NULL ELSE {_trim('substr(t, c1 + 1)')} END AS rest_title,
    CASE WHEN c1 = 0 OR c2 = 0 THEN NULL ELSE {_trim('substr(t, c1 + c2 + 1)')} END AS genres,
    CASE
      WHEN t = '' THEN 'blank'
      WHEN {_HEADER} THEN 'header'
      WHEN c1 = 0 OR {_trim("substr(t, 1, c1 - 1)")} = '' THEN 'too_few_fields'
    END AS reason
  FROM movie_cut
),
movie_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY file DESC, line_no DESC) AS rn
  FROM movie_classified WHERE reason IS NULL
),
movies AS (SELECT movie_id, title, genres FROM movie_ranked WHERE rn = 1),
movie_genres AS (
  SELECT movie_id, genre FROM (
    SELECT movie_id, {_trim('unnest(string_split(genres, \'|\'))')} AS genre FROM movies WHERE genres IS NOT NULL
  ) WHERE genre <> ''
)"""


def _user_cte(min_fields: int = 2) -> str:
    return f"""
user_split AS (
  SELECT file, line_no, value, t,
         list_transform(string_split(regexp_replace(t, ',+$', ''), ','), lambda x: {_trim('x')}) AS p
  FROM (SELECT file, line_no, value, {_trim('value')} AS t FROM user_lines)
),
user_classified AS (
  SELECT file, line_no, value, p[1] AS user_id, p[2] AS gender,
    CASE WHEN regexp_full_match(p[3], {_INTEGER}) THEN TRY_CAST(p[3] AS INTEGER) END AS age,
    CASE
      WHEN t = '' THEN 'blank'
      WHEN {_HEADER} THEN 'header'
      WHEN len(p) < {min_fields} OR p[1] = '' THEN 'too_few_fields'
    END AS reason
  FROM user_split
),
user_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY file DESC, line_no DESC) AS rn
  FROM user_classified WHERE reason IS NULL
),
users AS (SELECT user_id, gender, age FROM user_ranked WHERE rn = 1)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


_R = _rating_cte()
_U = _user_cte()
_M = _MOVIE_CTE
_BAND = ("CASE WHEN age >= 50 THEN '50+' WHEN age >= 35 THEN '35-50' WHEN age >= 18 THEN '18-35' "
         "WHEN age IS NOT NULL THEN '0-18' END")


def _fmt(sum_expr: str, n_expr: str, empty: str = "0.00") -> str:
    """Half-up two-decimal text of an exact decimal mean, by integer division."""
    k = f"CAST(({sum_expr}) * 1000000 AS HUGEINT)"
    n = f"CAST(({n_expr}) AS HUGEINT)"
    cents = f"((200 * abs({k}) + 1000000 * {n}) // (2000000 * {n}))"
    return (f"CASE WHEN coalesce({n_expr}, 0) = 0 THEN '{empty}' ELSE "
            f"(CASE WHEN {k} < 0 AND {cents} > 0 THEN '-' ELSE '' END) || CAST({cents} // 100 AS VARCHAR) "
            f"|| '.' || lpad(CAST({cents} % 100 AS VARCHAR), 2, '0') END")


def _dec(x: str) -> str:
    return f"CAST({x} AS DECIMAL(38,6))"


_MOVIE_STATS_CTE = """
movie_totals AS (
  SELECT movie_id, count(*) AS n, sum(CAST(round(CAST(rating AS DECIMAL(38,6)), 2) AS DOUBLE)) AS s,
         sum(round(CAST(rating AS DECIMAL(38,6)), 2)) AS s_exact
  FROM ratings GROUP BY movie_id
),
movie_stats AS (
  SELECT coalesce(m.movie_id, r.movie_id) AS movie_id, coalesce(m.title, '') AS title,
         CASE WHEN coalesce(r.n, 0) > 0 THEN r.s / r.n END AS avg_rating,
         CAST(coalesce(r.n, 0) AS BIGINT) AS n_ratings, coalesce(r.s_exact, 0) AS s_exact
  FROM movie_totals r FULL OUTER JOIN movies m ON r.movie_id = m.movie_id
)"""

MOVIE_RATING_STATS_SQL = _with(_R, _M, _MOVIE_STATS_CTE) + """
SELECT movie_id, title, avg_rating, n_ratings FROM movie_stats"""

MOVIES_WITH_MIN_RATINGS_SQL = MOVIE_RATING_STATS_SQL + " WHERE n_ratings >= 5"

TOP_RATED_MOVIE_SQL = MOVIES_WITH_MIN_RATINGS_SQL + " ORDER BY avg_rating DESC, movie_id LIMIT 1"

TOP_K_RATED_MOVIES_SQL = _with(_R, _M, _MOVIE_STATS_CTE) + """
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, movie_id) AS BIGINT) AS rank,
       movie_id, title, avg_rating, n_ratings
FROM movie_stats WHERE n_ratings >= 5 ORDER BY avg_rating DESC, movie_id LIMIT 10"""

_GENRE_STATS_CTE = """
genre_stats AS (
  SELECT g.genre, avg(r.rating) AS avg_rating, CAST(count(*) AS BIGINT) AS n_ratings,
         sum(CAST(r.rating AS DECIMAL(38,6))) AS s_exact
  FROM ratings r JOIN movie_genres g ON r.movie_id = g.movie_id GROUP BY g.genre
)"""

GENRE_RATING_STATS_SQL = _with(_R, _M, _GENRE_STATS_CTE) + """
SELECT genre, avg_rating, n_ratings FROM genre_stats"""

_GENDER_CTE = """
gender_stats AS (
  SELECT r.movie_id,
    count(*) FILTER (WHERE upper(u.gender) = 'M') AS n_m,
    count(*) FILTER (WHERE upper(u.gender) = 'F') AS n_f,
    avg(r.rating) FILTER (WHERE upper(u.gender) = 'M') AS avg_m,
    avg(r.rating) FILTER (WHERE upper(u.gender) = 'F') AS avg_f,
    sum(CAST(r.rating AS DECIMAL(38,6))) FILTER (WHERE upper(u.gender) = 'M') AS s_m,
    sum(CAST(r.rating AS DECIMAL(38,6))) FILTER (WHERE upper(u.gender) = 'F') AS s_f
  FROM ratings r JOIN users u ON r.user_id = u.user_id GROUP BY r.movie_id
),
gender_titled AS (
  SELECT g.*, coalesce(m.title, g.movie_id) AS title FROM gender_stats g LEFT JOIN movies m ON g.movie_id = m.movie_id
)"""

MOVIE_RATINGS_BY_GENDER_SQL = _with(_R, _U, _M, _GENDER_CTE) + """
SELECT movie_id, title, coalesce(avg_m, 0.0) AS male_avg, coalesce(avg_f, 0.0) AS female_avg FROM gender_titled"""

GENDER_GAP_MOVIES_SQL = _with(_R, _U, _M, _GENDER_CTE) + """
SELECT movie_id, title, CAST(n_m AS BIGINT) AS n_male, CAST(n_f AS BIGINT) AS n_female,
       avg_m AS male_avg, avg_f AS female_avg, avg_m - avg_f AS gap
FROM gender_titled WHERE n_m >= 5 AND n_f >= 5"""

_AGE_CTE = f"""
aged AS (
  SELECT r.movie_id, r.rating, {_BAND.replace('age', 'u.age')} AS band
  FROM ratings r JOIN users u ON r.user_id = u.user_id WHERE u.age IS NOT NULL
),
age_stats AS (
  SELECT m.movie_id, m.title,
    {", ".join(f"count(a.rating) FILTER (WHERE a.band = '{b}') AS n_{c}, avg(a.rating) FILTER (WHERE a.band = '{b}') AS avg_{c}, sum(CAST(a.rating AS DECIMAL(38,6))) FILTER (WHERE a.band = '{b}') AS s_{c}" for b, c in (('0-18', '0_18'), ('18-35', '18_35'), ('35-50', '35_50'), ('50+', '50_plus')))}
  FROM movies m LEFT JOIN aged a ON m.movie_id = a.movie_id GROUP BY m.movie_id, m.title
)"""

MOVIE_RATINGS_BY_AGE_GROUP_SQL = _with(_R, _U, _M, _AGE_CTE) + """
SELECT movie_id, title, coalesce(avg_0_18, 0.0) AS avg_0_18, coalesce(avg_18_35, 0.0) AS avg_18_35,
       coalesce(avg_35_50, 0.0) AS avg_35_50, coalesce(avg_50_plus, 0.0) AS avg_50_plus FROM age_stats"""

_WORDS = "unnest(regexp_extract_all({c}, '[^ \\t\\n\\r\\f]+'))"

WORD_COUNT_SQL = f"""
SELECT word, CAST(count(*) AS BIGINT) AS n FROM (SELECT {_WORDS.format(c='value')} AS word FROM text_lines) GROUP BY word"""

WORD_COUNT_DOCUMENTS_SQL = f"""
SELECT word, CAST(count(*) AS BIGINT) AS n FROM (SELECT {_WORDS.format(c='text')} AS word FROM documents) GROUP BY word"""

WORD_COUNT_PER_FILE_SQL = f"""
SELECT file, word, CAST(count(*) AS BIGINT) AS n
FROM (SELECT file, {_WORDS.format(c='value')} AS word FROM text_lines) GROUP BY file, word"""

TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS BIGINT) AS rank, word, n
FROM ({WORD_COUNT_SQL}) ORDER BY n DESC, word LIMIT 20"""

WORD_COUNT_JOB_SQL = WORD_COUNT_SQL

_KNOWN = """
known AS (
  SELECT r.file, r.line_no, r.user_id, r.movie_id, r.rating, u.gender, u.age
  FROM ratings r JOIN users u ON r.user_id = u.user_id
)"""

RATINGS_WITH_KNOWN_USERS_SQL = _with(_R, _U, _KNOWN) + " SELECT * FROM known"

GENRE_GENDER_RATING_STATS_SQL = _with(_R, _U, _M, _KNOWN) + """
SELECT g.genre, upper(k.gender) AS gender, avg(k.rating) AS avg_rating, CAST(count(*) AS BIGINT) AS n_ratings
FROM known k JOIN movie_genres g ON k.movie_id = g.movie_id
WHERE upper(k.gender) IN ('M', 'F') GROUP BY g.genre, upper(k.gender)"""

GENRE_AGE_GROUP_RATING_STATS_SQL = _with(_R, _U, _M, _KNOWN) + f"""
SELECT g.genre, {_BAND.replace('age', 'k.age')} AS age_group, avg(k.rating) AS avg_rating,
       CAST(count(*) AS BIGINT) AS n_ratings
FROM known k JOIN movie_genres g ON k.movie_id = g.movie_id
WHERE k.age IS NOT NULL GROUP BY ALL"""

GENDER_AGE_GROUP_RATING_STATS_SQL = _with(_R, _U, _KNOWN) + f"""
SELECT upper(gender) AS gender, {_BAND} AS age_group, avg(rating) AS avg_rating, CAST(count(*) AS BIGINT) AS n_ratings
FROM known WHERE upper(gender) IN ('M', 'F') AND age IS NOT NULL GROUP BY ALL"""

MOVIE_GENDER_AGE_GROUP_STATS_SQL = _with(_R, _U, _KNOWN) + f"""
SELECT movie_id, upper(gender) AS gender, {_BAND} AS age_group, avg(rating) AS avg_rating,
       CAST(count(*) AS BIGINT) AS n_ratings
FROM known WHERE upper(gender) IN ('M', 'F') AND age IS NOT NULL GROUP BY ALL"""

TOP_RATED_MOVIE_PER_GENRE_SQL = _with(_R, _M, _MOVIE_STATS_CTE) + """
SELECT genre, movie_id, title, avg_rating, n_ratings FROM (
  SELECT g.genre, s.movie_id, s.title, s.avg_rating, s.n_ratings,
         row_number() OVER (PARTITION BY g.genre ORDER BY s.avg_rating DESC, s.movie_id) AS rn
  FROM movie_stats s JOIN (SELECT DISTINCT movie_id, genre FROM movie_genres) g ON s.movie_id = g.movie_id
  WHERE s.n_ratings >= 5
) WHERE rn = 1"""

GENRE_CATALOGUE_COUNTS_SQL = _with(_M) + """
SELECT genre, CAST(count(DISTINCT movie_id) AS BIGINT) AS n_movies FROM movie_genres GROUP BY genre"""

INGEST_RATINGS_SQL = _with(_R) + " SELECT * FROM ratings"

INGEST_RATINGS_FOUR_FIELDS_SQL = _with(_rating_cte(4)) + " SELECT * FROM ratings"

INGEST_MOVIES_SQL = _with(_M) + " SELECT * FROM movies"

INGEST_MOVIES_REST_TITLE_SQL = _with(_M) + """
SELECT movie_id, rest_title AS title FROM movie_ranked WHERE rn = 1"""

INGEST_USERS_SQL = _with(_U) + " SELECT * FROM users"

INGEST_USERS_THREE_FIELDS_SQL = _with(_user_cte(3)) + " SELECT * FROM users"

_PAIRS_CTE = f"""
pair_split AS (
  SELECT dir, file, line_no, t,
         CASE WHEN len(string_split_regex(t, '\\t+')) >= 2 THEN string_split_regex(t, '\\t+')
              ELSE string_split_regex(t, '[ \\t\\n\\r\\f\\x0b]+') END AS p
  FROM (SELECT dir, file, line_no, {_trim('value')} AS t FROM pair_lines)
),
pairs AS (
  SELECT dir, file, line_no, {_trim('p[1]')} AS key, {_trim('p[2]')} AS value
  FROM pair_split WHERE t <> '' AND len(p) >= 2
)"""

INGEST_KEY_VALUES_SQL = _with(_PAIRS_CTE) + " SELECT * FROM pairs"

MOVIE_GENRES_SQL = _with(_M) + " SELECT movie_id, genre FROM movie_genres"

USER_AGE_GROUPS_SQL = _with(_U) + f" SELECT user_id, age, {_BAND} AS age_group FROM users"

RATINGS_WITH_GENRES_SQL = _with(_R, _M) + """
SELECT r.file, r.line_no, r.movie_id, r.rating, g.genre FROM ratings r JOIN movie_genres g ON r.movie_id = g.movie_id"""

RATING_FACTS_SQL = _with(_R, _M, _U) + """
SELECT r.file, r.line_no, r.user_id, r.movie_id, r.rating, r.ts, m.title, m.genres, u.gender, u.age
FROM ratings r LEFT JOIN movies m ON r.movie_id = m.movie_id LEFT JOIN users u ON r.user_id = u.user_id"""

RATING_VALUE_COUNTS_SQL = _with(_R) + " SELECT rating, CAST(count(*) AS BIGINT) AS n FROM ratings GROUP BY rating"

USER_RATING_STATS_SQL = _with(_R) + """
SELECT user_id, avg(rating) AS avg_rating, CAST(count(*) AS BIGINT) AS n_ratings FROM ratings GROUP BY user_id"""

MOVIE_RATINGS_BY_GENDER_VALUE_SQL = _with(_R, _U, _KNOWN) + """
SELECT movie_id, upper(gender) AS gender, avg(rating) AS avg_rating, CAST(count(*) AS BIGINT) AS n_ratings
FROM known GROUP BY movie_id, upper(gender)"""

RATINGS_PER_FILE_SQL = _with(_R) + """
SELECT file, CAST(count(*) AS BIGINT) AS n_lines, CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS n_ratings
FROM rating_classified GROUP BY file"""

MOVIE_RATING_HISTOGRAM_SQL = _with(_R) + """
SELECT movie_id, rating, CAST(count(*) AS BIGINT) AS n FROM ratings GROUP BY movie_id, rating"""

RATING_LINE_REJECTS_SQL = _with(_R) + """
SELECT file, line_no, value, reason FROM rating_classified WHERE reason IS NOT NULL"""

MOVIE_LINE_REJECTS_SQL = _with(_M) + """
SELECT file, line_no, value, reason FROM movie_classified WHERE reason IS NOT NULL
UNION ALL SELECT file, line_no, value, 'superseded' FROM movie_ranked WHERE rn > 1"""

USER_LINE_REJECTS_SQL = _with(_U) + """
SELECT file, line_no, value, reason FROM user_classified WHERE reason IS NOT NULL
UNION ALL SELECT file, line_no, value, 'superseded' FROM user_ranked WHERE rn > 1"""

INGEST_QUALITY_SUMMARY_SQL = _with(_R, _M, _U) + """
SELECT source, file, outcome, CAST(count(*) AS BIGINT) AS n FROM (
  SELECT 'ratings' AS source, file, coalesce(reason, 'kept') AS outcome FROM rating_classified
  UNION ALL SELECT 'movies', file, reason FROM movie_classified WHERE reason IS NOT NULL
  UNION ALL SELECT 'movies', file, CASE WHEN rn = 1 THEN 'kept' ELSE 'superseded' END FROM movie_ranked
  UNION ALL SELECT 'users', file, reason FROM user_classified WHERE reason IS NOT NULL
  UNION ALL SELECT 'users', file, CASE WHEN rn = 1 THEN 'kept' ELSE 'superseded' END FROM user_ranked
) GROUP BY ALL"""

CONFLICTING_MOVIE_KEYS_SQL = _with(_M) + """
SELECT movie_id, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(DISTINCT struct_pack(t := title, g := genres)) AS BIGINT) AS n_versions
FROM movie_classified WHERE reason IS NULL GROUP BY movie_id HAVING count(*) >= 2"""

CONFLICTING_USER_KEYS_SQL = _with(_U) + """
SELECT user_id, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(DISTINCT struct_pack(g := gender, a := age)) AS BIGINT) AS n_versions
FROM user_classified WHERE reason IS NULL GROUP BY user_id HAVING count(*) >= 2"""

REPEATED_RATING_LINES_SQL = _with(_R) + """
SELECT user_id, movie_id, rating, ts, CAST(count(*) AS BIGINT) AS n_lines
FROM ratings GROUP BY user_id, movie_id, rating, ts HAVING count(*) >= 2"""

UNKNOWN_MOVIE_RATINGS_SQL = _with(_R, _M) + """
SELECT movie_id, CAST(count(*) AS BIGINT) AS n_ratings FROM ratings
WHERE movie_id NOT IN (SELECT movie_id FROM movies) GROUP BY movie_id"""

UNKNOWN_USER_RATINGS_SQL = _with(_R, _U) + """
SELECT user_id, CAST(count(*) AS BIGINT) AS n_ratings FROM ratings
WHERE user_id NOT IN (SELECT user_id FROM users) GROUP BY user_id"""

UNRATED_MOVIES_SQL = _with(_R, _M) + """
SELECT movie_id, title FROM movies WHERE movie_id NOT IN (SELECT movie_id FROM ratings)"""

SHARED_TITLES_SQL = _with(_M) + """
SELECT title, CAST(count(*) AS BIGINT) AS n_movies FROM movies GROUP BY title HAVING count(*) >= 2"""

REPORT_MOVIE_STATS_SQL = _with(_R, _M, _MOVIE_STATS_CTE) + f"""
SELECT movie_id, title || ': ' AS key,
       chr(9) || 'AverageRating: ' || {_fmt('s_exact', 'n_ratings', 'NaN')} || ' (Total ratings: ' || CAST(n_ratings AS VARCHAR) || ')' AS value
FROM movie_stats"""

REPORT_MOVIE_STATS_SHORT_SQL = _with(_R, _M, _MOVIE_STATS_CTE) + f"""
SELECT movie_id, title || ': ' AS key,
       {_fmt('s_exact', 'n_ratings', 'NaN')} || ' (' || CAST(n_ratings AS VARCHAR) || ')' AS value
FROM movie_stats"""

_TOP_SUMMARY = f"""
SELECT CAST(2 AS BIGINT) AS pos, 'Summary:' AS key,
  coalesce((SELECT CASE WHEN title = '' THEN movie_id ELSE title END
              || ' is the highest rated movie with an average rating of ' || {_fmt('s_exact', 'n_ratings')}
              || ' among movies with at least 5 ratings.'
            FROM movie_stats WHERE n_ratings >= 5 ORDER BY avg_rating DESC, movie_id LIMIT 1),
           'No movie has at least 5 ratings.') AS value"""

REPORT_TOP_MOVIE_SQL = _with(_R, _M, _MOVIE_STATS_CTE) + f"""
SELECT CAST(1 AS BIGINT) AS pos, '' AS key, repeat('-', 57) AS value UNION ALL {_TOP_SUMMARY}"""

REPORT_GENRES_SQL = _with(_R, _M, _GENRE_STATS_CTE) + f"""
SELECT genre AS key, 'Avg: ' || {_fmt('s_exact', 'n_ratings')} || ' (Count: ' || CAST(n_ratings AS VARCHAR) || ')' AS value
FROM genre_stats"""

REPORT_GENDER_SQL = _with(_R, _U, _M, _GENDER_CTE) + f"""
SELECT movie_id, title AS key, 'Male: ' || {_fmt('s_m', 'n_m')} || ', Female: ' || {_fmt('s_f', 'n_f')} AS value
FROM gender_titled"""

REPORT_AGE_GROUPS_SQL = _with(_R, _U, _M, _AGE_CTE) + f"""
SELECT movie_id, title AS key,
  '0-18: ' || {_fmt('s_0_18', 'n_0_18')} || ', 18-35: ' || {_fmt('s_18_35', 'n_18_35')}
  || ', 35-50: ' || {_fmt('s_35_50', 'n_35_50')} || ', 50+: ' || {_fmt('s_50_plus', 'n_50_plus')} AS value
FROM age_stats"""

MOVIE_RATING_REPORT_JOB_SQL = _with(_R, _M, _MOVIE_STATS_CTE) + f"""
SELECT 'movie' AS section, movie_id AS sort_key, title || ': ' AS key,
       chr(9) || 'AverageRating: ' || {_fmt('s_exact', 'n_ratings', 'NaN')} || ' (Total ratings: ' || CAST(n_ratings AS VARCHAR) || ')' AS value
FROM movie_stats
UNION ALL SELECT 'summary', '1', '', repeat('-', 57)
UNION ALL SELECT 'summary', '2', key, value FROM ({_TOP_SUMMARY})"""

GENRE_RATING_REPORT_JOB_SQL = _with(_R, _M, _GENRE_STATS_CTE) + f"""
SELECT genre AS sort_key, genre AS key,
       'Avg: ' || {_fmt('s_exact', 'n_ratings')} || ' (Count: ' || CAST(n_ratings AS VARCHAR) || ')' AS value
FROM genre_stats"""

GENDER_RATING_REPORT_JOB_SQL = _with(_R, _U, _M, _GENDER_CTE) + f"""
SELECT movie_id AS sort_key, title AS key, 'Male: ' || {_fmt('s_m', 'n_m')} || ', Female: ' || {_fmt('s_f', 'n_f')} AS value
FROM gender_titled"""

AGE_GROUP_RATING_REPORT_JOB_SQL = _with(_R, _U, _M, _AGE_CTE) + f"""
SELECT movie_id AS sort_key, title AS key,
  '0-18: ' || {_fmt('s_0_18', 'n_0_18')} || ', 18-35: ' || {_fmt('s_18_35', 'n_18_35')}
  || ', 35-50: ' || {_fmt('s_35_50', 'n_35_50')} || ', 50+: ' || {_fmt('s_50_plus', 'n_50_plus')} AS value
FROM age_stats"""

_FINITE = f"(regexp_full_match({{x}}, {_NUMBER}) AND NOT isinf(TRY_CAST({{x}} AS DOUBLE)))"

GENRE_STATS_FROM_STAGE_SQL = _with(_PAIRS_CTE) + f"""
SELECT key AS genre, avg(CAST(value AS DOUBLE)) AS avg_rating, CAST(count(*) AS BIGINT) AS n_ratings
FROM pairs WHERE dir = 'stage_genre' AND {_FINITE.format(x='value')} GROUP BY key"""

GENDER_STATS_FROM_STAGE_SQL = _with(_PAIRS_CTE, _M) + f"""
, gsplit AS (
  SELECT key AS movie_id, {_trim("substr(value, 1, instr(value, ':') - 1)")} AS gender,
         {_trim("substr(value, instr(value, ':') + 1)")} AS rating_text
  FROM pairs WHERE dir = 'stage_gender' AND instr(value, ':') > 0
), g AS (
  SELECT movie_id, avg(CAST(rating_text AS DOUBLE)) FILTER (WHERE upper(gender) = 'M') AS m,
         avg(CAST(rating_text AS DOUBLE)) FILTER (WHERE upper(gender) = 'F') AS f
  FROM gsplit WHERE {_FINITE.format(x='rating_text')} GROUP BY movie_id
)
SELECT g.movie_id, coalesce(mv.title, g.movie_id) AS title, coalesce(m, 0.0) AS male_avg, coalesce(f, 0.0) AS female_avg
FROM g LEFT JOIN movies mv ON g.movie_id = mv.movie_id"""

AGE_GROUP_STATS_FROM_STAGE_SQL = _with(_PAIRS_CTE, _M) + f"""
, asplit AS (
  SELECT key AS movie_id, {_trim("substr(value, 1, instr(value, ':') - 1)")} AS rating_text,
         {_trim("substr(value, instr(value, ':') + 1)")} AS age_text
  FROM pairs WHERE dir = 'stage_age' AND instr(value, ':') > 0
), a AS (
  SELECT movie_id, CAST(rating_text AS DOUBLE) AS rating, TRY_CAST(age_text AS INTEGER) AS age FROM asplit
  WHERE {_FINITE.format(x='rating_text')} AND regexp_full_match(age_text, {_INTEGER})
), b AS (SELECT movie_id, rating, {_BAND} AS band FROM a WHERE age IS NOT NULL)
SELECT m.movie_id, m.title,
  coalesce(avg(b.rating) FILTER (WHERE band = '0-18'), 0.0) AS avg_0_18,
  coalesce(avg(b.rating) FILTER (WHERE band = '18-35'), 0.0) AS avg_18_35,
  coalesce(avg(b.rating) FILTER (WHERE band = '35-50'), 0.0) AS avg_35_50,
  coalesce(avg(b.rating) FILTER (WHERE band = '50+'), 0.0) AS avg_50_plus
FROM movies m LEFT JOIN b ON m.movie_id = b.movie_id GROUP BY m.movie_id, m.title"""

_STREAM_TOTALS = _with(_R) + """
SELECT movie_id, CAST(count(*) AS BIGINT) AS n_ratings, sum(rating) AS sum_rating, avg(rating) AS avg_rating
FROM ratings GROUP BY movie_id"""

MOVIE_RATING_STATS_STREAM_SQL = _STREAM_TOTALS
MOVIE_TOTALS_UPSERT_SQL = _STREAM_TOTALS
GENRE_RATING_STATS_STREAM_SQL = GENRE_RATING_STATS_SQL
WORD_COUNT_STREAM_SQL = WORD_COUNT_SQL
RATING_LINES_INCREMENTAL_INGEST_SQL = INGEST_RATINGS_SQL
MOVIE_CATALOGUE_UPSERT_SQL = INGEST_MOVIES_SQL
USER_DIRECTORY_UPSERT_SQL = INGEST_USERS_SQL


RELEASE_YEAR_RATING_STATS_SQL = _with(_R, _M) + """
, years AS (
  SELECT movie_id, CAST(regexp_extract(title, '\\((\\d{4})\\)$', 1) AS INTEGER) AS year
  FROM movies WHERE regexp_extract(title, '\\((\\d{4})\\)$', 1) <> ''
), per_movie AS (SELECT movie_id, count(*) AS n, sum(rating) AS s FROM ratings GROUP BY movie_id)
SELECT y.year, sum(p.s) / sum(p.n) AS avg_rating, CAST(sum(p.n) AS BIGINT) AS n_ratings,
       CAST(count(*) AS BIGINT) AS n_movies
FROM per_movie p JOIN years y ON p.movie_id = y.movie_id GROUP BY y.year"""


MONTHLY_RATING_ACTIVITY_SQL = _with(_R) + """
SELECT strftime(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER), '%Y-%m') AS month,
       CAST(count(*) AS BIGINT) AS n_ratings, avg(rating) AS avg_rating,
       CAST(count(DISTINCT user_id) AS BIGINT) AS n_raters
FROM ratings WHERE ts BETWEEN -62135596800 AND 253402300799 GROUP BY 1"""


LATE_RATING_LINES_SQL = _with(_R) + """
SELECT file, line_no, user_id, movie_id, ts, prev_ts, next_ts,
       (least(coalesce(prev_ts, next_ts), coalesce(next_ts, prev_ts)) - ts) / 86400.0 AS delay_days
FROM (
  SELECT file, line_no, user_id, movie_id, ts,
         lag(ts) OVER (PARTITION BY file ORDER BY line_no) AS prev_ts,
         lead(ts) OVER (PARTITION BY file ORDER BY line_no) AS next_ts
  FROM ratings WHERE ts IS NOT NULL
)
WHERE (prev_ts IS NOT NULL OR next_ts IS NOT NULL)
  AND coalesce(prev_ts - ts > 7 * 86400, true) AND coalesce(next_ts - ts > 7 * 86400, true)"""


def reference_sql() -> dict[str, str]:
    """Every reference query by analysis name."""
    return {
        name[: -len("_SQL")].lower(): sql
        for name, sql in globals().items()
        if name.endswith("_SQL") and not name.startswith("_")
    }
