"""Structured Streaming jobs over arriving line files.

Except for ``start_text_totals_stream``, which reads plain text, arriving files are line tables in Parquet (``file``, ``line_no``, ``value``),
one file per source file. ``max_files_per_trigger`` bounds each micro-batch
(one file by default; raise it for large backlogs). The file source takes
files oldest first, keeping the listing order among equal modification times;
so batches follow file-name order when files land in name order, or land
together on a store that lists by name (HDFS, object stores). Progress is kept
in the checkpoint folder: a restarted query resumes after the last committed
batch and never reads a committed file again.

Each micro-batch is written with ``foreachBatch`` to its own folder
``batch=<id>`` (see ``store.write_batch``): a batch replayed after a failure
is written at most once more and read once, so output is exactly once and no
folder is ever deleted or rewritten.
Running aggregates are written in update mode: a folder holds the keys the
batch changed, and the current value of a key is the one from its latest
batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelstats.functions.text import words as word_array
from reelstats.operators import ingest, stats, words
from reelstats.session import ensure_checkpoint_dir
from reelstats.streaming import ledger, store

from reelstats.sources.lines import LINE_SCHEMA
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_line_stream(spark: SparkSession, landing_path: str, max_files_per_trigger: int = 1) -> DataFrame:
    """A stream of line-table rows from Parquet files landing under ``landing_path``."""
    return (
        spark.readStream.schema(LINE_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_path)
    )


def _use_rocksdb_state(spark: SparkSession) -> None:
    # Large running state (one entry per word or movie) belongs off-heap.
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) in (None, ""):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def _batch_writer(output_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        store.write_batch(batch.sparkSession, batch, output_path, batch_id)

    return write


def _start(agg: DataFrame, checkpoint_path: str, output_path: str, available_now: bool, name: str) -> StreamingQuery:
    writer = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint_path)
    writer = writer.foreachBatch(_batch_writer(output_path))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_totals(spark: SparkSession, totals: DataFrame, checkpoint_path: str, output_path: str, available_now: bool = True) -> StreamingQuery:
    """Write the rows that each batch of a stateful stream changes."""
    _use_rocksdb_state(spark)
    return _start(totals, checkpoint_path, output_path, available_now, None)


def movie_totals_stream(lines: DataFrame) -> DataFrame:
    """Running count and sum per movie over a stream of rating lines."""
    ratings = ingest.ingest_ratings(lines)
    return ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("sum_rating")
    )


def genre_totals_stream(lines: DataFrame, entries: DataFrame) -> DataFrame:
    """Running count and sum per genre entry, joined to static (movie_id, genre) entries."""
    ratings = ingest.ingest_ratings(lines).select("movie_id", "rating")
    pairs = ratings.join(entries, "movie_id", "inner")
    return pairs.groupBy("genre").agg(F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("sum_rating"))


def word_totals_stream(lines: DataFrame) -> DataFrame:
    return words.word_count(lines)


def start_movie_rating_stats_stream(
    spark, landing_path, checkpoint_path, output_path, available_now=True, max_files_per_trigger=1
):
    _use_rocksdb_state(spark)
    agg = movie_totals_stream(read_line_stream(spark, landing_path, max_files_per_trigger))
    return _start(agg, checkpoint_path, output_path, available_now, None)


def start_genre_rating_stats_stream(
    spark, landing_path, movies, checkpoint_path, output_path, available_now=True, max_files_per_trigger=1
):
    _use_rocksdb_state(spark)
    # The catalogue is static: its genre entries are computed and saved once,
    # not re-parsed in every micro-batch.
    ensure_checkpoint_dir(spark)
    entries = stats.movie_genres(movies).checkpoint(eager=True)
    agg = genre_totals_stream(read_line_stream(spark, landing_path, max_files_per_trigger), entries)
    return _start(agg, checkpoint_path, output_path, available_now, None)


def start_word_count_stream(
    spark, landing_path, checkpoint_path, output_path, available_now=True, max_files_per_trigger=1
):
    _use_rocksdb_state(spark)
    agg = word_totals_stream(read_line_stream(spark, landing_path, max_files_per_trigger))
    return _start(agg, checkpoint_path, output_path, available_now, None)


def text_totals_stream(lines: DataFrame, movies: DataFrame) -> DataFrame:
    """Running totals per movie, genre and word over lines of text files of all kinds.

    ``lines`` has file, line_no and value, and is read once for all three. A line
    of a ratings file counts for its movie and, once for each entry, for the
    genres that the static catalogue ``movies`` gives it; a line of a notes file
    counts for its words. Other files count for nothing.
    """
    kind = F.element_at(F.split("file", "/"), -2)
    genres = stats.movie_genres(movies).groupBy("movie_id").agg(F.collect_list("genre").alias("genres"))
    rated = ingest.classify_rating_lines(lines.where(kind.isin("ratings", "notes")))
    rating = F.when((kind == "ratings") & F.col("reason").isNull(), F.col("rating"))
    rated = rated.select(F.when(rating.isNotNull(), F.col("movie_id")).alias("movie_id"), rating.alias("rating"), F.when(kind == "notes", F.col("value")).alias("note"))

    def entry(total_of: str, key: Column) -> Column:
        return F.struct(F.lit(total_of).alias("total_of"), key.alias("key"))

    entries = F.concat(
        F.when(F.col("movie_id").isNotNull(), F.array(entry("movie", F.col("movie_id")))).otherwise(F.array()),
        F.coalesce(F.transform("genres", lambda genre: entry("genre", genre)), F.array()),
        F.coalesce(F.transform(word_array(F.col("note")), lambda word: entry("word", word)), F.array()),
    )
    found = rated.join(genres, "movie_id", "left").select("rating", F.explode(entries).alias("entry"))
    return found.groupBy("entry.total_of", "entry.key").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("sum_rating"))


def start_text_totals_stream(
    spark, root, movies, checkpoint_path, output_path, available_now=True, max_files_per_trigger=1
):
    """Keep totals per movie, genre and word over text files that arrive below ``root``.

    The folder directly above a file tells its kind, as for the reports from text files.
    """
    _use_rocksdb_state(spark)
    ensure_checkpoint_dir(spark)
    catalogue = movies.select("movie_id", "genres").checkpoint(eager=True)
    files = spark.readStream.option("recursiveFileLookup", True).option("maxFilesPerTrigger", max_files_per_trigger).text(root)
    lines = files.select(F.col("_metadata.file_path").alias("file"), F.lit(None).cast("bigint").alias("line_no"), "value")
    return _start(text_totals_stream(lines, catalogue), checkpoint_path, output_path, available_now, None)


def latest_rows(spark: SparkSession, output_path: str, keys: str | list[str], schema: str) -> DataFrame:
    """Current value of each key: the row from the latest batch that updated it."""
    keys = [keys] if isinstance(keys, str) else keys
    updates = store.read_batches(spark, output_path, schema)
    attrs = [c for c in updates.columns if c not in (*keys, "batch")]
    return (
        updates.groupBy(*keys)
        .agg(F.max_by(F.struct(*attrs), F.col("batch")).alias("_v"))
        .select(*keys, *[F.col(f"_v.{a}").alias(a) for a in attrs])
    )


def read_movie_rating_stats(spark: SparkSession, output_path: str) -> DataFrame:
    rows = latest_rows(spark, output_path, "movie_id", "movie_id string, n_ratings bigint, sum_rating double")
    return rows.select(
        "movie_id", "n_ratings", "sum_rating", (F.col("sum_rating") / F.col("n_ratings")).alias("avg_rating")
    )


def read_genre_rating_stats(spark: SparkSession, output_path: str) -> DataFrame:
    rows = latest_rows(spark, output_path, "genre", "genre string, n_ratings bigint, sum_rating double")
    return rows.select("genre", (F.col("sum_rating") / F.col("n_ratings")).alias("avg_rating"), "n_ratings")


def read_word_count(spark: SparkSession, output_path: str) -> DataFrame:
    return latest_rows(spark, output_path, "word", "word string, n bigint")


def read_text_totals(spark: SparkSession, output_path: str) -> DataFrame:
    rows = latest_rows(spark, output_path, ["total_of", "key"], "total_of string, key string, n bigint, sum_rating double")
    return rows.select("total_of", "key", "n", (F.col("sum_rating") / F.col("n")).alias("avg_rating"))


# ------------------------------------------------------ incremental ingest

def _ingest_writer(spark: SparkSession, table_path: str, quarantine_path: str, ledger_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Lines already ingested by an earlier batch are skipped, so a file
        # offered twice (even under another path) is ingested once, and one whose
        # lines arrive in several parts is ingested completely.
        seen = store.read_batches(spark, ledger_path, ledger.LEDGER_SCHEMA, before=batch_id)
        compared = ledger.compare(batch, seen)
        lines = ledger.new_lines(batch, compared, once=True)
        classified = ingest.classify_rating_lines(lines)
        kept = ingest.rows_where(classified, F.col("reason").isNull(), ingest.RATING_COLUMNS)
        rejects = ingest.rows_where(classified, F.col("reason").isNotNull(), ["file", "line_no", "value", "reason"])
        store.write_batch(spark, kept, table_path, batch_id)
        store.write_batch(spark, rejects, quarantine_path, batch_id)
        # The ledger is written last: a batch counts as ingested only once
        # its rows and rejects are in place.
        store.write_batch(spark, ledger.taken_lines(compared), ledger_path, batch_id)
        compared.unpersist()

    return write


def start_rating_ingest_stream(
    spark, landing_path, checkpoint_path, table_path, quarantine_path, ledger_path, available_now=True,
    max_files_per_trigger=1,
) -> StreamingQuery:
    """Append typed ratings of newly landed rating files; rejects go to quarantine."""
    writer = read_line_stream(spark, landing_path, max_files_per_trigger).writeStream.option("checkpointLocation", checkpoint_path)
    writer = writer.foreachBatch(_ingest_writer(spark, table_path, quarantine_path, ledger_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_rating_table(spark: SparkSession, table_path: str) -> DataFrame:
    schema = "file string, line_no bigint, user_id string, movie_id string, rating double, ts bigint"
    return store.read_batches(spark, table_path, schema).select(*ingest.RATING_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    schema = "file string, line_no bigint, value string, reason string"
    return store.read_batches(spark, quarantine_path, schema).select("file", "line_no", "value", "reason")
