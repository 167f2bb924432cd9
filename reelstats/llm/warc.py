"""A content-addressed WARC archive in two tables.

``payloads`` holds each different payload once, under the SHA-256 digest of its
bytes. ``heads`` holds the exact head of every record (WARC and HTTP headers)
with the digest of its payload. A record's bytes are its head, its payload if it
carries one, and the closing blank lines; ``read_records`` puts them together
with a join and fails if stored bytes don't match their digest.

Of captures with the same payload of at least ``min_revisit`` bytes, the one
with the largest page id is a ``response`` record; the others are ``revisit``
records that refer to it. Smaller payloads are always ``response`` records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_REVISIT_BYTES = 1000
RECORD_END = "\r\n\r\n"
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Written to records whose pages carry no capture time.
NO_DATE = "1970-01-01T00:00:00Z"


def _record_uri(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def record_heads(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html",
                 min_revisit: int = MIN_REVISIT_BYTES, date: str = NO_DATE) -> DataFrame:
    """The head of each page's record as ``head binary``, with ``digest`` and ``carries_payload``.

    A null html is an empty payload, and a record without a url has no target
    URI. Pages that share both id and payload are each a response.
    """
    payload = F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8")
    facts = pages.select(
        F.col(page_id).alias("id"),
        F.regexp_replace(F.col(url), r"[\x00-\x20\x7f]", "").alias("url"),
        payload.alias("payload"),
    ).select("id", "url", F.sha2("payload", 256).alias("digest"), F.sha1("payload").alias("sha1"),
             F.octet_length("payload").cast("bigint").alias("size"))
    # Only payloads that occur again meet their latest capture; a much copied one is reduced before the shuffle.
    latest = (
        facts.where(F.col("size") >= min_revisit)
        .groupBy("digest").agg(F.max("id").alias("latest"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1").select("digest", "latest")
    )
    facts = facts.join(latest, "digest", "left").withColumn("is_revisit", F.coalesce(F.col("id") < F.col("latest"), F.lit(False)))

    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("size").cast("string"), F.lit("\r\n\r\n"),
    )
    facts = facts.withColumn("http", http)
    size = F.length("http") + F.when(F.col("is_revisit"), F.lit(0)).otherwise(F.col("size"))

    def line(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    revisit = F.when(F.col("is_revisit"), F.lit(""))
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(F.col("is_revisit"), F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", _record_uri(F.col("id"))),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        line("WARC-Profile", F.concat(revisit, F.lit(IDENTICAL_PAYLOAD))),
        line("WARC-Refers-To", F.concat(revisit, _record_uri(F.col("latest")))),
        line("Content-Type", F.lit("application/http;msgtype=response")),
        line("Content-Length", size.cast("string")),
        F.lit("\r\n"), F.col("http"),
    )
    return facts.select(F.encode(head, "UTF-8").alias("head"), "digest", (~F.col("is_revisit")).alias("carries_payload"))


def write_archive(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                  min_revisit: int = MIN_REVISIT_BYTES, date: str = NO_DATE) -> None:
    """Write a record for every page into the new folders ``heads`` and ``payloads`` of ``folder``."""
    payload = F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8")
    payloads = (
        pages.select(payload.alias("payload")).select(F.sha2("payload", 256).alias("digest"), "payload")
        .groupBy("digest").agg(F.any_value("payload").alias("payload"))
    )
    payloads.write.option("compression", "zstd").parquet(f"{folder}/payloads")
    heads = record_heads(pages, page_id, url, html, min_revisit, date)
    heads.write.option("compression", "zstd").parquet(f"{folder}/heads")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of an archive: ``head``, ``payload`` and ``record``, its exact bytes.

    ``payload`` is the full payload of revisits too; their records don't carry it.
    """
    payloads = spark.read.parquet(f"{folder}/payloads")
    heads = spark.read.parquet(f"{folder}/heads")
    intact = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("stored payload does not match its digest "), F.col("digest"))).cast("binary")
    )
    joined = heads.join(payloads.select("digest", intact.alias("payload")), "digest", "left")
    carried = F.when(F.col("carries_payload"), F.col("payload")).otherwise(F.lit(b""))
    return joined.select("head", "payload", F.concat("head", carried, F.lit(RECORD_END.encode())).alias("record"))


def header(head: Column, name: str) -> Column:
    """The value of a WARC header field, or null if the record has none."""
    found = F.regexp_extract(head.cast("string"), rf"(?s)^WARC/1\.1\r\n(?:[^\r]+\r\n)*?{name}: ([^\r]*)\r\n", 1)
    return F.nullif(found, F.lit(""))


def captures(records: DataFrame) -> DataFrame:
    """One row per record: page id, payload size and SHA-1, record type and the page it refers to."""
    def page(name: str) -> Column:
        return F.regexp_extract(header(F.col("head"), name), r"^<urn:page:(-?[0-9]+)>$", 1).try_cast("bigint")

    return records.select(
        page("WARC-Record-ID").alias("page_id"),
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        header(F.col("head"), "WARC-Type").alias("record_type"),
        page("WARC-Refers-To").alias("refers_to"),
    )
