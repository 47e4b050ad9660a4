"""Content-addressed WARC archive: every payload stored once.

An archive folder holds two Parquet tables:

``payloads``
    one row per distinct payload: its SHA-256 ``digest`` and its bytes;
``records``
    one row per WARC record, in the exact bytes of all that stands before its payload,
    with the digest of the payload and, for a revisit, the page whose record holds the
    response.

A record of an http address holds an HTTP response: a short header, then the page.
Digests and sizes are those of the page alone.

Records are put together again by joining the two.  Reading recomputes each
payload's digest and fails if the bytes have changed.

Of records with equal payloads of at least ``least_bytes`` bytes, the one with
the largest page id is the response and the others revisit it.  Shorter payloads
are all responses; they are stored once all the same.

Odd input: a null payload is an empty one, a null URL an empty target, and a null
page id sorts below all others.  Rows that repeat a page id with the same payload
are archived once each, all of the same type.  An empty table
gives an empty archive.  Other columns of the input aren't read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Base-32 digits as numbers are written, and as digests are (RFC 4648).
BASE32_NUMERALS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def write_archive(
    pages: DataFrame, path: str, least_bytes: int = 0,
    id_col: str = "page_id", url_col: str = "url", html_col: str = "html", fetched: Column | None = None,
) -> None:
    """Write a WARC record for every row of ``pages``.

    ``fetched`` is the timestamp at which a page was captured; where it is missing or null,
    the record carries the time of writing.
    """
    written = F.current_timestamp()
    fetched = written if fetched is None else F.coalesce(fetched, written)
    payload = F.encode(F.coalesce(F.col(html_col), F.lit("")), "UTF-8")
    rows = (
        pages.select(
            F.col(id_col).alias("page_id"),
            F.coalesce(F.col(url_col), F.lit("")).alias("url"),
            payload.alias("payload"),
            F.date_format(
                F.convert_timezone(None, F.lit("UTC"), fetched.cast("timestamp_ntz")), "yyyy-MM-dd'T'HH:mm:ss'Z'"
            ).alias("date"),
        )
        .withColumn("digest", F.unhex(F.sha2("payload", 256)))
    )
    # Narrow rows, combined before the shuffle, however many copies there are.
    holders = rows.groupBy("digest").agg(F.max("page_id").alias("holder"))

    described = rows.select(
        "page_id", "url", "digest", "date",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        sha1_base32(F.col("payload")).alias("payload_digest"),
    ).join(holders, "digest")
    revisits = (F.col("payload_bytes") >= least_bytes) & ~F.col("page_id").eqNullSafe(F.col("holder"))
    refers_to = F.when(revisits, F.col("holder"))
    described.select(
        "page_id", "digest", record_header(refers_to).alias("header"), refers_to.alias("refers_to")
    ).write.parquet(f"{path}/records")

    known = lambda page: F.coalesce(page, F.lit(-(2**63)))  # nulls must meet in the join
    (
        rows.select("digest", "payload", known(F.col("page_id")).alias("holder"))
        .join(holders.withColumn("holder", known(F.col("holder"))), ["digest", "holder"], "left_semi")
        .dropDuplicates(["digest", "holder"])
        .select("digest", "payload")
        .write.option("compression", "zstd").parquet(f"{path}/payloads")
    )


def record_header(refers_to: Column) -> Column:
    """All of a record that stands before its payload, with the empty line that ends it."""
    revisit = refers_to.isNotNull()
    http = F.when(
        F.lower("url").rlike("^https?:"),
        F.concat(
            F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
            F.col("payload_bytes"), F.lit("\r\n\r\n"),
        ),
    ).otherwise("")
    block_bytes = F.octet_length(http) + F.when(revisit, F.lit(0)).otherwise(F.col("payload_bytes"))
    record_id = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    lines = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: "), record_id(F.col("page_id"))),
        F.concat(F.lit("WARC-Date: "), F.col("date")),
        F.concat(F.lit("WARC-Target-URI: "), F.col("url")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("payload_digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), record_id(refers_to))),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.when(http == "", "Content-Type: text/html").otherwise("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), block_bytes),
    )
    return F.encode(F.concat(lines, F.lit("\r\n\r\n"), http), "UTF-8")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record as it stands in a WARC file: ``page_id``, ``record``, ``payload``.

    ``payload`` is the full payload, also of a revisit, whose record has none.
    """
    stored = _verified(spark, path)
    block = F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(F.lit(b""))
    record = F.concat(F.col("header"), block, F.lit(b"\r\n\r\n"))
    records = spark.read.parquet(f"{path}/records")
    return records.join(stored, "digest").select("page_id", record.alias("record"), "payload")


def archive_index(spark: SparkSession, path: str) -> DataFrame:
    """What each record is, from its header and from the stored payload's bytes."""
    stored = _verified(spark, path).select(
        "digest",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        sha1_base32(F.col("payload")).alias("payload_digest"),
    )
    record_type = F.regexp_extract(F.decode("header", "UTF-8"), r"\r\nWARC-Type: (\w+)\r\n", 1)
    return (
        spark.read.parquet(f"{path}/records")
        .join(stored, "digest")
        .select("page_id", "payload_bytes", "payload_digest", record_type.alias("record_type"), "refers_to")
    )


def sha1_base32(data: Column) -> Column:
    """The SHA-1 digest in upper-case base 32, as WARC headers carry it."""
    hexadecimal = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(hexadecimal, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.upper(F.concat(*groups)), BASE32_NUMERALS, BASE32_DIGITS)


def _verified(spark: SparkSession, path: str) -> DataFrame:
    payloads = spark.read.parquet(f"{path}/payloads")
    intact = F.unhex(F.sha2("payload", 256)) == F.col("digest")
    failure = F.raise_error(F.concat(F.lit("damaged payload "), F.hex("digest"))).cast("binary")
    return payloads.select(F.when(intact, F.col("digest")).otherwise(failure).alias("digest"), "payload")
