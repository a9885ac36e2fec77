"""A content-addressed archive of web pages as WARC records.

Payload bytes are stored once under their SHA-256 digest; the exact header block of every record
is stored apart from them. A join on the digest gives the original records back, and every
payload that is read is hashed again and compared with its address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _field(name: str, value: Column) -> Column:
    """One header line, or nothing if the value is null; line breaks in the value are escaped."""
    safe = F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), safe, F.lit(CRLF)), F.lit(""))


def _header(captured: str) -> Column:
    """The WARC header block and the HTTP header block of a record."""
    first = F.col("record_type") == "response"
    size = F.col("payload_bytes").cast("string")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
                    size, F.lit(CRLF * 2))
    length = F.octet_length(http) + F.when(first, F.col("payload_bytes")).otherwise(0)
    return F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        _field("WARC-Type", F.col("record_type")),
        _field("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("page_id").cast("string"), F.lit(">"))),
        _field("WARC-Date", F.lit(captured)),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        _field("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">"))),
        _field("WARC-Profile", F.when(~first, REVISIT_PROFILE)),
        F.lit(f"Content-Type: application/http; msgtype=response{CRLF}Content-Length: "),
        length.cast("string"), F.lit(CRLF * 2), http)


def write_archive(pages: DataFrame, path: str, min_bytes: int = 100,
                  captured: str = "1970-01-01T00:00:00Z") -> None:
    """Writes one record per row of ``pages`` (page_id, url, html) below ``path``.

    Among pages with equal payloads of ``min_bytes`` or more, the one with the smallest page_id
    is a response and the others are revisits that refer to it. Smaller payloads and pages
    without a page_id always give responses. A null html is an empty payload. Rows that repeat a
    page_id with the same payload get the same type. ``captured`` is the records' WARC-Date.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"))
    narrow = rows.select("page_id", "url", F.sha2("payload", 256).alias("digest"),
                         F.octet_length("payload").cast("long").alias("payload_bytes"))
    first = narrow.groupBy("digest").agg(F.min("page_id").alias("first_id"))
    refers = (F.col("payload_bytes") >= min_bytes) & (F.col("page_id") > F.col("first_id"))
    records = (narrow.join(first, "digest")
               .withColumn("refers_to", F.when(refers, F.col("first_id")))
               .withColumn("record_type", F.when(refers, "revisit").otherwise("response")))
    records.select("digest", _header(captured).alias("header")).write.option("compression", "zstd").parquet(f"{path}/records")

    # The payload is taken from the first page that has it. Pages without an id have no such
    # page, and one page_id may have several payloads or rows, so digests decide in the end.
    named = rows.join(first.select(F.col("first_id").alias("page_id"), "digest"), "page_id")
    named = named.where(F.sha2("payload", 256) == F.col("digest")).select("digest", "payload")
    unnamed = rows.where(F.col("page_id").isNull()).select(F.sha2("payload", 256).alias("digest"), "payload")
    unnamed = unnamed.join(first.where(F.col("first_id").isNull()), "digest", "left_semi")
    store = named.unionByName(unnamed)
    store.write.option("compression", "zstd").parquet(f"{path}/payloads")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of an archive, put together again.

    Returns page_id, record_type, refers_to, payload_digest, payload_bytes (of the full payload,
    also for revisits) and record, the exact bytes of the WARC record. The first four are read
    from the record's header. A payload that doesn't match its digest raises an error.
    """
    stored = spark.read.parquet(f"{path}/payloads")
    actual = F.sha2("payload", 256)
    stored = stored.select(
        F.when(actual == F.col("digest"), actual)
        .otherwise(F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest")))).alias("digest"),
        "payload").dropDuplicates(["digest"])
    header = F.col("header")

    def value(pattern: str) -> Column:
        found = F.regexp_extract(header, pattern, 1)
        return F.when(found != "", found)

    record_type = value(r"(?m)^WARC-Type: (\w+)")
    body = F.when(record_type == "response", F.col("payload")).otherwise(F.lit(b""))
    return spark.read.parquet(f"{path}/records").join(stored, "digest").select(
        value(r"(?m)^WARC-Record-ID: <urn:page:(-?\d+)>").cast("long").alias("page_id"),
        record_type.alias("record_type"),
        value(r"(?m)^WARC-Refers-To: <urn:page:(-?\d+)>").cast("long").alias("refers_to"),
        value(r"(?m)^WARC-Payload-Digest: sha256:([0-9a-f]+)").alias("payload_digest"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.concat(header.cast("binary"), body, F.lit(CRLF * 2).cast("binary")).alias("record"))
