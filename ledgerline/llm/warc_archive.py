"""Content-addressed web archive: payloads stored once, record headers apart, records rebuilt by a join.

An archive has two tables.  ``payloads`` holds each distinct payload once under
its SHA-256 digest.  ``headers`` holds the exact header block of every WARC 1.1
record with the digest of its payload.  Reading joins the two, checks the
digests and returns the records byte by byte.  Of captures with the same large
payload, the one with the largest page number is the response; the others
are revisits that refer to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.corpus import read, row_address, stored
from ledgerline.session import new_run_dir

#: Payloads below this many bytes are always responses: a revisit record would save nothing.
REVISIT_FROM_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def record_id(page_id: Column) -> Column:
    """Stable record identifier of a page: the hash of its number written as a UUID."""
    parts = F.regexp_replace(F.md5(F.concat(F.lit("page "), F.coalesce(page_id.cast("string"), F.lit("-")))),
                             "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")
    return F.concat(F.lit("<urn:uuid:"), parts, F.lit(">"))


def header_block(captured_at: str) -> Column:
    """Header lines of a record, down to the end of the HTTP head that stands before the payload."""
    def line(name: str, value: Column | str) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value,
                                   F.lit("\r\n")), F.lit(""))

    revisit = F.col("record_type") == "revisit"
    stored_bytes = F.when(revisit, F.lit(0)).otherwise(F.col("payload_bytes")) + len(HTTP_HEAD)
    return F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.col("record_type")), line("WARC-Record-ID", record_id(F.col("page_id"))),
        line("WARC-Date", captured_at),
        line("WARC-Target-URI", F.translate("url", "\r\n", "")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        line("WARC-Profile", F.when(revisit, F.lit(REVISIT_PROFILE))),
        line("WARC-Refers-To", F.when(revisit, record_id(F.col("refers_to")))),
        line("Page-Number", F.col("page_id").cast("string")),
        line("Refers-To-Page-Number", F.when(revisit, F.col("refers_to").cast("string"))),
        line("Content-Type", "application/http;msgtype=response"),
        line("Content-Length", stored_bytes.cast("string")), F.lit("\r\n" + HTTP_HEAD))


def write_archive(pages: DataFrame, path: str, captured_at: str = "2024-01-01T00:00:00Z") -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as an archive under ``path``.

    A null html is an empty payload, a null url or page number leaves its
    header line out.  Of repeated rows with one page number, one is the
    response.  An empty table gives an empty archive.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    captures = pages.select("page_id", "url", row_address(pages).alias("address"), payload.alias("payload"))
    digests = stored(captures.select(
        "page_id", "url", "address", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"), F.sha2("payload", 256).alias("payload_key")), "payload-digests")
    newest = F.max(F.struct("page_id", "address"))
    shared = (digests.where(F.col("payload_bytes") >= REVISIT_FROM_BYTES).groupBy("payload_key")
              .agg(newest.alias("newest"), F.count("*").alias("n")).where("n > 1").select("payload_key", "newest"))
    revisit = F.col("newest").isNotNull() & (F.col("address") != F.col("newest.address"))
    records = digests.join(shared, "payload_key", "left").select(
        "*", F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(revisit, F.col("newest.page_id")).alias("refers_to"))
    records.select("payload_key", header_block(captured_at).alias("header")).write.parquet(f"{path}/headers")
    first = digests.groupBy("payload_key").agg(F.min("address").alias("address"))
    (captures.select("address", "payload").join(first, "address")
     .select("payload_key", "payload").write.parquet(f"{path}/payloads"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record with its ``header``, full ``payload`` and original ``record`` bytes.

    A payload that does not match its digest, or is missing, is an error.
    """
    headers, payloads = spark.read.parquet(f"{path}/headers"), spark.read.parquet(f"{path}/payloads")
    sound = F.coalesce(F.sha2("payload", 256) == F.col("payload_key"), F.lit(False))
    rows = headers.join(payloads, "payload_key", "left").select(
        "header", F.when(sound, F.col("payload")).otherwise(F.raise_error(F.concat(
            F.lit("payload missing or damaged: "), "payload_key")).cast("binary")).alias("payload"))
    body = F.when(header_value("WARC-Type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return rows.withColumn("record", F.concat(F.col("header").cast("binary"), body, F.lit(b"\r\n\r\n")))


def header_value(name: str) -> Column:
    """Value of a header line, null where the line is absent."""
    found = F.regexp_extract("header", rf"\r\n{name}: ([^\r\n]*)\r\n", 1)
    return F.when(found != "", found)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to a new archive, read it back, and describe every record."""
    path = new_run_dir(spark, "web-archive")
    write_archive(read(spark, tables_dir, "pages"), path)
    return read_archive(spark, path).select(
        header_value("Page-Number").cast("long").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest"),
        header_value("WARC-Type").alias("record_type"),
        header_value("Refers-To-Page-Number").cast("long").alias("refers_to"),
        header_value("WARC-Target-URI").alias("url"))
