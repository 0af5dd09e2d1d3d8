"""Fetched result pages as web archive files (WARC 1.1), and the table read back from them.

Each page is one response record: its URL and fetch time in the standard
fields, its status and HTML as the HTTP response. What the format has no field
for - portal, crawl and page number - stands in fields of the same record.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from urllib.parse import unquote_plus

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n\r\n"  # behind the fields of a record, and behind the record
PAGES_PER_FILE = 250
PIECE_BYTES = 1_000_000  # pages that a task hands on at once
EPOCH = dt.datetime(1970, 1, 1)


def write_page_archive(pages: DataFrame, path: str, pages_per_file: int = PAGES_PER_FILE) -> None:
    """Store ``pages`` as archive files in the new folder ``path``.

    Spark's text files do the writing: a record is one text, and the two line
    breaks that end it are the separator. Files stay small enough to be read
    whole. Columns must not be null, except for html, which is then empty.
    """
    html = F.coalesce("html", F.lit(""))
    response = F.concat(F.lit("HTTP/1.1 "), F.col("http_status").cast("string"), F.lit(" \r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                        F.octet_length(html).cast("string"), F.lit(END), html)
    # A time without zone, counted from 1970, is the UTC time whatever the session's zone.
    fetched = F.expr("timestamp_ntz'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, cast(unix_micros(fetched_at) AS decimal(20, 0)) / 1000000)")
    number = F.regexp_replace(F.md5(F.concat_ws("\n", "crawl_id", "page_no", F.unix_micros("fetched_at"))),
                              "(.{8})(.{4})(.{4})(.{4})(.{12})", "<urn:uuid:$1-$2-$3-$4-$5>")
    fields = {
        "WARC-Type": F.lit("response"), "WARC-Record-ID": number,
        "WARC-Date": F.concat(F.replace(fetched.cast("string"), F.lit(" "), F.lit("T")), F.lit("Z")),
        "WARC-Target-URI": F.when(F.col("url").rlike(r"\A[!-~]+\z"), F.col("url")).otherwise(F.url_encode("url")),
        "Page-URL": F.url_encode("url"), "Page-Source": F.url_encode("source"), "Page-Crawl": F.url_encode("crawl_id"),
        "Page-Number": F.col("page_no").cast("string"), "Content-Type": F.lit("application/http;msgtype=response"),
        "Content-Length": F.octet_length(response).cast("string"),
    }
    record = F.concat(F.lit("WARC/1.1"), *[part for name, value in fields.items() for part in (F.lit(f"\r\n{name}: "), value)], F.lit(END), response)
    (pages.select(record.alias("value")).write.option("lineSep", END).option("maxRecordsPerFile", pages_per_file).text(path))


def _fields(head: bytes) -> dict[str, str]:
    """The fields below the first line."""
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Fields and block of each record of an archive file; the stated lengths alone say where a record ends."""
    end, at = END.encode(), 0
    while at < len(content):
        block = content.index(end, at) + len(end)
        fields = _fields(content[at:block - len(end)])
        at = block + int(fields["Content-Length"])
        yield fields, content[block:at]
        at += len(end)


PAGE_FIELDS = pa.schema([("source", pa.string()), ("crawl_id", pa.string()), ("page_no", pa.int32()), ("url", pa.string()),
                         ("fetched_at", pa.int64()), ("http_status", pa.int32()), ("html", pa.string())])


def _pages(files: Iterator[bytes]) -> Iterator[pa.RecordBatch]:
    """The pages of archive files, in pieces of about ``PIECE_BYTES``."""

    def piece(rows):
        return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), PAGE_FIELDS)], schema=PAGE_FIELDS)

    rows, size = [], 0
    for content in files:
        for fields, response in records(content):
            head, html = response.split(END.encode(), 1)
            since = dt.datetime.fromisoformat(fields["WARC-Date"].removesuffix("Z")) - EPOCH
            rows.append((*[unquote_plus(fields[name]) for name in ("Page-Source", "Page-Crawl")], int(fields["Page-Number"]),
                         unquote_plus(fields["Page-URL"]), since // dt.timedelta(microseconds=1), int(head.split()[1]), html.decode()))
            size += len(html)
            if size >= PIECE_BYTES:
                yield piece(rows)
                rows, size = [], 0
    if rows:
        yield piece(rows)


def read_page_archive(spark: SparkSession, path: str) -> DataFrame:
    """The pages of an archive: source, crawl_id, page_no, url, fetched_at, http_status and html.

    Every file is parsed in one task, and files are spread over the tasks.
    """
    return (spark.read.format("binaryFile").load(path).select("content")
            .mapInArrow(lambda batches: _pages(content.as_py() for batch in batches for content in batch.column(0)), "source string, crawl_id string, page_no int, url string, fetched_at long, http_status int, html string")
            .withColumn("fetched_at", F.timestamp_micros("fetched_at")))
