"""Result pages kept as HTML files instead of a table.

Layout: ``<folder>/<source>/<crawl_id>/<page_no>.html``, one file per fetched
page. Each file becomes one row of the result-page table: the page keys come
from the file path, ``fetched_at`` from the file's modification time, the
status is 200 (error responses are not kept as files) and ``url`` is built
from the portal's configuration when it is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatscope.sources.tables import RESULT_PAGES_SCHEMA, Portal

_PATH = r"/([^/]+)/([^/]+)/([0-9]+)\.html$"


def read_page_files(spark: SparkSession, folder: str, portals: dict[str, Portal] | None = None) -> DataFrame:
    """One row per stored HTML page file, in the result-page table's columns."""
    files = (spark.read.text(folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.html")
             .select(F.col("value").alias("html"), F.col("_metadata.file_path").alias("path"),
                     F.col("_metadata.file_modification_time").alias("fetched_at")))
    source = F.regexp_extract("path", _PATH, 1)
    page_no = F.regexp_extract("path", _PATH, 3).try_cast("int")
    url = F.lit(None).cast("string")
    for code, portal in (portals or {}).items():
        prefix = f"{portal.base_url or ''}{portal.list_path or ''}"
        page_url = F.when(page_no == 0, F.lit(prefix)).otherwise(
            F.concat(F.lit(f"{prefix}?{portal.page_param or ''}="), page_no.cast("string")))
        url = F.when(source == code, page_url).otherwise(url)
    out = files.select(
        source.alias("source"), F.regexp_extract("path", _PATH, 2).alias("crawl_id"), page_no.alias("page_no"),
        url.alias("url"), "fetched_at", F.lit(200).alias("http_status"), "html")
    return out.filter(F.col("page_no").isNotNull()).select(
        *[F.col(f.name).cast(f.dataType) for f in RESULT_PAGES_SCHEMA.fields])
