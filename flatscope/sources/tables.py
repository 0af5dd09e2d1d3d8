"""Table sources.

Every table is read with an explicit schema. A stored file whose column types
differ from the declared ones fails the job instead of being silently cast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LISTING_FIELDS = ["location", "price", "m2", "price_per_m2", "date_text", "title", "url"]

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("source", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("m2", T.DoubleType()),
        T.StructField("price_per_m2", T.DoubleType()),
        T.StructField("date_text", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("url", T.StringType()),
    ]
)

RESULT_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("crawl_id", T.StringType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("html", T.StringType()),
    ]
)

OFFER_CARDS_SCHEMA = T.StructType(
    [
        T.StructField("card_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("crawl_id", T.StringType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("card_pos", T.IntegerType()),
        T.StructField("title", T.StringType()),
        T.StructField("price_text", T.StringType()),
        T.StructField("location_text", T.StringType()),
        T.StructField("date_text", T.StringType()),
        T.StructField("area_text", T.StringType()),
        T.StructField("href", T.StringType()),
        T.StructField("scraped_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

CRAWL_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("crawl_id", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("search_url", T.StringType()),
    ]
)

PORTALS_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in (
        "source", "display_name", "base_url", "list_path", "page_param", "card_selector",
        "title_selector", "price_selector", "location_selector", "date_selector",
        "area_selector", "link_selector", "pager_selector",
    )]
    + [T.StructField("enabled", T.BooleanType())]
)

PORTAL_RULES_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in (
        "source", "base_url", "paging", "pager_selector", "card_selector", "title_selector", "price_selector",
        "location_selector", "date_selector", "area_selector", "link_selector", "link_prefix",
    )]
    + [T.StructField("drop_texts", T.ArrayType(T.StringType())), T.StructField("decimal_mark", T.StringType()),
       T.StructField("city_length", T.IntegerType()), T.StructField("enabled", T.BooleanType())]
)

PORTAL_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("crawl_id", T.LongType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("html", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "listing_records": LISTING_SCHEMA,
    "listing_history": LISTING_SCHEMA,
    "portal_rules": PORTAL_RULES_SCHEMA,
    "portal_pages": PORTAL_PAGES_SCHEMA,
    "result_pages": RESULT_PAGES_SCHEMA,
    "offer_cards": OFFER_CARDS_SCHEMA,
    "crawl_runs": CRAWL_RUNS_SCHEMA,
    "portals": PORTALS_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _check_types(df: DataFrame, schema: T.StructType, where: str) -> None:
    found = {f.name: f.dataType for f in df.schema.fields}
    for field in schema.fields:
        have = found.get(field.name)
        if have is None:
            raise ValueError(f"{where}: column {field.name} is missing")
        if have != field.dataType:
            raise TypeError(
                f"{where}: column {field.name} is {have.simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table with its declared columns, in declared order.

    The footer schema is compared with the declared one before any row is
    read, so a file with other column types fails here; only the declared
    columns are scanned.
    """
    schema = TABLE_SCHEMAS[name]
    path = table_path(root, name)
    df = spark.read.parquet(path)
    _check_types(df, schema, path)
    return df.select(*[F.col(f.name) for f in schema.fields])


def load_listing_records(spark: SparkSession, root: str) -> DataFrame:
    """Typed listing records exactly as stored, under the fixed listing schema."""
    return read_table(spark, root, "listing_records")


def scan_result_pages(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split stored page fetches into (good, quarantined).

    A fetch logged twice is one fetch: rows equal in (crawl_id, page_no,
    fetched_at) are copies, so one of them is kept. Fetches with a status
    other than 200 are set aside.
    """
    distinct = pages.dropDuplicates(["crawl_id", "page_no", "fetched_at"])
    ok = F.col("http_status") == 200
    return distinct.filter(ok), distinct.filter(~ok | F.col("http_status").isNull())


FETCH_KEY = ["crawl_id", "page_no", "fetched_at"]


def _one_row_per_key(spark: SparkSession, root: str, name: str, key: list[str], where: Column,
                     best: list[Column]) -> DataFrame:
    """The stored rows that satisfy ``where``, one per key: the least by ``best``, then by place.

    The other rows are found from the key columns and each row's place in its
    file (``_metadata.file_path`` and ``row_index``), without reading any page. The
    scan gets them as one list of row numbers for each file: eight bytes for a repeated
    page of some 30 KB, about a millionth of the stored pages. So they are
    always sent to the scan, and no HTML is moved.
    """
    schema = TABLE_SCHEMAS[name]
    path = table_path(root, name)
    raw = spark.read.parquet(path)
    _check_types(raw, schema, path)
    cols = [F.col(f.name) for f in schema.fields]
    located = raw.filter(where).select(*cols, F.col("_metadata.file_path").alias("__file"),
                                       F.col("_metadata.row_index").alias("__row"))
    places = located.select(*key, F.struct(*best, "__file", "__row").alias("__place"))
    repeated = places.groupBy(*key).agg(F.min("__place").alias("__first"), F.count(F.lit(1)).alias("__n")).filter("__n > 1")
    others = (places.join(repeated, key).filter(F.col("__place") != F.col("__first"))
              .groupBy("__place.__file").agg(F.collect_list("__place.__row").alias("__others")))
    return (located.join(F.broadcast(others), "__file", "left")
            .filter(F.col("__others").isNull() | ~F.array_contains("__others", F.col("__row"))).select(*cols))


def read_distinct_fetches(spark: SparkSession, root: str) -> DataFrame:
    """Stored page fetches, each once."""
    return _one_row_per_key(spark, root, "result_pages", FETCH_KEY, F.lit(True), [])


def read_latest_portal_pages(spark: SparkSession, root: str) -> DataFrame:
    """Stored pages of the configured portals: of each page's status-200 fetches the one with the greatest id."""
    return _one_row_per_key(spark, root, "portal_pages", ["source", "crawl_id", "page_no"],
                            F.col("http_status") == 200, [(-F.col("fetch_id")).alias("__age")])


@dataclass(frozen=True)
class Portal:
    """One portal's configuration: CSS selectors of a card and its fields, and link rules."""

    source: str
    display_name: str | None
    base_url: str | None
    list_path: str | None
    page_param: str | None
    card_selector: str | None
    title_selector: str | None
    price_selector: str | None
    location_selector: str | None
    date_selector: str | None
    area_selector: str | None
    link_selector: str | None
    pager_selector: str | None
    enabled: bool

    @property
    def can_extract(self) -> bool:
        return bool(self.enabled and self.card_selector)


def load_portals(spark: SparkSession, root: str) -> dict[str, Portal]:
    """Portal configuration, read to the driver: it is one small row per portal."""
    portals = {}
    for row in read_table(spark, root, "portals").collect():
        values = row.asDict()
        values["enabled"] = bool(values["enabled"])
        portals[values["source"]] = Portal(**values)
    return portals


# Expected-result SQL (DuckDB, over the stored tables as views) of the page
# scan, used to test it: repeated fetches are exact copies.
SCAN_RESULT_PAGES_SQL = """
SELECT DISTINCT source, crawl_id, page_no, url, fetched_at, http_status, html
FROM result_pages WHERE http_status = 200
"""
