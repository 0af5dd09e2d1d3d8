"""The daily run: both portals' listings for one run date and the six dated reports.

Reports are written as ``<root>/data_YYYY_MM_DD_<report>``, one CSV file with
a header each. Writing a date replaces exactly that date's six folders and
never touches another date's. A rerun after an interruption checks each of
the date's folders and rewrites only those that are missing, partial or
stale, so repeating a finished run changes nothing.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatscope.operators import cards, reports
from flatscope.plans import portal_runs
from flatscope.sinks.files import write_report_csv
from flatscope.sources.tables import load_portals

REPORT_NAMES = ["avg_price_per_m2", "avg_price", "offer_count", "top_largest", "top_smallest", "listing_stats"]

# Column headers of each CSV report.
REPORT_HEADERS = {
    "avg_price_per_m2": ["Location", "avg_price_per_m2"],
    "avg_price": ["Location", "avg_price"],
    "offer_count": ["Location", "offer_count"],
    "top_largest": reports.LISTING_CSV_HEADER,
    "top_smallest": reports.LISTING_CSV_HEADER,
    "listing_stats": ["mean_price_per_m2", "median_price_per_m2"],
}

SUCCESS_MARKER = "_SUCCESS"


def report_folder(root: str, run_date: dt.date, report: str) -> str:
    return f"{root.rstrip('/')}/data_{run_date.strftime('%Y_%m_%d')}_{report}"


def _order_columns(report: str) -> list:
    """Order of rows inside the single CSV file of each report (headers already applied)."""
    value = F.col(REPORT_HEADERS[report][1]) if report in ("avg_price_per_m2", "avg_price") else None
    if value is not None:
        return [value.asc(), F.col("Location").asc()]
    if report == "offer_count":
        return [F.col("offer_count").desc(), F.col("Location").asc()]
    ties = [F.col("hl").asc_nulls_first(), F.col("Location").asc_nulls_first(),
            F.col("Price").asc_nulls_first(), F.col("Date").asc_nulls_first(), F.col("Text").asc_nulls_first()]
    if report == "top_largest":
        return [F.col("m2").desc_nulls_last(), *ties]
    if report == "top_smallest":
        return [F.col("m2").asc_nulls_first(), *ties]
    return []


def report_frames(listings: DataFrame) -> dict[str, DataFrame]:
    """The six reports with their CSV column names, unordered (order is applied when written)."""
    frames = reports.market_reports(listings, exact=True)
    return {name: frames[name].toDF(*REPORT_HEADERS[name]) for name in REPORT_NAMES}


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _csv_parts(spark: SparkSession, folder: str) -> list[str] | None:
    """Names of the CSV part files of a finished report folder, or None when the folder is missing or unfinished."""
    fs, path = _hadoop_fs(spark, folder)
    if not fs.exists(path):
        return None
    names = [s.getPath().getName() for s in fs.listStatus(path)]
    if SUCCESS_MARKER not in names:
        return None
    return [n for n in names if n.endswith(".csv")]


def _single_sorted(report: DataFrame, name: str) -> DataFrame:
    single = report.repartition(1)
    order = _order_columns(name)
    return single.sortWithinPartitions(*order) if order else single


def write_report(report: DataFrame, name: str, folder: str) -> None:
    """One CSV file with the report's header and row order."""
    write_report_csv(report.toDF(*REPORT_HEADERS[name]), folder, _order_columns(name))


def _positioned(df: DataFrame) -> DataFrame:
    """Rows with their position, the CSV writer's trimming applied to text (null and '' alike)."""
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if field.dataType.simpleString() == "string":
            c = F.nullif(F.trim(c), F.lit(""))
        cols.append(c.alias(field.name))
    return df.select(F.monotonically_increasing_id().alias("__pos"), *cols)


def _is_current(spark: SparkSession, report: DataFrame, name: str, folder: str) -> bool:
    """True when the folder holds one finished CSV file with exactly the report's header and rows, in order.

    The written file and the expected report are numbered in order and
    joined on the position; any row that differs, or is missing on one side,
    makes the folder stale.
    """
    parts = _csv_parts(spark, folder)
    if parts is None or len(parts) != 1:
        return False
    path = f"{folder}/{parts[0]}"
    header = spark.read.text(path).limit(1).collect()
    if not header or header[0][0] != ",".join(REPORT_HEADERS[name]):
        return False
    written = _positioned(spark.read.schema(report.schema).option("header", True).option("multiLine", True).csv(path)).alias("w")
    expected = _positioned(_single_sorted(report, name)).alias("e")
    same = F.lit(True)
    for c in report.columns:
        same = same & F.col(f"w.`{c}`").eqNullSafe(F.col(f"e.`{c}`"))
    differing = written.join(expected, F.col("w.__pos") == F.col("e.__pos"), "full").filter(
        F.col("w.__pos").isNull() | F.col("e.__pos").isNull() | ~same)
    return differing.limit(1).count() == 0


def _report_sizes(listings: DataFrame) -> dict[str, int]:
    """Rows of each report, from one aggregate: a row per location (null is a location), top-k, one stats row."""
    row = listings.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("location").alias("locations"),
                       F.max(F.col("location").isNull().cast("int")).alias("null_location")).first()
    locations = row["locations"] + (row["null_location"] or 0)
    top = min(5, row["n"])
    return {"avg_price_per_m2": locations, "avg_price": locations, "offer_count": locations,
            "top_largest": top, "top_smallest": top, "listing_stats": 1}


def write_daily_reports(spark: SparkSession, listings: DataFrame, root: str, run_date: dt.date,
                        only_if_stale: bool = False) -> DataFrame:
    """Write the date's six reports; returns (report, path, rows).

    With ``only_if_stale`` a report folder that already holds exactly the
    report is left as it is (restart after an interruption).
    """
    day = listings.persist()
    try:
        out = []
        sizes = _report_sizes(day)
        for name, frame in report_frames(day).items():
            folder = report_folder(root, run_date, name)
            if not (only_if_stale and _is_current(spark, frame, name, folder)):
                write_report(frame, name, folder)
            out.append((name, folder, sizes[name]))
    finally:
        day.unpersist()
    return spark.createDataFrame(out, "report string, path string, rows bigint")


def latest_run_date(spark: SparkSession, table: DataFrame) -> dt.date | None:
    return table.agg(F.max("run_date")).first()[0]


def daily_listings(spark: SparkSession, root: str, run_date: dt.date, olx: bool = True,
                   ot: bool = True) -> DataFrame:
    """UNION ALL of the switched-on, enabled portals' listings for one run date (no cross-portal dedup)."""
    portals = load_portals(spark, root)
    switches = {"olx": olx, "ot": ot}
    frames = {source: portal_runs.portal_listings(spark, root, source, run_date)
              for source, on in switches.items() if on and source in portals and portals[source].enabled}
    return cards.union_sources(frames, switches, portal_runs.LISTINGS_SCHEMA)


def daily_market_reports(spark: SparkSession, root: str, run_date: dt.date, report_root: str,
                         olx: bool = True, ot: bool = True, restart: bool = False) -> DataFrame:
    """Extract both portals for the date, write the six dated reports, return the day's listings."""
    listings = daily_listings(spark, root, run_date, olx, ot)
    write_daily_reports(spark, listings, report_root, run_date, only_if_stale=restart)
    return listings


def reports_long_table(spark: SparkSession, written: DataFrame) -> DataFrame:
    """Read the written reports back as one table: report, rank (row order from 1), location, value, url.

    value is the report's number: the mean, the count, or the area of a
    top-k flat; the statistics row gives two rows, mean and median.
    """
    frames = []
    for name, folder, _ in written.collect():
        df = spark.read.option("header", True).option("multiLine", True).csv(folder)
        pos = F.monotonically_increasing_id()
        if name == "listing_stats":
            part = df.select(F.lit(name).alias("report"),
                             F.inline(F.array(
                                 F.struct(F.lit(1).alias("rank"), F.lit("mean_price_per_m2").alias("location"),
                                          F.col("mean_price_per_m2").cast("double").alias("value"),
                                          F.lit(None).cast("string").alias("url")),
                                 F.struct(F.lit(2).alias("rank"), F.lit("median_price_per_m2").alias("location"),
                                          F.col("median_price_per_m2").cast("double").alias("value"),
                                          F.lit(None).cast("string").alias("url")))))
        elif name in ("top_largest", "top_smallest"):
            part = df.select(F.lit(name).alias("report"), pos.alias("rank"), F.col("Location").alias("location"),
                             F.col("m2").cast("double").alias("value"), F.col("hl").alias("url"))
        else:
            part = df.select(F.lit(name).alias("report"), pos.alias("rank"), F.col("Location").alias("location"),
                             F.col(REPORT_HEADERS[name][1]).cast("double").alias("value"),
                             F.lit(None).cast("string").alias("url"))
        frames.append(part.select("report", F.col("rank").cast("int") + (0 if name == "listing_stats" else 1),
                                  "location", "value", "url").toDF("report", "rank", "location", "value", "url"))
    return reduce(DataFrame.unionByName, frames)
