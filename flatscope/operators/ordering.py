"""Whole-table orderings and their exports, without funnelling rows through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatscope.session import work_dir


def with_sequence(df: DataFrame, order: list[Column], name: str = "seq", start: int = 1) -> DataFrame:
    """Number the rows of ``df`` in ``order`` from ``start``, as a distributed job.

    The sort is range-partitioned; the sorted result is checkpointed so that
    its partitioning is fixed, each row gets its position inside its
    partition, and a small table of per-partition counts (one row per
    partition) gives each partition its offset. No step holds more than one
    partition of rows.
    """
    work_dir(df.sparkSession)
    sorted_df = df.orderBy(*order).checkpoint(eager=True)
    part = F.spark_partition_id()
    local = F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)
    positioned = sorted_df.withColumn("__part", part).withColumn("__local", local)
    counts = positioned.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__part",
        (F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__offset"),
    ).fillna(0, ["__offset"])
    # One row per partition of the sorted table: bounded by the partition count.
    numbered = positioned.join(F.broadcast(offsets), "__part")
    return numbered.select(
        (F.col("__offset") + F.col("__local") + F.lit(start)).alias(name),
        *[F.col(c) for c in df.columns],
    )


def sort_by_unit_price(records: DataFrame) -> DataFrame:
    """All records, cheapest per square metre first (nulls first), numbered from 1.

    Ties: url, location, price, date_text, title, record_id.
    """
    order = [F.col("price_per_m2").asc_nulls_first(), F.col("url").asc_nulls_first(),
             F.col("location").asc_nulls_first(), F.col("price").asc_nulls_first(),
             F.col("date_text").asc_nulls_first(), F.col("title").asc_nulls_first(),
             F.col("record_id").asc_nulls_first()]
    cols = ["record_id", "location", "price", "m2", "price_per_m2", "date_text", "title", "url"]
    return with_sequence(records.select(*cols), order, "seq")


EXPORT_HEADER = ["Location", "Price", "m2", "p/m2", "Date", "Text", "hl"]
EXPORT_TEXT = ["location", "date_text", "title", "url"]
EXPORT_ORDER = ["location", "price", "m2", "price_per_m2", "date_text", "title", "url"]


def _quoted(c: Column) -> Column:
    return F.concat(F.lit('"'), F.coalesce(F.replace(c, F.lit('"'), F.lit('""')), F.lit("")), F.lit('"'))


def _bare(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(""))


def export_lines(listings: DataFrame) -> DataFrame:
    """The listing export as (line_no, line): a quoted header, then one line per row.

    Rows are ordered cheapest per square metre first (nulls first), ties by
    url, location, date_text, title. Text is quoted with inner quotes doubled;
    numbers are bare, as Spark prints a double; a null number is empty.
    """
    fields = [(_quoted if c in EXPORT_TEXT else _bare)(F.col(c)) for c in EXPORT_ORDER]
    body = listings.select(F.concat_ws(",", *fields).alias("line"), *EXPORT_ORDER)
    order = [F.col("price_per_m2").asc_nulls_first(), F.col("url").asc_nulls_first(),
             F.col("location").asc_nulls_first(), F.col("date_text").asc_nulls_first(),
             F.col("title").asc_nulls_first(), F.col("line").asc()]
    numbered = with_sequence(body, order, "line_no", start=1).select("line_no", "line")
    spark = listings.sparkSession
    header = spark.createDataFrame(
        [(0, ",".join(f'"{h}"' for h in EXPORT_HEADER))], "line_no bigint, line string").coalesce(1)
    return header.unionByName(numbered)


def write_export(lines: DataFrame, path: str) -> None:
    """Write the lines of ``export_lines`` as text parts; their partitions, and so the part files, are in line order already."""
    lines.select("line").write.text(path)


# Expected-result SQL (DuckDB) of the whole-table ordering, used to test it.
SORT_BY_UNIT_PRICE_SQL = """
SELECT row_number() OVER (ORDER BY price_per_m2 ASC NULLS FIRST, url ASC NULLS FIRST,
                                   location ASC NULLS FIRST, price ASC NULLS FIRST,
                                   date_text ASC NULLS FIRST, title ASC NULLS FIRST,
                                   record_id ASC NULLS FIRST) AS seq,
       record_id, location, price, m2, price_per_m2, date_text, title, url
FROM listing_records ORDER BY seq
"""
