"""File sinks.

Tables are Parquet; reports are one CSV file with a header, as the daily
report consumers expect. Writing a table and reading it back is also how the
jobs cut lineage before a result is reused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_back(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read.format("parquet")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def write_quarantine(rejects: DataFrame, path: str) -> None:
    """Rejected rows with their raw text and reason, kept for inspection."""
    write_table(rejects, path)


def write_report_csv(report: DataFrame, path: str, order_by: list | None = None) -> None:
    """One CSV file with a header, rows in report order, replacing an earlier report at ``path``.

    Reports are small (one row per location at most, or a handful of rows),
    so one task writes each of them; ``order_by`` sorts inside that task.
    """
    single = report.repartition(1)
    if order_by:
        single = single.sortWithinPartitions(*order_by)
    single.write.mode("overwrite").option("header", True).csv(path)
