"""Report jobs write their CSV file, also from an empty table; a finished day is left alone."""

import csv
import glob
import os

import pytest

from flatscope import jobs
from flatscope.plans import daily
from flatscope.sources.tables import LISTING_SCHEMA, read_table


@pytest.mark.parametrize("name", daily.REPORT_NAMES)
def test_report_job_writes_one_csv_file(spark, data_root, scratch, name):
    rows = getattr(jobs, name)(spark, f"{data_root}/sf0.001", report_root=scratch).collect()
    (path,) = glob.glob(os.path.join(scratch, name, "*.csv"))
    with open(path, encoding="utf-8", newline="") as file:
        lines = list(csv.reader(file, escapechar="\\", doublequote=False))
    assert lines[0] == daily.REPORT_HEADERS[name]
    assert len(lines) - 1 == len(rows)
    if name in ("avg_price", "offer_count"):
        assert [line[0] for line in lines[1:]] == [r.location or "" for r in rows]


def test_empty_table_gives_empty_reports(spark, scratch):
    spark.createDataFrame([], LISTING_SCHEMA).write.parquet(os.path.join(scratch, "listing_records.parquet"))
    assert jobs.write_daily_snapshot(spark, scratch).count() == 6
    assert {r.report for r in jobs.market_reports(spark, scratch).collect()} <= {"listing_stats"}


def test_rerun_changes_no_file_even_with_line_breaks_in_titles(spark, data_root, scratch):
    from pyspark.sql import functions as F

    records = read_table(spark, f"{data_root}/sf0.001", "listing_records")
    date = daily.latest_run_date(spark, records)
    day = records.filter(F.col("run_date") == F.lit(date)).withColumn("title", F.concat(F.lit("two\nlines "), "title"))
    daily.write_daily_reports(spark, day, scratch, date)
    before = sorted(glob.glob(f"{scratch}/*/*"))
    daily.write_daily_reports(spark, day, scratch, date, only_if_stale=True)
    assert sorted(glob.glob(f"{scratch}/*/*")) == before
