"""Dated report folders: replacing one date keeps the others; a restart repairs only what is broken."""

import datetime as dt
import os

from flatscope import jobs
from flatscope.plans import daily


def _listing(spark, rows):
    return spark.createDataFrame(rows, "source string, run_date date, location string, price double, m2 double, "
                                       "price_per_m2 double, date_text string, title string, url string")


def _files(folder):
    return sorted(os.listdir(folder))


def _csv(folder):
    part = [f for f in os.listdir(folder) if f.endswith(".csv")]
    assert len(part) == 1
    with open(os.path.join(folder, part[0]), encoding="utf-8") as fh:
        return fh.read().splitlines()


def test_snapshot_replaces_one_date_and_keeps_others(spark, scratch):
    d1, d2 = dt.date(2026, 5, 1), dt.date(2026, 5, 2)
    # Listings made up for the test.
    a = _listing(spark, [("olx", d1, "Wyrwin, Oak", 500000.0, 50.0, 10000.0, " dziś", "t", "u1")])
    b = _listing(spark, [("ot", d2, "Wyrwin, Ash", 300000.0, 30.0, 10000.0, "wczoraj", "t", "u2")])
    daily.write_daily_reports(spark, a, scratch, d1)
    daily.write_daily_reports(spark, b, scratch, d2)
    other = {r: _files(daily.report_folder(scratch, d2, r)) for r in daily.REPORT_NAMES}
    out = daily.write_daily_reports(spark, a.unionByName(a), scratch, d1).collect()
    assert {r.report: r.rows for r in out} == {"avg_price_per_m2": 1, "avg_price": 1, "offer_count": 1,
                                               "top_largest": 2, "top_smallest": 2, "listing_stats": 1}
    assert _csv(daily.report_folder(scratch, d1, "offer_count")) == ["Location,offer_count", '"Wyrwin, Oak",2']
    assert {r: _files(daily.report_folder(scratch, d2, r)) for r in daily.REPORT_NAMES} == other
    assert _csv(daily.report_folder(scratch, d1, "top_largest"))[0] == "Location,Price,m2,p/m2,Date,Text,hl"


def test_empty_day_writes_empty_reports_and_a_null_stats_row(spark, scratch):
    d = dt.date(2026, 5, 3)
    daily.write_daily_reports(spark, _listing(spark, []), scratch, d)
    assert _csv(daily.report_folder(scratch, d, "listing_stats")) == ["mean_price_per_m2,median_price_per_m2", ","]
    for r in ("avg_price", "top_smallest"):
        folder = daily.report_folder(scratch, d, r)
        parts = [f for f in os.listdir(folder) if f.endswith(".csv")]
        assert len(parts) == 1


def test_restart_repairs_partial_outputs_and_is_idempotent(spark, scratch, data_root):
    root = f"{data_root}/sf0.001"
    first = jobs.daily_market_reports(spark, root, report_root=scratch)
    run_date = first.first().run_date
    before = {r: _csv(daily.report_folder(scratch, run_date, r)) for r in daily.REPORT_NAMES}
    # Simulate an interrupted attempt: one report lost its marker, one holds a stray second part.
    broken = daily.report_folder(scratch, run_date, "avg_price")
    os.remove(os.path.join(broken, "_SUCCESS"))
    stale = daily.report_folder(scratch, run_date, "offer_count")
    with open(os.path.join(stale, "part-99999-stale.csv"), "w", encoding="utf-8") as fh:
        fh.write("Location,offer_count\nnowhere,1\n")
    untouched = _files(daily.report_folder(scratch, run_date, "top_largest"))
    rows = jobs.restart_daily_run(spark, root, run_date=run_date, report_root=scratch)
    assert rows.exceptAll(first).count() == 0 and first.exceptAll(rows).count() == 0
    assert {r: _csv(daily.report_folder(scratch, run_date, r)) for r in daily.REPORT_NAMES} == before
    assert _files(daily.report_folder(scratch, run_date, "top_largest")) == untouched
    again = {r: _files(daily.report_folder(scratch, run_date, r)) for r in daily.REPORT_NAMES}
    jobs.restart_daily_run(spark, root, run_date=run_date, report_root=scratch)
    assert {r: _files(daily.report_folder(scratch, run_date, r)) for r in daily.REPORT_NAMES} == again


def test_written_reports_read_back_equal_the_reports(spark, scratch, data_root):
    from pyspark.sql import functions as F

    from flatscope.sources.tables import load_listing_records

    records = load_listing_records(spark, f"{data_root}/sf0.01")
    day = dt.date(2026, 8, 28)
    rows = records.filter(F.col("run_date") == F.lit(day))
    written = {r.report: r for r in daily.write_daily_reports(spark, rows, scratch, day).collect()}
    frames = daily.report_frames(rows)
    for name, frame in frames.items():
        back = spark.read.schema(frame.schema).option("header", True).csv(written[name].path)
        assert back.count() == written[name].rows
        trimmed = [F.nullif(F.trim(F.col(f"`{f.name}`")), F.lit("")).alias(f.name)
                   if f.dataType.simpleString() == "string" else F.col(f"`{f.name}`") for f in frame.schema.fields]
        assert back.select(*trimmed).exceptAll(frame.select(*trimmed)).count() == 0
        assert frame.select(*trimmed).exceptAll(back.select(*trimmed)).count() == 0
