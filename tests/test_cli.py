"""The command line runs a batch job and the daily run."""

import os

from flatscope.__main__ import main


def test_job_command_writes_the_result(spark, data_root, scratch):
    out = os.path.join(scratch, "offer_count")
    assert main(["job", "offer_count", "--root", f"{data_root}/sf0.001", "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["location", "offer_count"]
    assert written.agg({"offer_count": "sum"}).first()[0] == spark.read.parquet(
        f"{data_root}/sf0.001/listing_records.parquet").count()


def test_daily_command_writes_dated_reports(spark, data_root, scratch):
    reports = os.path.join(scratch, "reports")
    assert main(["daily", "--root", f"{data_root}/sf0.001", "--date", "2026-05-21", "--reports", reports]) == 0
    assert sorted(os.listdir(reports)) == sorted(
        f"data_2026_05_21_{r}" for r in ("avg_price_per_m2", "avg_price", "offer_count", "top_largest",
                                          "top_smallest", "listing_stats"))
