"""Schema enforcement of the stored tables and the result-page scan."""

import datetime as dt
import os

import pytest

from flatscope.sources.tables import RESULT_PAGES_SCHEMA, load_listing_records, read_table, scan_result_pages


def test_other_column_types_fail_the_read(spark, scratch):
    root = os.path.join(scratch, "bad")
    # A listing table whose price was stored as text, made up for the test.
    spark.createDataFrame(
        [(1, dt.date(2026, 5, 1), "olx", "Wyrwin, Oak", "500000", 50.0, 10000.0, "d", "t", "u")],
        "record_id bigint, run_date date, source string, location string, price string, m2 double, "
        "price_per_m2 double, date_text string, title string, url string",
    ).write.parquet(os.path.join(root, "listing_records.parquet"))
    with pytest.raises(TypeError, match="price"):
        load_listing_records(spark, root)


def test_missing_column_fails_the_read(spark, scratch):
    root = os.path.join(scratch, "short")
    spark.createDataFrame([("olx", "c1")], "source string, crawl_id string").write.parquet(
        os.path.join(root, "result_pages.parquet"))
    with pytest.raises(ValueError, match="page_no"):
        read_table(spark, root, "result_pages")


def test_scan_keeps_each_fetch_once_and_sets_aside_errors(spark):
    ts = dt.datetime(2026, 5, 1, 8)
    rows = [("olx", "c1", 1, "u1", ts, 200, "<html>1</html>"),
            ("olx", "c1", 1, "u1", ts, 200, "<html>1</html>"),
            ("olx", "c1", 1, "u1", ts + dt.timedelta(minutes=1), 200, "<html>1 again</html>"),
            ("olx", "c1", 2, "u2", ts, 503, "<html>busy</html>")]
    good, bad = scan_result_pages(spark.createDataFrame(rows, RESULT_PAGES_SCHEMA))
    assert sorted((r.page_no, r.fetched_at) for r in good.collect()) == [(1, ts), (1, ts + dt.timedelta(minutes=1))]
    assert [(r.page_no, r.http_status) for r in bad.collect()] == [(2, 503)]


def test_distinct_fetches_from_file_places(spark, scratch):
    from pyspark.sql import functions as F

    from flatscope.sources import tables

    ts = dt.datetime(2026, 5, 1, 8)
    rows = [("olx", "c1", p, f"u{p}", ts, 200 if p % 5 else 503, f"<html>{p}</html>") for p in range(40)]
    root = os.path.join(scratch, "pages")
    # Every fourth fetch logged twice, in another file.
    df = spark.createDataFrame(rows + rows[::4], RESULT_PAGES_SCHEMA).repartition(3)
    df.write.parquet(os.path.join(root, "result_pages.parquet"))
    got = tables.read_distinct_fetches(spark, root)
    assert got.count() == 40
    assert got.groupBy("crawl_id", "page_no", "fetched_at").count().filter(F.col("count") > 1).count() == 0


def test_page_files_read_as_result_pages(spark, scratch, data_root):
    from pyspark.sql import functions as F

    from flatscope.operators import extract
    from flatscope.sources.page_files import read_page_files
    from flatscope.sources.tables import load_portals

    root = f"{data_root}/sf0.001"
    portals = load_portals(spark, root)
    stored = read_table(spark, root, "result_pages").filter(F.col("http_status") == 200).dropDuplicates(
        ["crawl_id", "page_no"]).collect()
    folder = os.path.join(scratch, "pages")
    for r in stored:
        os.makedirs(os.path.join(folder, r.source, r.crawl_id), exist_ok=True)
        with open(os.path.join(folder, r.source, r.crawl_id, f"{r.page_no}.html"), "w", encoding="utf-8") as fh:
            fh.write(r.html)
    pages = read_page_files(spark, folder, portals)
    assert pages.count() == len(stored)
    assert pages.filter(F.col("page_no") == 1).first().url.endswith("=1")
    from_files = extract.extract_cards(pages, portals).select("crawl_id", "page_no", "card_pos", "title", "href")
    from_table = extract.extract_cards(
        spark.createDataFrame(stored, RESULT_PAGES_SCHEMA), portals).select("crawl_id", "page_no", "card_pos", "title", "href")
    assert from_files.count() > 0
    assert from_files.exceptAll(from_table).count() == 0 and from_table.exceptAll(from_files).count() == 0
