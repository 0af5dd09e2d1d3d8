"""Page selection rules and extraction over Spark."""

import datetime as dt

from pyspark.sql import functions as F

from flatscope.operators import extract, pages
from flatscope.sources.tables import Portal, load_portals, read_table

OLX = Portal("olx", "A", "https://a.example", "/flats/", "page", "div.c", "h4", None, None, None, None, None,
             "a.p", True)


def _outline(spark, rows):
    return spark.createDataFrame(rows, "crawl_id string, page_no int, labels array<string>")


def test_counted_pages(spark):
    outline = _outline(spark, [("c4", 0, ["1", "2", "4"]), ("c1", 0, ["1"]), ("cx", 0, ["1", "next"]),
                               ("cn", 0, []), ("cs", 0, ["1", " 3 "])])
    got = sorted(tuple(r) for r in pages.plan_counted_pages(outline, OLX).collect())
    assert got == [("c4", 1, "https://a.example/flats/?page=1"), ("c4", 2, "https://a.example/flats/?page=2"),
                   ("c4", 3, "https://a.example/flats/?page=3")]


def _fetches(spark, rows):
    ts = dt.datetime(2026, 5, 1)
    return spark.createDataFrame(
        [("ot", c, p, f"u{c}{p}", ts + dt.timedelta(seconds=i), s) for i, (c, p, s) in enumerate(rows)],
        "source string, crawl_id string, page_no int, url string, fetched_at timestamp, http_status int")


def test_linked_pages_chain(spark):
    # pages 0..4 of crawl a each show labels 1, 2, 3: page 0 shows 2, page 1 shows 3, page 2 lacks 4
    labels = ["1", "2", "3"]
    outline = _outline(spark, [("a", p, labels) for p in range(5)] + [("b", 0, ["1", "3"]), ("b", 1, labels)])
    fetches = _fetches(spark, [("a", p, 200) for p in range(5)] + [("b", 0, 200), ("b", 1, 200)])
    got = sorted((r.crawl_id, r.page_no) for r in pages.select_linked_pages(outline, fetches).collect())
    assert got == [("a", 1), ("a", 2)]


def test_linked_pages_stop_at_error_page(spark):
    outline = _outline(spark, [("a", 0, ["2"]), ("a", 2, ["4"]), ("a", 3, ["5"])])
    fetches = _fetches(spark, [("a", 0, 200), ("a", 1, 503), ("a", 2, 200), ("a", 3, 200)])
    got = sorted((r.crawl_id, r.page_no) for r in pages.select_linked_pages(outline, fetches).collect())
    assert got == [("a", 1)]  # page 1 is reached and stored, but its error page shows no label: the chain stops there
    fetches = fetches.filter("page_no <> 1")
    assert pages.select_linked_pages(outline, fetches).count() == 0


def test_extraction_from_pages_equals_extraction_from_card_markup(spark, data_root):
    root = f"{data_root}/sf0.001"
    portals = load_portals(spark, root)
    stored = pages.distinct_fetches(read_table(spark, root, "result_pages"))
    from_pages = extract.extract_cards(stored, portals)
    from_markup = extract.extract_cards_from_markup(extract.explode_cards(stored, portals), portals)
    assert from_pages.count() > 0
    assert from_pages.exceptAll(from_markup).count() == 0
    assert from_markup.exceptAll(from_pages).count() == 0


def test_card_positions_are_dense(spark, data_root):
    root = f"{data_root}/sf0.01"
    portals = load_portals(spark, root)
    cards = extract.extract_cards(pages.distinct_fetches(read_table(spark, root, "result_pages")), portals)
    per_page = cards.groupBy("crawl_id", "page_no", "fetched_at").agg(
        F.count("*").alias("n"), F.max("card_pos").alias("mx"), F.min("card_pos").alias("mn"))
    assert per_page.filter((F.col("mn") != 0) | (F.col("mx") != F.col("n") - 1)).count() == 0
