"""Stored card texts rendered into portal markup and read back by the extractor must come back unchanged."""

import datetime as dt
import html

from pyspark.sql import functions as F

from flatscope.functions.text import ustrip
from flatscope.operators import extract
from flatscope.sources.tables import RESULT_PAGES_SCHEMA, load_portals, read_table

FIELDS = ["title", "price_text", "location_text", "date_text", "area_text"]


def _el(tag, cls, text):
    if text is None:
        return ""
    attr = f' class="{cls}"' if cls else ""
    return f"<{tag}{attr}>{html.escape(text, quote=False)}</{tag}>"


def _olx_card(r):
    link = "" if r["href"] is None else f' href="{r["href"]}"'
    return (f'<div class="css-1apmciz" data-cy="l-card"><div><a class="css-1tqlkj0"{link}>'
            f'{_el("h4", None, r["title"])}</a>{_el("p", "css-uj7mm0", r["price_text"])}</div>'
            f'{_el("p", "css-vbz67q", r["location_text"])}{_el("span", "css-6as4g5", r["area_text"])}</div>')


def _ot_card(r):
    link = "" if r["href"] is None else f' href="{r["href"]}"'
    date = "" if r["date_text"] is None else (
        f'<div class="listItemFooter__date">{_el("span", None, r["date_text"])}</div>')
    return (f'<div class="list__item__wrap__content"><a class="list__item__content__title__name link"{link}>'
            f'{_el("h2", None, r["title"])}</a>{_el("p", "list__item__content__subtitle", r["location_text"])}'
            f'<ul><li>{_el("p", "list__item__details__icons__element__desc", r["area_text"])}</li></ul>'
            f'{_el("div", "list__item__price", r["price_text"])}{date}</div>')


def test_rendered_cards_read_back(spark, data_root):
    root = f"{data_root}/sf0.001"
    portals = load_portals(spark, root)
    stored = (read_table(spark, root, "offer_cards").dropDuplicates(["card_id"])
              .filter(F.col("source").isin("olx", "ot")).collect())
    # Pages rendered by the test from the stored card texts, 20 cards a page.
    pages, expected = [], []
    by_source = {}
    for r in sorted(stored, key=lambda r: r["card_id"]):
        by_source.setdefault(r["source"], []).append(r)
    ts = dt.datetime(2026, 5, 1)
    for source, rows in by_source.items():
        render = _olx_card if source == "olx" else _ot_card
        for start in range(0, len(rows), 20):
            chunk = rows[start:start + 20]
            body = "".join(render(r) for r in chunk)
            page_html = f"<html><body><script>var x = '<div class=\"css-1apmciz\">';</script>{body}<p>end</body></html>"
            page_no = start // 20 + 1
            pages.append((source, f"crawl-{source}", page_no, "u", ts, 200, page_html))
            for pos, r in enumerate(chunk):
                expected.append((f"crawl-{source}", page_no, pos, r["card_id"]))
    df = spark.createDataFrame(pages, RESULT_PAGES_SCHEMA)
    got = extract.extract_cards(df, portals)
    want_rows = spark.createDataFrame(expected, "crawl_id string, page_no int, card_pos int, card_id bigint").join(
        read_table(spark, root, "offer_cards").dropDuplicates(["card_id"]).drop("crawl_id", "page_no", "card_pos"),
        "card_id")
    want = want_rows.select(
        "crawl_id", "page_no", "card_pos",
        *[ustrip(F.col(c)).alias(c) if c != "date_text" else
          F.when(F.col("source") == "ot", ustrip(F.col(c))).alias(c) for c in FIELDS],
        F.when(F.col("href") != "", F.col("href")).alias("href"))
    have = got.select("crawl_id", "page_no", "card_pos", *FIELDS, "href")
    assert have.count() == len(expected)
    assert have.exceptAll(want).count() == 0
    assert want.exceptAll(have).count() == 0
