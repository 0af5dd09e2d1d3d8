"""Listings of portals that are known only by a configuration row."""

import os
import re

from pyspark.sql import functions as F

from flatscope import jobs
from flatscope.functions import html as html_reader
from flatscope.sources.tables import PORTAL_PAGES_SCHEMA, PORTAL_RULES_SCHEMA, read_table

LISTING = ("source", "run_date", "location", "price", "m2", "price_per_m2", "date_text", "title", "url")


def _number(text, rule):
    text = "".join(text.split())
    for drop in rule["drop_texts"]:
        text = text.replace(drop, "")
    text = text.replace(rule["decimal_mark"], ".")
    return float(text) if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text) else None


def _location(text, n):
    text = " ".join(text.split())
    if len(text) <= n:
        return text + " (region not specified)"
    return text if text[n] == "," else text[:n] + "," + text[n:].split(",")[0]


def _expected(pages, rules):
    """The listings by plain loops over all pages."""
    rules = {r["source"]: r for r in rules if r["enabled"]}
    latest = {}
    for page in sorted(pages, key=lambda p: p["fetch_id"]):
        if page["http_status"] == 200 and page["source"] in rules:
            latest[page["source"], page["crawl_id"], page["page_no"]] = page
    listings = set()
    for source, crawl in {key[:2] for key in latest}:
        rule = rules[source]
        reader = html_reader.CardReader(*[rule[f"{name}_selector"] for name in (
            "card", "title", "price", "location", "date", "area", "link", "pager")])
        trees = {no: html_reader.parse(p["html"]) for (s, c, no), p in latest.items() if (s, c) == (source, crawl)}
        labels = {no: reader.pager_labels(tree) for no, tree in trees.items()}
        wanted = []
        if rule["paging"] == "counted":
            last = (labels.get(0) or [""])[-1]
            wanted = [no for no in trees if re.fullmatch("[0-9]+", last) and 1 <= no < int(last)]
        else:
            no = 0
            while str(no + 2) in labels.get(no, []):
                no += 1
                wanted.append(no)
        for no in wanted:
            for card in reader.cards(trees[no]) if no in trees else []:
                title, price, location, date, area = reader.fields_of(card)
                href = reader.href_of(card)
                if None in (title, price, location, area, href) or (date is None and rule["date_selector"]):
                    continue
                price, m2 = _number(price, rule), _number(area, rule)
                if price is None or not m2 or m2 <= 15 or price / m2 <= 1000:
                    continue
                relative = rule["link_prefix"] is not None and href.startswith(rule["link_prefix"])
                listings.add((source, latest[source, crawl, no]["run_date"], _location(location, rule["city_length"]),
                              price, m2, price / m2, date, title, (rule["base_url"] if relative else "") + href))
    return listings


def _check(spark, root):
    got = [tuple(r) for r in jobs.configured_portal_listings(spark, root).select(*LISTING).collect()]
    pages, rules = (read_table(spark, root, name).collect() for name in ("portal_pages", "portal_rules"))
    assert len(got) == len(set(got))
    assert set(got) == _expected([p.asDict() for p in pages], [r.asDict() for r in rules])
    return got


def test_listings_equal_plain_loops(spark, data_root):
    assert {r[0] for r in _check(spark, f"{data_root}/sf0.01")} == {"kw", "bd"}


def test_new_portal_needs_only_a_row(spark, scratch):
    # The portal and its pages are made up for the test.
    rule = ("new", "https://new.example", "counted", "a.p", "li.c", "b", "i.price", "u", None, "i.area", "a.l", "/x",
            ["EUR"], ",", 4, True)
    card = ('<li class="c"><b>Flat</b><i class="price">EUR 90 000,5</i><u>Town, East</u><i class="area">{}</i>'
            '<a class="l" href="{}"></a></li>')
    pager = '<a class="p">2</a><a class="p">2147483647</a>'
    rows = [(1, 0, 200, pager), (2, 1, 200, card.format("30", "/x/old")), (3, 1, 200, card.format("30", "/x/1")),
            (3, 1, 200, card.format("30", "/x/1")), (4, 1, 503, card.format("30", "/x/error")),
            (5, 2, 200, card.format("31,5", "/y/2") + card.format("0", "/x/zero") + card.format("?", "/x/bad") + "<li class=c>")]
    pages = spark.createDataFrame([(i, "new", 7, no, status, html) for i, no, status, html in rows],
                                  "fetch_id long, source string, crawl_id long, page_no int, http_status int, html string")
    pages = pages.withColumn("run_date", F.lit("2026-03-02").cast("date")).withColumn("fetched_at", F.current_timestamp())
    pages.select(*PORTAL_PAGES_SCHEMA.names).write.parquet(os.path.join(scratch, "portal_pages.parquet"))
    spark.createDataFrame([rule], PORTAL_RULES_SCHEMA).write.parquet(os.path.join(scratch, "portal_rules.parquet"))
    assert {(r[4], r[8]) for r in _check(spark, scratch)} == {(30.0, "https://new.example/x/1"), (31.5, "/y/2")}


def test_no_pages_and_no_rules(spark, scratch):
    spark.createDataFrame([], PORTAL_PAGES_SCHEMA).write.parquet(os.path.join(scratch, "portal_pages.parquet"))
    spark.createDataFrame([], PORTAL_RULES_SCHEMA).write.parquet(os.path.join(scratch, "portal_rules.parquet"))
    assert jobs.configured_portal_listings(spark, scratch).count() == 0
