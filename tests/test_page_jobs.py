"""The jobs over stored pages against plain loops over the same tables."""

import datetime as dt
import pathlib

import pytest

from flatscope import jobs
from flatscope.functions import html as html_reader
from flatscope.sources.tables import load_portals, read_table
from tests.test_text_properties import (py_clean_price, py_date, py_head, py_normalize, py_olx_area, py_ot_area,
                                        py_reduced_price)


@pytest.fixture(scope="module")
def stored(spark, data_root):
    """Root, portals, all page rows and the parsed landing and result pages: source, labels and cards by fetch."""
    root = f"{data_root}/sf0.01"
    portals, parsed = load_portals(spark, root), {}
    rows = [tuple(r) for r in read_table(spark, root, "result_pages").collect()]
    for source, crawl, page_no, _, at, status, html in set(rows):
        if status == 200:
            p = portals[source]
            reader = html_reader.CardReader(p.card_selector, p.title_selector, p.price_selector, p.location_selector, p.date_selector,
                                            p.area_selector, p.link_selector, p.pager_selector)
            tree = html_reader.parse(html)
            parsed[crawl, page_no, at] = (source, reader.pager_labels(tree), [(*reader.fields_of(c), reader.href_of(c)) for c in reader.cards(tree)], len(html))
    return root, portals, rows, parsed


def chosen_pages(source, pages):
    """Numbers of the pages that the portal's crawler reads; ``pages``: pager labels by page number."""
    if 0 not in pages:
        return []
    if source == "olx":
        last = pages[0][-1] if pages[0] else ""
        return [n for n in range(1, int(last) if last.isdigit() else 1) if n in pages]
    found, n = [], 1
    while str(n + 1) in pages.get(n - 1, []):
        if n in pages:
            found.append(n)
        n += 1
    return found


def listing(source, base, title, price_text, location_text, date_text, area_text, href):
    if None in (title, price_text, location_text, area_text, href) or (source == "ot" and date_text is None):
        return None
    if source == "olx":
        price, m2, location, date = py_clean_price(price_text), py_olx_area(area_text), py_normalize(py_head(location_text)), py_date(location_text)
        url = base + href if href.startswith("/d/") else href
    else:
        price, m2, location, date, url = py_reduced_price(price_text), py_ot_area(area_text), py_normalize(location_text.strip()), date_text, href
    if price is None or not m2 or not (price / m2 > 1000 and m2 > 15):
        return None
    return location, price, m2, price / m2, date, title, url


@pytest.mark.parametrize("source", ["olx", "ot"])
def test_portal_jobs_give_the_listings_of_the_pages_that_the_crawler_reads(spark, stored, source):
    root, portals, _, parsed = stored
    runs = {r.crawl_id: r.run_date for r in read_table(spark, root, "crawl_runs").collect() if r.status.strip().lower() == "success"}
    want = set()
    for crawl, run_date in runs.items():
        labels = {page: p[1] for (c, page, _), p in parsed.items() if c == crawl and p[0] == source}
        for (c, page, _), (_, _, cards, _) in parsed.items():
            if c == crawl and page in chosen_pages(source, labels):
                found = [listing(source, portals[source].base_url, *card) for card in cards]
                want |= {(source, run_date, *x) for x in found if x}
    got = [tuple(r) for r in getattr(jobs, f"{source}_listings")(spark, root).collect()]
    assert len(got) == len(want) > 300 and set(got) == want


def test_coverage_compares_announced_with_stored_pages(spark, stored):
    root, _, rows, parsed = stored
    want = []
    for crawl, source in {(r[1], r[0]) for r in rows}:
        own = [r for r in rows if r[1] == crawl]
        good, seen = {r[2] for r in own if r[5] == 200}, {r[2] for r in own}
        labels = [x for (c, page, _), p in parsed.items() if c == crawl and page == 0 for x in p[1]]
        declared = max((int(x) for x in labels if x.isdigit()), default=None)
        want.append((crawl, source, declared, len(good - {0}), len(seen - good), len(set(range(1, (declared or 0) + 1)) - good), len(own) - len(set(own))))
    assert sorted(tuple(r) for r in jobs.crawl_page_coverage(spark, root).collect()) == sorted(want)


def test_pages_without_cards_are_found(spark, stored, scratch):
    root, portals, _, parsed = stored
    want = {(p[0], crawl, page, p[3]) for (crawl, page, _), p in parsed.items() if page >= 1 and not p[2] and portals[p[0]].enabled}
    assert {(r.source, r.crawl_id, r.page_no, r.html_length) for r in jobs.empty_page_detection(spark, root).collect()} == want
    # The same pages with one more, made up for the test, whose markup has changed.
    pages = read_table(spark, root, "result_pages")
    changed = spark.createDataFrame([("olx", "c", 1, "u", dt.datetime(2026, 5, 1), 200, "<div>new</div>")], pages.schema)
    pages.unionByName(changed).write.parquet(f"{scratch}/result_pages.parquet")
    read_table(spark, root, "portals").write.parquet(f"{scratch}/portals.parquet")
    assert {(r.source, r.crawl_id, r.page_no, r.html_length) for r in jobs.empty_page_detection(spark, scratch).collect()} == want | {("olx", "c", 1, 14)}


def test_location_medians_are_values_near_the_middle(spark, data_root):
    root, values = f"{data_root}/sf0.01", {}
    for r in read_table(spark, root, "listing_records").collect():
        if r.location is not None and r.price_per_m2 is not None:
            values.setdefault(r.location, []).append(r.price_per_m2)
    got = {r.location: r for r in jobs.approx_location_median(spark, root).collect()}
    assert got.keys() == values.keys()
    for location, own in values.items():
        median = got[location].median_price_per_m2
        assert got[location].listings == len(own) and median in own
        assert min(sum(v <= median for v in own), sum(v >= median for v in own)) >= 0.45 * len(own)


def test_export_parts_are_the_lines_in_order(spark, data_root, scratch):
    lines = jobs.listings_csv_export(spark, f"{data_root}/sf0.001", f"{scratch}/export").orderBy("line_no").collect()
    parts = sorted(pathlib.Path(scratch, "export").glob("part-*"))
    assert "".join(p.read_text() for p in parts) == "".join(f"{r.line}\n" for r in lines)
    assert [r.line_no for r in lines] == list(range(len(lines)))
