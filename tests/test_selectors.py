"""Selectors learned from known cards, on pages made up for the test."""

import datetime as dt

from flatscope.plans.relearned import cards_with_learned_selectors
from flatscope.sources.tables import Portal

AT = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
PAGE = "source string, crawl_id string, page_no int, fetched_at timestamp, html string"
KNOWN = ("source string, crawl_id string, page_no int, fetched_at timestamp, card_pos int, title string, price_text string, "
         "location_text string, date_text string, area_text string, href string")


def flats(page):
    return [(f"Flat {page}.{i}", f"{i + 3}00 000 zł", "Wyrwin, Oak", None if i == 2 else "dziś", "50 m²", f"/d/{page}/{i}?a&amp;b") for i in range(5)]


def markup(page):
    """Cards between other elements of the same tags; the date is a nested element without a class."""
    cards = "".join(f'<div class="q7 k2"><a class="k9" href="{href}"><b>{title}</b></a><p class="k3">{price}</p><p class="k4">{place}</p>'
                    + (f'<div class="k5"><i>new</i><u>{date}</u></div>' if date else "") + f'<p class="k6 wide">{area}</p><p class="k6">2 rooms</p></div>'
                    for title, price, place, date, area, href in flats(page))
    return f'<script>"<div class=\'k2\'>"</script><div class="top"><b>Offers</b></div><div class="list">{cards}</div><div class="q7">More</div>'


def test_cards_are_found_with_selectors_learned_from_one_page(spark, scratch):
    pages = spark.createDataFrame([("a", "c1", n, AT, markup(n)) for n in range(4)] + [("b", "c2", 1, AT, markup(9))], PAGE)
    known = spark.createDataFrame([("a", "c1", 0, AT, i, *flat) for i, flat in enumerate(flats(0))], KNOWN)
    portals = {s: Portal(s, s, None, None, None, "div.old", "h4", None, None, None, None, "a.old", None, True) for s in "ab"}
    got = sorted(tuple(r)[2:] for r in cards_with_learned_selectors(spark, pages, known, {"a": portals["a"]}, f"{scratch}/selectors").collect())
    assert [(r[0], *r[2:]) for r in got] == [(n, i, *flat) for n in range(4) for i, flat in enumerate(flats(n))]
    saved = spark.read.parquet(f"{scratch}/selectors").first()
    assert (saved.card_selector, saved.price_selector, saved.date_selector) == ("div.k2", "p.k3", "u")
