"""Streaming jobs on a small landing folder built here: late cards, repeats and restarts."""

import datetime as dt
import os

from flatscope.sources.tables import CRAWL_RUNS_SCHEMA, OFFER_CARDS_SCHEMA, PORTALS_SCHEMA

T0 = dt.datetime(2026, 5, 1, 8, 0, 0)


def _root(spark, base):
    root = os.path.join(base, "tables")
    spark.createDataFrame(
        [("olx", "A", "https://a.example", "/f/", "page", "div.c", "h4", "p.p", "p.l", None, "span.a", "a.l", "a.p", True),
         ("ot", "B", "https://b.example", "/f/", "strona", "div.d", "h2", "div.p", "p.l", "div.d span", "p.a", "a.l",
          "a.p", True)], PORTALS_SCHEMA).write.parquet(os.path.join(root, "portals.parquet"))
    spark.createDataFrame(
        [("c1", "ot", dt.date(2026, 5, 1), 1, " Success ", "cards", T0, T0, "u"),
         ("c2", "ot", dt.date(2026, 5, 3), 1, "success", "cards", T0, T0, "u"),
         ("c9", "ot", dt.date(2026, 5, 3), 1, "failed", "cards", T0, None, "u")],
        CRAWL_RUNS_SCHEMA).write.parquet(os.path.join(root, "crawl_runs.parquet"))
    return root


def _card(card_id, crawl, scraped_h, ingested_h, price, href="https://b.example/x"):
    # Card texts made up for the test.
    return (card_id, "ot", crawl, 1, 0, "Flat", f"{price} zł", "Wyrwin, Oak", "dziś", "50 m2", href,
            T0 + dt.timedelta(hours=scraped_h), T0 + dt.timedelta(hours=ingested_h))


def _land(spark, landing, i, rows):
    spark.createDataFrame(rows, OFFER_CARDS_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, f"{i:04d}"))


def test_price_drops_emit_only_what_a_card_changes():
    import pandas as pd

    from flatscope.streaming.keyed import price_drops_of_link

    class State:  # stands in for Spark's group state
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    state = State()

    def arrive(*cards):
        frame = pd.DataFrame(cards, columns=["scraped_us", "card_id", "price"])
        rows = [r for out in price_drops_of_link(("olx", "u"), [frame], state) for r in out.itertuples()]
        return [(r.card_id, None if pd.isna(r.old_price) else r.old_price, r.new_price) for r in rows]

    assert arrive((1, 1, 100.0), (3, 3, 90.0), (5, 5, 80.0)) == [(3, 100.0, 90.0), (5, 90.0, 80.0)]
    assert arrive((4, 4, 70.0)) == [(4, 90.0, 70.0), (5, None, 80.0)]  # late: takes back the alert after it
    assert arrive((4, 4, 70.0)) == []
    assert arrive((6, 6, 85.0)) == []


def test_one_call_finds_the_price_drops_of_many_links():
    import pandas as pd

    from flatscope.streaming.keyed import SavedLink, price_drops_of_group

    state = SavedLink(None)

    def arrive(*cards):
        frame = pd.DataFrame(cards, columns=["url", "scraped_us", "card_id", "price"]).assign(source="ot")
        return [(r.url, r.card_id, r.new_price) for out in price_drops_of_group((7,), [frame], state) for r in out.itertuples()]

    assert arrive(("u", 1, 1, 100.0), ("v", 1, 2, 90.0), ("u", 2, 3, 80.0)) == [("u", 3, 80.0)]
    assert arrive(("v", 2, 4, 70.0), ("u", 3, 5, 60.0)) == [("v", 4, 70.0), ("u", 5, 60.0)]
