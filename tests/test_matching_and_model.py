"""Clusters against a brute-force union-find, twins, chains and the unit-price model."""

import datetime as dt
import statistics

from pyspark.sql import functions as F

from flatscope.operators import matching, model
from flatscope.sources.tables import load_listing_records

SCHEMA = ("record_id bigint, run_date date, source string, location string, price double, m2 double, "
          "price_per_m2 double, date_text string, title string, url string")


def _row(i, day, source, url, title="Flat", price=500000.0, m2=50.0, location="Wyrwin, Oak"):
    return (i, dt.date(2026, 5, day), source, location, price, m2, None if price is None else price / m2,
            "d", title, url)


def test_clusters_follow_matches_transitively(spark):
    # Listings made up for the test.
    rows = [
        _row(1, 1, "olx", "a1"), _row(2, 1, "ot", "b1", title="  FLAT "),   # a1 ~ b1 on day 1
        _row(3, 2, "ot", "b1"), _row(4, 2, "olx", "a2"),                    # b1 ~ a2 on day 2
        _row(5, 3, "olx", "a2"), _row(6, 3, "olx", "a3"),                   # a2 ~ a3 on day 3
        _row(7, 1, "olx", "c1", price=1.0), _row(8, 2, "olx", "c1", price=None),
        _row(9, 1, "olx", None), _row(10, 1, "ot", "a1"),                   # same url on the other portal
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r.source, r.url): (r.cluster_url, r.cluster_size) for r in matching.same_flat_clusters(df).collect()}
    # brute force: link every pair sharing a fingerprint, then union-find
    parent = {}
    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    nodes = {(r[2], r[9]) for r in rows if r[9] is not None}
    for n in nodes:
        find(n)
    fps = {}
    for r in rows:
        if None in (r[9], r[3], r[4], r[5], r[8]):
            continue
        fps.setdefault((r[1], r[3], r[4], r[5], r[8].strip().lower()), set()).add((r[2], r[9]))
    for members in fps.values():
        members = sorted(members)
        for m in members[1:]:
            parent[find(m)] = find(members[0])
    comps = {}
    for n in nodes:
        comps.setdefault(find(n), []).append(n)
    want = {}
    for members in comps.values():
        head = min(members, key=lambda n: (n[1], n[0]))
        for n in members:
            want[n] = (head[1], len(members))
    assert got == want
    assert got[("olx", "a3")] == ("a1", 5)


def test_twins_pair_each_day_once(spark):
    rows = [_row(1, 1, "olx", "a1"), _row(2, 1, "olx", "a1"), _row(3, 1, "ot", "b1", title="flat"),
            _row(4, 2, "ot", "b1"), _row(5, 1, "ot", "b2", m2=51.0)]
    got = [tuple(r) for r in matching.cross_portal_twins(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert got == [(dt.date(2026, 5, 1), "a1", "b1")]


def test_relisting_chains(spark):
    rows = [_row(1, 1, "olx", "a1"), _row(2, 2, "olx", "a1"), _row(3, 10, "olx", "a2"),
            _row(4, 1, "olx", "z", title="Other")]
    chains = {r.first_url: r for r in matching.relisted_offer_chains(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert chains["a1"].links == 2 and chains["a1"].days_listed == 3 and chains["a1"].span_days == 10
    assert chains["z"].links == 1


def test_model_beats_location_mean(spark, data_root):
    records = load_listing_records(spark, f"{data_root}/sf0.1")
    pred = model.unit_price_model(records)
    cut = F.lit(model.TRAIN_UNTIL).cast("date")
    train = records.filter((F.col("run_date") < cut) & F.col("location").isNotNull() & F.col("m2").isNotNull()
                           & F.col("price_per_m2").isNotNull())
    overall = train.agg(F.avg("price_per_m2")).first()[0]
    loc_mean = train.groupBy("location").agg(F.avg("price_per_m2").alias("base"))
    scored = (records.filter(F.col("run_date") >= cut).join(pred, "record_id")
              .join(loc_mean, "location", "left").filter(F.col("price_per_m2").isNotNull()))
    rows = scored.select("price_per_m2", "predicted_price_per_m2", "base").collect()
    assert rows
    assert all(r.predicted_price_per_m2 > 0 for r in rows)
    ours = statistics.median(abs(r.predicted_price_per_m2 / r.price_per_m2 - 1) for r in rows)
    base = statistics.median(abs((r.base or overall) / r.price_per_m2 - 1) for r in rows)
    assert ours <= base
