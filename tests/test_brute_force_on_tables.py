"""Jobs without a SQL statement, checked against plain-Python brute force over a whole stored table."""

import math

import pytest

from flatscope import jobs
from flatscope.sources.tables import load_listing_records


def _records(spark, data_root, sf="sf0.01"):
    return [r.asDict() for r in load_listing_records(spark, f"{data_root}/{sf}").collect()]


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_same_flat_clusters_match_union_find(spark, data_root, sf):
    rows = _records(spark, data_root, sf)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        if r["url"] is not None:
            find((r["source"], r["url"]))
    groups = {}
    for r in rows:
        if None in (r["url"], r["location"], r["price"], r["m2"], r["title"]):
            continue
        key = (r["run_date"], r["location"], r["price"], r["m2"], r["title"].strip().lower())
        groups.setdefault(key, []).append((r["source"], r["url"]))
    for members in groups.values():
        for m in members[1:]:
            a, b = find(m), find(members[0])
            if a != b:
                parent[a] = b
    comps = {}
    for node in list(parent):
        comps.setdefault(find(node), []).append(node)
    want = {}
    for members in comps.values():
        head = min(members, key=lambda n: (n[1], n[0]))
        for n in members:
            want[n] = (head[1], len(members))
    got = {(r.source, r.url): (r.cluster_url, r.cluster_size) for r in jobs.same_flat_clusters(spark, f"{data_root}/{sf}").collect()}
    assert got == want
    assert any(size > 1 for _, size in got.values())


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_relisting_chains_match_python(spark, data_root, sf):
    rows = _records(spark, data_root, sf)
    links = {}
    for r in rows:
        if None in (r["url"], r["location"], r["m2"], r["title"]):
            continue
        key = (r["source"], r["location"], r["m2"], r["title"].strip().lower(), r["url"])
        first, last, days = links.get(key, (r["run_date"], r["run_date"], set()))
        days.add(r["run_date"])
        links[key] = (min(first, r["run_date"]), max(last, r["run_date"]), days)
    flats = {}
    for (src, loc, m2, tkey, url), (first, last, days) in links.items():
        flats.setdefault((src, loc, m2, tkey), []).append((first, url, last, days))
    want = set()
    for flat, items in flats.items():
        items.sort()
        chain, latest = None, None
        for first, url, last, days in items:
            if chain is None or (first - latest).days > 30:
                if chain:
                    want.add((*flat, chain[0], chain[1], chain[2], chain[3], len(chain[4])))
                chain = [url, 0, first, last, set()]
                latest = last
            chain[1] += 1
            chain[3] = max(chain[3], last)
            chain[4] |= days  # a day with several live links counts once
            latest = max(latest, last)
        want.add((*flat, chain[0], chain[1], chain[2], chain[3], len(chain[4])))
    got = {(r.source, r.location, r.m2, r.title_key, r.first_url, r.links, r.first_seen, r.last_seen, r.days_listed)
           for r in jobs.relisted_offer_chains(spark, f"{data_root}/{sf}").collect()}
    assert got == want


def test_underpriced_flags_match_means_of_location_and_size(spark, data_root):
    rows = [r for r in _records(spark, data_root)
            if r["location"] is not None and r["m2"] is not None and r["m2"] > 0
            and r["price_per_m2"] is not None and r["price_per_m2"] > 0]
    alike = {}
    for r in rows:
        for kind in ((r["location"],), (r["location"], r["m2"] // 10)):
            alike.setdefault(kind, []).append(r)

    def expected(r):
        near = alike[r["location"], r["m2"] // 10]
        group = near if len({x["run_date"] for x in near}) >= 2 else alike[r["location"],]
        return sum(x["price_per_m2"] for x in group) / len(group)

    want = {r["record_id"] for r in rows if r["price_per_m2"] / expected(r) < 0.7}
    got = {r.record_id: r for r in jobs.underpriced_listings(spark, f"{data_root}/sf0.01").collect()}
    assert set(got) == want
    assert all(math.isfinite(r.predicted_price_per_m2) and r.ratio < 0.7 for r in got.values())


def test_history_merge_order_and_repeats_do_not_matter(spark, data_root, scratch):
    import os
    import random

    from pyspark.sql import functions as F

    from flatscope.operators import history
    from flatscope.sinks.files import read_back

    records = load_listing_records(spark, f"{data_root}/sf0.1")
    days = sorted(r.run_date for r in records.select("run_date").distinct().collect())
    order = days[:]
    random.Random(4).shuffle(order)
    path = os.path.join(scratch, "history")
    for day in order + order[:3]:  # every day once in a shuffled order, then three days again
        history.merge_days_into_history(records.filter(F.col("run_date") == F.lit(day)), path)
    one_by_one = history.current_offers(read_back(spark, path))
    at_once = history.offer_history_upsert(records, os.path.join(scratch, "history_all"))
    assert one_by_one.exceptAll(at_once).count() == 0 and at_once.exceptAll(one_by_one).count() == 0
    assert one_by_one.count() == records.filter(F.col("url").isNotNull()).select("source", "url").distinct().count()
