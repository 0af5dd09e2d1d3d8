"""Reports, orderings, sketches and exact quantiles against brute force on built rows."""

import math
import random


from flatscope.operators import analytics, ordering, reports

SCHEMA = ("record_id bigint, run_date date, source string, location string, price double, m2 double, "
          "price_per_m2 double, date_text string, title string, url string")


def _records(spark, n=400, seed=7):
    rnd = random.Random(seed)
    import datetime as dt
    rows = []
    for i in range(n):
        loc = rnd.choice(["A", "B", "C", None]) if i % 50 else None
        price = float(rnd.randint(100, 900) * 1000) if i % 37 else None
        m2 = float(rnd.choice([15.1, 30.0, 48.5, 48.5, 120.0])) if i % 41 else None
        ppm2 = price / m2 if price is not None and m2 is not None else None
        rows.append((i, dt.date(2026, 5, 1 + i % 3), rnd.choice(["olx", "ot"]), loc, price, m2, ppm2,
                     f' {i % 5} "maja"' if i % 7 else None, f"t{i % 9}", f"u{i % 60}" if i % 43 else None))
    rows.append(rows[5][:0] + (9999,) + rows[5][1:])  # a repeated delivery
    return spark.createDataFrame(rows, SCHEMA), rows


def test_grouped_report_order(spark):
    df, _ = _records(spark)
    got = reports.avg_price_per_m2(df).collect()
    keys = [(r.avg_price_per_m2 is not None, r.avg_price_per_m2 or 0, r.location or "") for r in got]
    assert keys == sorted(keys)
    counts = reports.offer_count(df).collect()
    assert sum(r.offer_count for r in counts) == df.count()
    assert [r.offer_count for r in counts] == sorted((r.offer_count for r in counts), reverse=True)


def test_top_k_ties_and_nulls(spark):
    df, rows = _records(spark)
    largest = reports.top_largest(df).collect()
    smallest = reports.top_smallest(df).collect()
    assert len(largest) == 5 and all(r.m2 == 120.0 for r in largest)
    assert smallest[0].m2 is None
    def tie(r):
        return tuple((v is not None, v) for v in (r.url, r.location, r.price, r.date_text, r.title))
    assert [tie(r) for r in largest] == sorted(tie(r) for r in largest)


def test_empty_input_gives_null_stats_row(spark):
    df, _ = _records(spark)
    empty = df.limit(0)
    assert [tuple(r) for r in reports.listing_stats(empty).collect()] == [(None, None)]
    assert reports.avg_price(empty).count() == 0


def test_median_and_deciles_within_rank_bounds(spark):
    df, rows = _records(spark)
    values = sorted(r[6] for r in rows if r[6] is not None)
    n = len(values)
    def within(v, p, eps):
        le = sum(x <= v for x in values)
        ge = sum(x >= v for x in values)
        return v in values and le >= (p - eps) * n and ge >= (1 - p - eps) * n
    median = reports.approx_median_unit_price(df).first()[0]
    assert within(median, 0.5, 0.05)
    for r in analytics.approx_unit_price_deciles(df).collect():
        assert within(r.value, r.p, 0.01)


def test_exact_quartiles_match_brute_force(spark):
    df, rows = _records(spark, n=2000, seed=3)
    got = {r.location: r for r in analytics.location_price_quartiles(df.repartition(7)).collect()}
    groups = {}
    for r in rows:
        if r[3] is not None and r[6] is not None:
            groups.setdefault(r[3], []).append(r[6])
    assert set(got) == set(groups)
    for loc, vals in groups.items():
        vals.sort()
        for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            want = vals[max(math.ceil(p * len(vals)), 1) - 1]
            assert getattr(got[loc], name) == want
        assert got[loc].listings == len(vals)


def test_sequence_numbers_follow_the_sort(spark):
    df, _ = _records(spark)
    got = ordering.sort_by_unit_price(df.repartition(5)).orderBy("seq").collect()
    assert [r.seq for r in got] == list(range(1, len(got) + 1))
    keys = [((r.price_per_m2 is not None), r.price_per_m2 or 0) for r in got]
    assert keys == sorted(keys)


def test_export_lines_quote_text_and_keep_numbers_bare(spark):
    df = spark.createDataFrame([("Wyrwin, Oak", 12000000.0, 40.0, 300000.0, ' 1 "maja"', None, "u")],
                               "location string, price double, m2 double, price_per_m2 double, date_text string, "
                               "title string, url string")
    lines = [r.line for r in ordering.export_lines(df).orderBy("line_no").collect()]
    assert lines[0] == '"Location","Price","m2","p/m2","Date","Text","hl"'
    assert lines[1] == '"Wyrwin, Oak",1.2E7,40.0,300000.0," 1 ""maja""","","u"'


def test_profile_counts(spark):
    df, rows = _records(spark)
    prof = {r.column_name: r for r in reports.profile_listings(df).collect()}
    assert prof["record_id"].position == 1 and prof["run_date"].data_type == "date"
    assert prof["url"].non_null == sum(r[9] is not None for r in rows)
    assert all(r.row_count == len(rows) for r in prof.values())


def test_approx_distinct_within_ten_percent(spark):
    df, rows = _records(spark, n=3000, seed=11)
    got = analytics.approx_distinct_offers(df).collect()
    for r in got:
        exact = len({x[9] for x in rows if x[9] is not None and x[2] == r.source and x[1] == r.run_date})
        assert abs(r.distinct_offers - exact) <= 0.1 * exact


def test_export_parts_are_in_line_order(spark, scratch):
    import os

    df, _ = _records(spark, n=600, seed=5)
    lines = ordering.export_lines(df.repartition(6))
    out = os.path.join(scratch, "export")
    ordering.write_export(lines, out)
    text = []
    for name in sorted(f for f in os.listdir(out) if f.startswith("part-")):
        with open(os.path.join(out, name), encoding="utf-8") as fh:
            text.extend(fh.read().splitlines())
    want = [r.line for r in lines.orderBy("line_no").collect()]
    assert text == want
    assert text[0].startswith('"Location"') and len(text) == df.count() + 1


def test_exact_stats_median_is_lower_discrete_median(spark):
    df, rows = _records(spark, n=900, seed=9)
    values = sorted(r[6] for r in rows if r[6] is not None)
    want = round(values[math.ceil(0.5 * len(values)) - 1], 2)
    got = reports.listing_stats(df.repartition(4), exact=True).first()
    assert got.median_price_per_m2 == want
    assert reports.listing_stats(df.limit(0), exact=True).collect()[0].median_price_per_m2 is None


def test_union_sources_switches(spark):
    from flatscope.operators.cards import union_sources

    df, _ = _records(spark)
    olx, ot = df.filter("source = 'olx'"), df.filter("source = 'ot'")
    assert union_sources({"olx": olx, "ot": ot}).count() == df.count()
    assert union_sources({"olx": olx, "ot": ot}, {"ot": False}).count() == olx.count()
    assert union_sources({"olx": olx, "ot": None}).count() == olx.count()
    empty = union_sources({"olx": olx}, {"olx": False}, schema=SCHEMA)
    assert empty.count() == 0 and empty.columns == df.columns


def test_exact_stats_mean_matches_sketch_mode(spark):
    df, _ = _records(spark, n=700, seed=13)
    exact = reports.listing_stats(df, exact=True).first()
    approx = reports.listing_stats(df).first()
    assert exact.mean_price_per_m2 == approx.mean_price_per_m2
