"""Quartiles from weekly sketches against the ranks of the sorted values."""

import datetime as dt
import random

from flatscope.operators import periods


def test_rank_error_is_within_one_percent_for_every_period(spark):
    rng = random.Random(5)
    monday = dt.date(2026, 3, 2)
    rows = [("a", monday + dt.timedelta(days=rng.randrange(35)), rng.choice([rng.gauss(9000, 2000), 8000.0])) for _ in range(40_000)]
    rows += [("b", monday + dt.timedelta(days=d), 5000.0 + d) for d in (6, 7, 20)] + [(None, monday, 1.0), ("c", monday, None)]
    got = periods.period_quartiles(periods.week_sketches(spark.createDataFrame(rows, "location string, run_date date, price_per_m2 double"))).collect()
    weeks = {}
    for location, day, price in rows:
        if location and price:
            weeks.setdefault(location, {}).setdefault(day - dt.timedelta(days=day.weekday()), []).append(price)
    assert {(r.location, r.from_week, r.to_week) for r in got} == {(x, a, b) for x, w in weeks.items() for a in w for b in w if a <= b}
    for r in got:
        values = [v for week, some in weeks[r.location].items() if r.from_week <= week <= r.to_week for v in some]
        n = len(values)
        assert r.listings == n and r.q25 <= r.q50 <= r.q75
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert q in values
            assert sum(v <= q for v in values) >= (p - 0.01) * n and sum(v >= q for v in values) >= (1 - p - 0.01) * n
