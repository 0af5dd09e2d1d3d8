"""The table of current offers, merged day by day, on records made up for the tests."""

import datetime as dt
import pathlib
import random

from flatscope.operators import history

RECORD = "run_date date, source string, url string, price double, location string"
DAY = dt.date(2026, 5, 1)


def records(seed, days=6):
    rng = random.Random(seed)
    return [(DAY + dt.timedelta(days=d), rng.choice("ab"), rng.choice(["u1", "u2", "u3", "u4", None]), rng.choice([1.0, 2.0, 3.0, None]), rng.choice(["x", "y", None]))
            for d in range(days) for _ in range(5)]


def expected(rows):
    answer = []
    for source, url in {r[1:3] for r in rows if r[2]}:
        days = {}
        for day, s, u, price, location in rows:
            if (s, u) == (source, url):
                days.setdefault(day, []).append((price, location))
        prices = [min(p for p, _ in days[d] if p) for d in sorted(days) if any(p for p, _ in days[d])]
        places = [x for _, x in days[max(days)] if x]
        answer.append((source, url, min(days), max(days), prices[-1] if prices else None, min(places) if places else None,
                       sum(a != b for a, b in zip(prices, prices[1:]))))
    return sorted(answer, key=str)


def test_days_in_any_order_and_merged_again_give_the_same_table(spark, scratch):
    rows = records(1)
    df = spark.createDataFrame(rows, RECORD)
    for name, order in (("order", [0, 1, 2, 3, 4, 5]), ("mixed", [3, 1, 5, 5, 0, 2, 4, 3])):
        for d in order:
            history.merge_day(df.filter(f"run_date = DATE'{DAY + dt.timedelta(days=d)}'"), f"{scratch}/{name}")
        got = history.read_back(spark, f"{scratch}/{name}/current", history.CURRENT_SCHEMA).drop("bucket").collect()
        assert sorted((tuple(r) for r in got), key=str) == expected(rows)
    assert sorted((tuple(r) for r in history.offer_history_upsert(df, f"{scratch}/all").collect()), key=str) == expected(rows)


def test_a_new_day_reads_no_earlier_day(spark, scratch):
    rows = records(2)
    df = spark.createDataFrame(rows, RECORD)
    history.offer_history_upsert(df.filter("run_date < DATE'2026-05-06'"), scratch)
    for file in pathlib.Path(scratch, "days").glob("run_date=*/*.parquet"):
        file.write_bytes(b"not a table")
    history.merge_day(df.filter("run_date = DATE'2026-05-06'"), scratch)
    got = history.read_back(spark, f"{scratch}/current", history.CURRENT_SCHEMA).drop("bucket").collect()
    assert sorted((tuple(r) for r in got), key=str) == expected(rows)
