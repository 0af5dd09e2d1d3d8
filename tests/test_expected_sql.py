"""Every job that has expected-result SQL gives the rows that DuckDB computes from the same tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from flatscope import jobs
from flatscope.operators import analytics, cards, history, knowledge, matching, offers, ordering, quality, reports
from flatscope.plans import arrivals, restatements
from flatscope.sinks import card_csv
from flatscope.sources import tables

MODULES = [analytics, arrivals, cards, history, knowledge, matching, offers, ordering, quality, reports, restatements, tables]
SQL = {name.removesuffix("_SQL").lower(): getattr(module, name)
       for module in MODULES for name in dir(module) if name.endswith("_SQL") and not name.startswith("_")}
CASES = {name: sql for name, sql in SQL.items() if hasattr(jobs, name)} | {"raw_cards_csv": card_csv.RAW_CARDS_SQL}


def _plain(value):
    return value.astimezone(dt.timezone.utc).replace(tzinfo=None) if isinstance(value, dt.datetime) and value.tzinfo else value


def _sorted(rows):
    """Rows by their exact values first, then by their floating-point ones."""
    rows = [tuple(map(_plain, row)) for row in rows]
    return sorted(rows, key=lambda row: ([repr(v) for v in row if not isinstance(v, float)],
                                         [round(v, 4) for v in row if isinstance(v, float)]))


def _equal(a, b, rounded):
    if isinstance(a, float) and isinstance(b, float):
        # A mean that lies on half a cent may be rounded either way.
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=0.0101 if rounded else 1e-12)
    return a == b


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_sql(spark, data_root, name):
    root = f"{data_root}/sf0.001"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in tables.TABLE_SCHEMAS:
        con.execute(f"CREATE VIEW {table} AS FROM read_parquet('{os.path.join(root, table)}.parquet')")
    want = _sorted(con.execute(CASES[name]).fetchall())
    got = _sorted(getattr(jobs, name)(spark, root).collect())
    assert len(got) == len(want)
    rounded = "round(" in CASES[name].lower()
    for a, b in zip(got, want):
        assert len(a) == len(b) and all(_equal(x, y, rounded and round(y, 2) == y if isinstance(y, float) else False)
                                        for x, y in zip(a, b)), (a, b)
