"""Tasks hold a few pages at a time, however many Spark puts in one batch. The pages are made up for the tests."""

import datetime as dt

import pyarrow as pa
import pytest

from flatscope.operators import extract, templates
from flatscope.sinks import page_archive
from flatscope.sources.tables import load_portals, read_table

CONFIG = {s: ("div.c", "h4", None, None, None, None, None, "a.p") for s in ("olx", "ot")}
PAGE = '<div class="c"><h4>Flat</h4></div>' + "ł" * 50_000


def _batch(source):
    n = 60
    return pa.RecordBatch.from_pydict({
        "source": [source] * n, "crawl_id": ["c"] * n, "page_no": pa.array(range(n), pa.int32()),
        "fetched_at": pa.array([dt.datetime(2026, 5, 1)] * n, pa.timestamp("us", tz="UTC")), "html": [PAGE] * n})


def _pieces(rows, source):
    return [piece.num_rows for piece in rows([_batch(source)])]


@pytest.mark.parametrize("source", ["ot", "olx"])
def test_pages_are_parsed_in_pieces(source):
    pieces = _pieces(extract._parsed_rows(CONFIG, with_cards=True), source)
    assert sum(pieces) == 120 and max(pieces) <= 10


def test_page_outlines_come_in_pieces():
    pieces = _pieces(extract._parsed_rows(CONFIG, with_cards=False), "ot")
    assert sum(pieces) == 60 and max(pieces) <= 5


def test_cards_are_read_in_pieces():
    pieces = _pieces(extract._card_rows(CONFIG, with_html=False), "ot")
    assert sum(pieces) == 60 and max(pieces) <= 5


def test_archived_pages_are_handed_on_in_pieces():
    fields = {"WARC-Date": "2026-05-01T00:00:00Z", "Page-Source": "ot", "Page-Crawl": "c", "Page-Number": "1", "Page-URL": "u"}
    response = f"HTTP/1.1 200 {page_archive.END}{PAGE}".encode()
    head = "".join(f"\r\n{name}: {value}" for name, value in (fields | {"Content-Length": len(response)}).items())
    file = f"WARC/1.1{head}{page_archive.END}".encode() + response + page_archive.END.encode()
    pieces = [piece.num_rows for piece in page_archive._pages(iter([file * 60, b"", file]))]
    assert sum(pieces) == 61 and max(pieces) <= 20


@pytest.mark.parametrize("rows", [
    lambda pages, portals: extract.parse_pages(pages, portals), lambda pages, portals: templates.page_marks(pages)])
def test_pages_never_reach_python_in_arrow_batches(spark, data_root, rows):
    """An Arrow batch holds up to 10,000 pages, some hundred MB; a plain function gets 100."""
    root = f"{data_root}/sf0.001"
    found = rows(read_table(spark, root, "result_pages"), load_portals(spark, root))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" in plan and "MapInArrow" not in plan
