"""Cards, fields, links and pager labels out of stored result pages.

Parsing HTML is the one step no built-in expression can do, so a Python
function turns each page into the rows of its cards (or one outline row).
Only a page's source and HTML enter Python. Spark hands a plain function 100 rows at a
time, an Arrow batch up to 10,000: some hundred MB of pages in every task. No
HTML leaves Python unless the card markup is asked for.
Everything before (filters on portal, status and page) and after (cleaning,
joins, dedup) stays in native Spark.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatscope.functions import html as html_reader
from flatscope.functions.batches import slices
from flatscope.sources.tables import Portal

PAGE_KEY = ["source", "crawl_id", "page_no", "fetched_at"]
FIELD_COLUMNS = ["title", "price_text", "location_text", "date_text", "area_text"]

CARD_SCHEMA = (
    "source string, crawl_id string, page_no int, fetched_at timestamp, card_pos int, "
    "title string, price_text string, location_text string, date_text string, area_text string, "
    "href string"
)
CARD_HTML_SCHEMA = (
    "source string, crawl_id string, page_no int, fetched_at timestamp, card_pos int, card_html string"
)


def _selector_config(portals: dict[str, Portal]) -> dict[str, tuple]:
    return {
        p.source: (p.card_selector, p.title_selector, p.price_selector, p.location_selector,
                   p.date_selector, p.area_selector, p.link_selector, p.pager_selector)
        for p in portals.values() if p.can_extract
    }


def extractable(pages: DataFrame, portals: dict[str, Portal]) -> DataFrame:
    """Pages of enabled portals that have a card selector (pushed down to the scan)."""
    return pages.filter(F.col("source").isin(list(_selector_config(portals))))


def _card_rows(config, with_html: bool, single_card: bool = False):
    """Rows of cards of each input page; with ``single_card`` each input is one card's markup."""
    html_at = len(PAGE_KEY) + single_card

    def run(batches):
        readers = {}
        for batch in slices(batches, html_at):
            cols = {name: batch.column(name).to_pylist() for name in batch.schema.names}
            out = {k: [] for k in ("source", "crawl_id", "page_no", "fetched_at", "card_pos")}
            extra = {k: [] for k in (("card_html",) if with_html else (*FIELD_COLUMNS, "href"))}
            for i, page in enumerate(cols["html"]):
                source = cols["source"][i]
                if source not in config or page is None:
                    continue
                reader = readers.get(source)
                if reader is None:
                    reader = readers[source] = html_reader.CardReader(*config[source])
                root = html_reader.parse(page)
                found = reader.cards(root)
                if single_card:
                    found = [(cols["card_pos"][i], card) for card in found[:1]]
                else:
                    found = list(enumerate(found))
                for pos, card in found:
                    out["source"].append(source)
                    out["crawl_id"].append(cols["crawl_id"][i])
                    out["page_no"].append(cols["page_no"][i])
                    out["fetched_at"].append(cols["fetched_at"][i])
                    out["card_pos"].append(pos)
                    if with_html:
                        extra["card_html"].append(html_reader.serialize(card))
                    else:
                        for name, value in zip(FIELD_COLUMNS, reader.fields_of(card)):
                            extra[name].append(value)
                        extra["href"].append(reader.href_of(card))
            yield pa.RecordBatch.from_pydict({**out, **extra}, schema=_arrow_schema(with_html))
    return run


def _arrow_schema(with_html: bool) -> pa.Schema:
    fields = [("source", pa.string()), ("crawl_id", pa.string()), ("page_no", pa.int32()),
              ("fetched_at", pa.timestamp("us", tz="UTC")), ("card_pos", pa.int32())]
    if with_html:
        fields.append(("card_html", pa.string()))
    else:
        fields += [(c, pa.string()) for c in (*FIELD_COLUMNS, "href")]
    return pa.schema(fields)


def _page_rows(pages: DataFrame, rows, schema: str) -> DataFrame:
    """The rows that ``rows`` gives for each page, after the page's own key columns."""
    kind = T.StructType.fromDDL(schema)
    found = T.StructType([field for field in kind if field.name not in PAGE_KEY])

    def of_page(source, html):
        page = pa.RecordBatch.from_pydict(
            {"source": [source], "crawl_id": [None], "page_no": [None], "fetched_at": [None], "html": [html]},
            pa.schema([*list(_arrow_schema(False))[:len(PAGE_KEY)], ("html", pa.string())]))
        return [tuple(row[name] for name in found.names) for piece in rows([page]) for row in piece.to_pylist()]

    read = F.udf(of_page, T.ArrayType(found))
    return pages.select(*PAGE_KEY, F.inline(read("source", "html"))).select(*kind.names)


def explode_cards(pages: DataFrame, portals: dict[str, Portal]) -> DataFrame:
    """One row per offer card of each page, in document order (card_pos from 0), with its markup."""
    config = _selector_config(portals)
    return (extractable(pages, portals).select(*PAGE_KEY, "html")
            .mapInArrow(_card_rows(config, with_html=True), CARD_HTML_SCHEMA))


def extract_cards(pages: DataFrame, portals: dict[str, Portal]) -> DataFrame:
    """One row per offer card with its field texts and link, read in one pass over each page.

    A missing element gives null, an empty one ''. The first portal prints
    its date inside the location text, so its date_text is null.
    """
    config = _selector_config(portals)
    return (extractable(pages, portals).select(*PAGE_KEY, "html")
            .mapInArrow(_card_rows(config, with_html=False), CARD_SCHEMA))


def extract_cards_from_markup(card_rows: DataFrame, portals: dict[str, Portal]) -> DataFrame:
    """The same fields read from card markup (``explode_cards`` output) instead of whole pages."""
    config = _selector_config(portals)
    return (card_rows.select(*PAGE_KEY, "card_pos", F.col("card_html").alias("html"))
            .mapInArrow(_card_rows(config, with_html=False, single_card=True), CARD_SCHEMA))


PARSED_SCHEMA = (
    "source string, crawl_id string, page_no int, fetched_at timestamp, card_pos int, "
    "title string, price_text string, location_text string, date_text string, area_text string, "
    "href string, labels array<string>, cards int, html_length int"
)


def _parsed_rows(config, with_cards: bool):
    """Each page once: its card rows (card_pos set), if wanted, and one outline row (card_pos null)."""
    schema = pa.schema(
        [("source", pa.string()), ("crawl_id", pa.string()), ("page_no", pa.int32()),
         ("fetched_at", pa.timestamp("us", tz="UTC")), ("card_pos", pa.int32())]
        + [(c, pa.string()) for c in (*FIELD_COLUMNS, "href")]
        + [("labels", pa.list_(pa.string())), ("cards", pa.int32()), ("html_length", pa.int32())])

    def run(batches):
        readers = {}
        for batch in slices(batches, len(PAGE_KEY)):
            cols = {name: batch.column(name).to_pylist() for name in batch.schema.names}
            out = {f.name: [] for f in schema}

            def emit(i, pos, fields, href, labels, n, length):
                for k in ("source", "crawl_id", "page_no", "fetched_at"):
                    out[k].append(cols[k][i])
                out["card_pos"].append(pos)
                for name, value in zip(FIELD_COLUMNS, fields):
                    out[name].append(value)
                out["href"].append(href)
                out["labels"].append(labels)
                out["cards"].append(n)
                out["html_length"].append(length)

            for i, page in enumerate(cols["html"]):
                source = cols["source"][i]
                reader = readers.get(source)
                if reader is None and source in config:
                    reader = readers[source] = html_reader.CardReader(*config[source])
                length = None if page is None else len(page)
                if reader is None or page is None:
                    emit(i, None, [None] * len(FIELD_COLUMNS), None, [], 0, length)
                    continue
                root = html_reader.parse(page)
                found = reader.cards(root)
                for pos, card in enumerate(found if with_cards else []):
                    emit(i, pos, reader.fields_of(card), reader.href_of(card), None, None, None)
                emit(i, None, [None] * len(FIELD_COLUMNS), None, reader.pager_labels(root), len(found), length)
            yield pa.RecordBatch.from_pydict(out, schema=schema)
    return run


def parse_pages(pages: DataFrame, portals: dict[str, Portal], with_cards: bool = True) -> DataFrame:
    """Parse each page once into its card rows and one outline row.

    Card rows have card_pos set and carry the field texts and link; the
    outline row (card_pos null) carries the pager labels, the card count and
    the HTML length. Pages of portals without a card reader get an empty
    outline. Without ``with_cards`` there are only outline rows.
    """
    config = _selector_config(portals)
    return _page_rows(pages, _parsed_rows(config, with_cards), PARSED_SCHEMA)


def card_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("card_pos").isNotNull()).select(
        *PAGE_KEY, "card_pos", *FIELD_COLUMNS, "href")


def outline_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("card_pos").isNull()).select(*PAGE_KEY, "labels", "cards", "html_length")


def page_outline(pages: DataFrame, portals: dict[str, Portal]) -> DataFrame:
    """One row per page: its pager labels (stripped, document order), card count and HTML length."""
    return outline_rows(parse_pages(pages, portals, with_cards=False))
