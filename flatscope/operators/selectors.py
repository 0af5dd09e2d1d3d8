"""Selectors learned from pages whose cards are known.

When a portal renames its markup classes, its configured selectors find nothing. The
texts of some cards are usually known from elsewhere, so the elements that hold
them can be found on the new pages, and with them selectors that give exactly these
texts. All selectors tried are read by the page reader of ``functions.html``.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatscope.functions import html as html_reader
from flatscope.sources.tables import Portal

TRAINING_PAGES = 20  # for each portal; what one task learns from
FIELDS = [*html_reader.CardReader.FIELDS, "href"]
LEARNED = ["card_selector", "title_selector", "price_selector", "location_selector", "date_selector", "area_selector", "link_selector"]


def _names(node: html_reader.Node) -> list[str]:
    """Selectors that match the element: by one class, by the whole class attribute, or by its tag alone."""
    classes = node.classes()
    exact = [f'{node.tag}[class="{node.attrs["class"]}"]'] if len(classes) > 1 and '"' not in node.attrs["class"] else []
    return [*(f"{node.tag}.{c}" for c in classes), *exact, node.tag]


def _elements(node: html_reader.Node) -> list[html_reader.Node]:
    return [n for n in html_reader.find_all(node, (None, (), None)) if not n.raw]


def _usable(selector: str) -> bool:
    try:
        return bool(html_reader.parse_selector(selector))
    except ValueError:
        return False


def _value(node: html_reader.Node | None, field: str) -> str | None:
    if field == "href":
        return html_reader.link_text(node)
    return None if node is None else html_reader.text_of(node).strip()


def learn_card_selector(pages: list[tuple[html_reader.Node, list[dict]]]) -> str | None:
    """The selector whose matches are the known cards of most pages, in order; of equal ones that with the least text around them."""
    right, around = defaultdict(int), defaultdict(int)
    for root, known in pages:
        found = defaultdict(list)
        for node in _elements(root):
            for name in _names(node):
                found[name].append(node)
        for name, nodes in found.items():
            if len(nodes) == len(known):
                texts = [html_reader.text_of(n) for n in nodes]
                right[name] += sum(all(card[f] in text for f in FIELDS[:-1] if card[f]) for card, text in zip(known, texts))
                around[name] += sum(map(len, texts))
    best = [name for name in right if right[name] and _usable(name)]
    return min(best, key=lambda name: (-right[name], around[name], "." not in name, name), default=None)


def learn_field_selector(cards: list[tuple[html_reader.Node, dict]], field: str) -> str | None:
    """The selector that gives the known value of most cards, a missing element counting as null.

    One step is tried before two (an element inside another), classes before tags.
    """
    tried = defaultdict(int)
    for card, known in cards:
        if known[field]:
            inside = [(card, [])]
            while inside:
                node, above = inside.pop()
                for child in node.children:
                    if isinstance(child, html_reader.Node) and not child.raw:
                        names = _names(child)
                        inside.append((child, names))
                        if _value(child, field) == known[field]:
                            for name in (*names, *(f"{outer} {name}" for outer in above for name in names)):
                                tried[name] += 1
    right = {}
    for name in filter(_usable, tried):
        steps = html_reader.parse_selector(name)
        right[name] = sum(_value(html_reader.find_first(card, steps), field) == known[field] for card, known in cards)
    return min(right, key=lambda name: (-right[name], len(html_reader.parse_selector(name)), "." not in name, name), default=None)


def learn_selectors(pages: DataFrame, known: DataFrame) -> DataFrame:
    """(source, card_selector, title_selector, ... link_selector): one row for each portal with known cards.

    ``pages``: status-200 pages (source, crawl_id, page_no, fetched_at, html).
    ``known``: all cards of some of them, with the page's key, card_pos, the field
    texts and href. A portal is learned in one task from ``TRAINING_PAGES`` pages at most.
    """
    key = ["source", "crawl_id", "page_no", "fetched_at"]
    by_page = known.groupBy(*key).agg(F.sort_array(F.collect_list(F.struct("card_pos", *FIELDS))).alias("cards"))
    spread = Window.partitionBy("source").orderBy(F.xxhash64("crawl_id", "page_no", "fetched_at"), "crawl_id", "page_no", "fetched_at")
    chosen = by_page.withColumn("n", F.row_number().over(spread)).filter(F.col("n") <= TRAINING_PAGES)

    def learned(table: pa.Table) -> pa.Table:
        pages = [(html_reader.parse(html), cards) for html, cards in zip(table["html"].to_pylist(), table["cards"].to_pylist())]
        card = learn_card_selector(pages)
        row = {"source": table["source"][0].as_py(), "card_selector": card}
        if card:
            step = html_reader.parse_selector(card)[-1]
            matched = [(root, html_reader.find_all(root, step), known) for root, known in pages]
            pairs = [pair for _, nodes, known in matched if len(nodes) == len(known) for pair in zip(nodes, known)]
            row |= {selector: learn_field_selector(pairs, field) for selector, field in zip(LEARNED[1:], FIELDS)}
        return pa.Table.from_pylist([row], pa.schema([(name, pa.string()) for name in ("source", *LEARNED)]))

    return (pages.join(chosen, key).select("source", "html", "cards").groupBy("source")
            .applyInArrow(learned, ", ".join(f"{name} string" for name in ("source", *LEARNED)))
            .filter("card_selector IS NOT NULL"))


def with_selectors(portals: dict[str, Portal], learned: DataFrame) -> dict[str, Portal]:
    """The portals that have learned selectors, with these in place of the configured ones; one row each."""
    found = {}
    for row in learned.collect():
        portal = portals[row.source]
        found[row.source] = Portal(**{**vars(portal), "pager_selector": None, **{name: row[name] for name in LEARNED}})
    return found
