"""Reading the stored crawl tables under their declared schemas, and page files kept as HTML."""

from flatscope.sources.page_files import read_page_files

from flatscope.sources.tables import (
    CRAWL_RUNS_SCHEMA,
    LISTING_SCHEMA,
    OFFER_CARDS_SCHEMA,
    PORTALS_SCHEMA,
    RESULT_PAGES_SCHEMA,
    Portal,
    load_listing_records,
    load_portals,
    read_table,
    scan_result_pages,
)

__all__ = [
    "CRAWL_RUNS_SCHEMA",
    "LISTING_SCHEMA",
    "OFFER_CARDS_SCHEMA",
    "PORTALS_SCHEMA",
    "RESULT_PAGES_SCHEMA",
    "Portal",
    "load_listing_records",
    "load_portals",
    "read_page_files",
    "read_table",
    "scan_result_pages",
]
