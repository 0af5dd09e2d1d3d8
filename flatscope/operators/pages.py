"""Which stored result pages a crawl reads, and how complete the stored crawl is.

Two pagination rules, one per portal:

* counted pages (first portal): the last pager label N of the landing page
  announces the pages, and pages 1 .. N-1 are read (the last page never is);
* linked pages (second portal): page k is read while every page before it,
  from the landing page 0 on, is stored and shows the label two ahead.

Both are computed from the per-page outline (labels, card count) with joins
and aggregates; no crawl is gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatscope.sources.tables import Portal

WHOLE_NUMBER = r"^[0-9]+$"


def distinct_fetches(pages: DataFrame) -> DataFrame:
    """Page fetches once each: rows equal in (crawl_id, page_no, fetched_at) are copies."""
    return pages.dropDuplicates(["crawl_id", "page_no", "fetched_at"])


def ok_pages(pages: DataFrame) -> DataFrame:
    return pages.filter(F.col("http_status") == 200)


def latest_fetch(pages: DataFrame) -> DataFrame:
    """(crawl_id, page_no, fetched_at, url) of the latest fetch of each page in ``pages``."""
    return (pages.groupBy("crawl_id", "page_no")
            .agg(F.max_by("url", "fetched_at").alias("url"), F.max("fetched_at").alias("fetched_at")))


def _as_page_number(label):
    return F.when(label.rlike(WHOLE_NUMBER), label.try_cast("int"))


def announced_pages(landing_outline: DataFrame) -> DataFrame:
    """(crawl_id, n) with the landing page's last pager label read as a number, where that is above 1."""
    last = F.try_element_at(F.col("labels"), F.lit(-1))
    return landing_outline.select("crawl_id", _as_page_number(last).alias("n")).filter(F.col("n") > 1)


def read_counted_pages(outline: DataFrame, stored: DataFrame) -> DataFrame:
    """The rows of ``stored`` for pages 1 .. N-1 of each crawl, whatever number its landing page announces."""
    announced = (announced_pages(outline.filter(F.col("page_no") == 0))
                 .groupBy("crawl_id").agg(F.max("n").alias("n")))
    return (stored.join(announced, "crawl_id")
            .filter((F.col("page_no") >= 1) & (F.col("page_no") < F.col("n"))).select(*stored.columns))


def plan_counted_pages(landing_outline: DataFrame, portal: Portal) -> DataFrame:
    """Pages 1 .. N-1 of each crawl, N being the landing page's last pager label read as a number.

    ``landing_outline`` holds the outline of status-200 landing pages (page 0)
    of the portal. A missing pager or a last label that is not a number gives
    no pages; N of 1 gives none.
    """
    planned = (announced_pages(landing_outline)
               .select("crawl_id", F.explode(F.sequence(F.lit(1), F.col("n") - 1)).alias("page_no"))
               .distinct())
    prefix = f"{portal.base_url or ''}{portal.list_path or ''}?{portal.page_param or ''}="
    return planned.select("crawl_id", "page_no",
                          F.concat(F.lit(prefix), F.col("page_no").cast("string")).alias("url"))


def select_linked_pages(outline: DataFrame, fetches: DataFrame) -> DataFrame:
    """Stored pages reached along the pager chain of each crawl.

    ``outline``: page outlines of the portal's status-200 fetches.
    ``fetches``: the portal's distinct fetches, of the statuses that may be returned.
    A page j is good when it is stored with status 200 and shows label j+2.
    The chain stops at the smallest page number >= 0 that is not good; the
    kept pages are 1 .. stop, those stored are returned with the url of their
    latest fetch. The last of them may be stored with an error status only.
    """
    shows = F.array_contains(F.col("labels"), (F.col("page_no") + 2).cast("string"))
    good = outline.filter(shows).select("crawl_id", "page_no").distinct()
    crawls = fetches.select("crawl_id").distinct()
    # The first page that is not good is 0, or the page after some good page.
    candidates = (crawls.select("crawl_id", F.lit(0).alias("page_no"))
                  .unionByName(good.select("crawl_id", (F.col("page_no") + 1).alias("page_no"))))
    stop = (candidates.join(good, ["crawl_id", "page_no"], "left_anti")
            .groupBy("crawl_id").agg(F.min("page_no").alias("stop")))
    stored = latest_fetch(fetches)
    return (stored.join(stop, "crawl_id")
            .filter((F.col("page_no") >= 1) & (F.col("page_no") <= F.col("stop")))
            .select("crawl_id", "page_no", "url", "fetched_at"))


def crawl_page_coverage(fetches: DataFrame, raw_rows: DataFrame, landing_outline: DataFrame) -> DataFrame:
    """Per stored crawl: pages announced by the landing pager, stored, failed, missing, and repeated rows.

    ``fetches``: distinct fetches; ``raw_rows``: all stored rows (to count
    repeats); ``landing_outline``: outlines of status-200 landing pages.
    """
    numbers = F.filter(F.col("labels"), lambda x: x.rlike(WHOLE_NUMBER))
    declared = (landing_outline
                .select("crawl_id", F.array_max(F.transform(numbers, lambda x: x.try_cast("int"))).alias("d"))
                .groupBy("crawl_id").agg(F.max("d").alias("declared_pages")))
    per_page = fetches.groupBy("crawl_id", "page_no").agg(
        F.first("source").alias("source"),
        F.max((F.col("http_status") == 200).cast("int")).alias("has_ok"),
        F.max((F.col("http_status") != 200).cast("int")).alias("has_other"))
    per_crawl = (per_page.join(declared, "crawl_id", "left")
                 .groupBy("crawl_id")
                 .agg(F.first("source").alias("source"),
                      F.first("declared_pages").alias("declared_pages"),
                      F.count(F.when((F.col("page_no") >= 1) & (F.col("has_ok") == 1), 1)).alias("stored_pages"),
                      F.count(F.when((F.col("has_ok") == 0) & (F.col("has_other") == 1), 1)).alias("error_pages"),
                      F.count(F.when((F.col("has_ok") == 1) & (F.col("page_no") >= 1)
                                     & (F.col("page_no") <= F.col("declared_pages")), 1)).alias("__covered")))
    repeats = raw_rows.groupBy("crawl_id").agg(
        (F.count(F.lit(1)) - F.count_distinct("page_no", "fetched_at")).alias("repeated_rows"))
    missing = F.when(F.col("declared_pages").isNull(), F.lit(0)).otherwise(
        F.greatest(F.col("declared_pages") - F.col("__covered"), F.lit(0)))
    return (per_crawl.join(repeats, "crawl_id")
            .select("crawl_id", "source", F.col("declared_pages").cast("int"),
                    F.col("stored_pages").cast("bigint"), F.col("error_pages").cast("bigint"),
                    missing.cast("bigint").alias("missing_pages"), F.col("repeated_rows").cast("bigint")))
