"""Finding the same flat under different links: same-day twins, clusters and relisting chains.

Two listings show the same flat when, on one run date, they agree on
location, price and area and their titles match ignoring case and
surrounding white space. Such listings share a *fingerprint*. No step pairs
up all members of a fingerprint: clusters link every member to the group's
smallest member only: a star spans the same component as the clique.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatscope.functions import text
from flatscope.operators.components import connected_components


def title_key(title: Column) -> Column:
    return F.lower(text.ustrip(title))


def fingerprinted(records: DataFrame) -> DataFrame:
    """Rows that can be matched, with their (run_date, location, price, m2, title key) fingerprint."""
    ok = (F.col("url").isNotNull() & F.col("location").isNotNull() & F.col("price").isNotNull()
          & F.col("m2").isNotNull() & F.col("title").isNotNull())
    return records.filter(ok).select(
        "source", "url", "run_date", "location", "price", "m2", title_key(F.col("title")).alias("tkey"))


FINGERPRINT = ["run_date", "location", "price", "m2", "tkey"]


def cross_portal_twins(records: DataFrame, first: str = "olx", second: str = "ot") -> DataFrame:
    """Distinct (run_date, olx_url, ot_url) pairs of one flat shown on both portals the same day.

    Each side is reduced to distinct (fingerprint, url) before the equi-join,
    so repeats never multiply the pairs; the pairs themselves are the result.
    """
    fp = fingerprinted(records)
    a = fp.filter(F.col("source") == first).select(*FINGERPRINT, F.col("url").alias("olx_url")).distinct()
    b = fp.filter(F.col("source") == second).select(*FINGERPRINT, F.col("url").alias("ot_url")).distinct()
    return a.join(b, FINGERPRINT).select("run_date", "olx_url", "ot_url").distinct()


def _node(source: Column, url: Column) -> Column:
    """A node id ordered by url, then source: the component's name is its smallest node."""
    return F.struct(url.alias("url"), source.alias("source"))


def star_edges(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges): every (source, url) node, and an edge from each fingerprint member to the group's minimum."""
    fp = fingerprinted(records)
    nodes = records.filter(F.col("url").isNotNull()).select(_node(F.col("source"), F.col("url")).alias("v")).distinct()
    members = fp.select(*FINGERPRINT, _node(F.col("source"), F.col("url")).alias("v")).distinct()
    # The hub is a grouped min (combined map-side), joined back to the
    # members: a fingerprint shared by very many rows is never one task's list.
    hubs = members.groupBy(*FINGERPRINT).agg(F.min("v").alias("hub"))
    edges = (members.join(hubs, FINGERPRINT).filter(F.col("v") != F.col("hub"))
             .select(F.col("v").alias("a"), F.col("hub").alias("b")).distinct())
    return nodes, edges


def same_flat_clusters(records: DataFrame) -> DataFrame:
    """Per (source, url): the smallest url of its cluster of same-flat links, and the cluster's size."""
    nodes, edges = star_edges(records)
    tied = connected_components(edges)
    labels = (nodes.join(tied.withColumnRenamed("node", "v"), "v", "left")
              .select("v", F.coalesce(F.col("component"), F.col("v")).alias("label")))
    size = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (labels.join(size, "label")
            .select(F.col("v.source").alias("source"), F.col("v.url").alias("url"),
                    F.col("label.url").alias("cluster_url"), "cluster_size"))


def relisted_offer_chains(records: DataFrame, max_gap_days: int = 30) -> DataFrame:
    """Chains of links of one flat on one portal that follow each other in time.

    A flat on a portal is identified by (location, m2, title key). Its links
    are ordered by first sighting; a link that first appears no more than
    ``max_gap_days`` after the latest sighting of the links before it
    continues the chain (a relisting, or a parallel copy of the same offer);
    a longer gap starts a new chain. One row per chain: the portal, the flat identity,
    the first link, the number of links, first and last sighting, days on
    which any of the links was live and the span from first to last sighting.
    The offer history is first reduced to one row per link, so each flat's
    window holds one row per link, not per sighting.
    """
    ok = (F.col("url").isNotNull() & F.col("location").isNotNull() & F.col("m2").isNotNull()
          & F.col("title").isNotNull())
    links = (records.filter(ok)
             .groupBy("source", "location", "m2", title_key(F.col("title")).alias("tkey"), "url")
             .agg(F.min("run_date").alias("first_seen"), F.max("run_date").alias("last_seen"),
                  F.collect_set("run_date").alias("days")))
    flat = ["source", "location", "m2", "tkey"]
    w = Window.partitionBy(*flat).orderBy("first_seen", "url")
    prev_last = F.max("last_seen").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = (links.withColumn("prev_last", prev_last)
              .withColumn("new_chain", F.col("prev_last").isNull()
                          | (F.datediff("first_seen", "prev_last") > max_gap_days)))
    chained = starts.withColumn("chain_no", F.sum(F.col("new_chain").cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    # One row per chain and day first: a day on which several links were live counts once.
    days = (chained.select(*flat, "chain_no", "url", "first_seen", F.explode("days").alias("day"))
            .groupBy(*flat, "chain_no", "day")
            .agg(F.min(F.struct("first_seen", "url")).alias("first"),
                 F.count(F.when(F.col("day") == F.col("first_seen"), 1)).alias("new_links")))
    return (days.groupBy(*flat, "chain_no")
            .agg(F.min("first")["url"].alias("first_url"), F.sum("new_links").alias("links"),
                 F.min("day").alias("first_seen"), F.max("day").alias("last_seen"),
                 F.count(F.lit(1)).alias("days_listed"))
            .withColumn("span_days", F.datediff("last_seen", "first_seen") + 1)
            .select("source", "location", "m2", F.col("tkey").alias("title_key"), "first_url", "links",
                    "first_seen", "last_seen", "days_listed", "span_days"))


# Expected-result SQL (DuckDB, over the stored tables as views) of the twin
# pairs, used to test them.
CROSS_PORTAL_TWINS_SQL = r"""
WITH fp AS (
  SELECT source, url, run_date, location, price, m2,
         lower(regexp_replace(title, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS tkey
  FROM listing_records
  WHERE url IS NOT NULL AND location IS NOT NULL AND price IS NOT NULL AND m2 IS NOT NULL AND title IS NOT NULL)
SELECT DISTINCT a.run_date, a.url AS olx_url, b.url AS ot_url
FROM fp a JOIN fp b ON a.run_date = b.run_date AND a.location = b.location AND a.price = b.price
                   AND a.m2 = b.m2 AND a.tkey = b.tkey
WHERE a.source = 'olx' AND b.source = 'ot'
"""


def portal_overlap_by_location(records: DataFrame, first: str = "olx", second: str = "ot") -> DataFrame:
    """Per run date and location: distinct links on each portal and the share of first-portal links
    that have a same-day twin on the second portal, which the reports count twice.

    Built from the twin pairs (already reduced to distinct links) and distinct
    (run_date, location, link) rows, all joined and aggregated by key.
    """
    fp = fingerprinted(records)
    links = (records.filter("url IS NOT NULL AND location IS NOT NULL")
             .select("run_date", "location", "source", "url").distinct())
    per_portal = links.groupBy("run_date", "location").agg(
        F.count(F.when(F.col("source") == first, 1)).alias("olx_links"),
        F.count(F.when(F.col("source") == second, 1)).alias("ot_links"))
    a = fp.filter(F.col("source") == first).select(*FINGERPRINT, F.col("url").alias("olx_url")).distinct()
    b = fp.filter(F.col("source") == second).select(*FINGERPRINT).distinct()
    twinned = (a.join(b, FINGERPRINT, "left_semi").select("run_date", "location", "olx_url").distinct()
               .groupBy("run_date", "location").agg(F.count(F.lit(1)).alias("olx_links_with_twin")))
    return (per_portal.join(twinned, ["run_date", "location"], "left")
            .select("run_date", "location", "olx_links", "ot_links",
                    F.coalesce(F.col("olx_links_with_twin"), F.lit(0)).alias("olx_links_with_twin"))
            .withColumn("overlap_share", F.try_divide(F.col("olx_links_with_twin").cast("double"),
                                                      F.col("olx_links").cast("double"))))


def time_on_market_by_location(records: DataFrame, max_gap_days: int = 30) -> DataFrame:
    """Per location and portal: flats (relisting chains), exact median and upper quartile of the days
    from first to last sighting, and the mean number of days listed."""
    from flatscope.operators.analytics import exact_quantiles

    chains = relisted_offer_chains(records, max_gap_days).withColumn(
        "group", F.concat_ws("\u0001", "source", "location"))
    spans = exact_quantiles(chains, "group", "span_days", {"median_span_days": 0.5, "p75_span_days": 0.75})
    means = chains.groupBy("group", "source", "location").agg(F.avg("days_listed").alias("mean_days_listed"))
    return (means.join(spans, "group")
            .select("source", "location", F.col("listings").alias("flats"),
                    F.col("median_span_days").cast("int").alias("median_span_days"),
                    F.col("p75_span_days").cast("int").alias("p75_span_days"), "mean_days_listed"))


def _strip_title_sql() -> str:
    from flatscope.operators.cards import _strip_sql

    return f"lower({_strip_sql('title')})"


PORTAL_OVERLAP_BY_LOCATION_SQL = f"""
WITH fp AS (
  SELECT source, url, run_date, location, price, m2, {_strip_title_sql()} AS tkey
  FROM listing_records
  WHERE url IS NOT NULL AND location IS NOT NULL AND price IS NOT NULL AND m2 IS NOT NULL AND title IS NOT NULL),
links AS (SELECT DISTINCT run_date, location, source, url FROM listing_records
          WHERE url IS NOT NULL AND location IS NOT NULL),
pp AS (SELECT run_date, location, count(*) FILTER (WHERE source = 'olx') AS olx_links,
              count(*) FILTER (WHERE source = 'ot') AS ot_links FROM links GROUP BY 1, 2),
a AS (SELECT DISTINCT run_date, location, price, m2, tkey, url FROM fp WHERE source = 'olx'),
b AS (SELECT DISTINCT run_date, location, price, m2, tkey FROM fp WHERE source = 'ot'),
tw AS (SELECT a.run_date, a.location, count(DISTINCT a.url) AS n FROM a
       WHERE EXISTS (SELECT 1 FROM b WHERE b.run_date = a.run_date AND b.location = a.location
                     AND b.price = a.price AND b.m2 = a.m2 AND b.tkey = a.tkey)
       GROUP BY 1, 2)
SELECT pp.run_date, pp.location, pp.olx_links, pp.ot_links, coalesce(tw.n, 0) AS olx_links_with_twin,
       CASE WHEN pp.olx_links = 0 THEN NULL ELSE coalesce(tw.n, 0) / pp.olx_links END AS overlap_share
FROM pp LEFT JOIN tw USING (run_date, location)
"""

TIME_ON_MARKET_BY_LOCATION_SQL = f"""
WITH l AS (
  SELECT source, location, m2, {_strip_title_sql()} AS tkey, url, min(run_date) AS f, max(run_date) AS la,
         list(DISTINCT run_date) AS d
  FROM listing_records
  WHERE url IS NOT NULL AND location IS NOT NULL AND m2 IS NOT NULL AND title IS NOT NULL
  GROUP BY 1, 2, 3, 4, 5),
w AS (SELECT *, max(la) OVER (PARTITION BY source, location, m2, tkey ORDER BY f, url
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_last FROM l),
s AS (SELECT *, CASE WHEN prev_last IS NULL OR date_diff('day', prev_last, f) > 30 THEN 1 ELSE 0 END AS new_chain
      FROM w),
c AS (SELECT *, sum(new_chain) OVER (PARTITION BY source, location, m2, tkey ORDER BY f, url
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS chain_no FROM s),
ch AS (SELECT source, location, m2, tkey, chain_no, min(f) AS first_seen, max(la) AS last_seen,
              len(list_distinct(flatten(list(d)))) AS days_listed FROM c GROUP BY source, location, m2, tkey, chain_no),
sp AS (SELECT source, location, date_diff('day', first_seen, last_seen) + 1 AS span, days_listed FROM ch),
r AS (SELECT *, row_number() OVER (PARTITION BY source, location ORDER BY span) AS rn,
             count(*) OVER (PARTITION BY source, location) AS n FROM sp)
SELECT source, location, max(n) AS flats,
       CAST(min(span) FILTER (WHERE rn = greatest(ceil(0.5 * n), 1)) AS INTEGER) AS median_span_days,
       CAST(min(span) FILTER (WHERE rn = greatest(ceil(0.75 * n), 1)) AS INTEGER) AS p75_span_days,
       avg(days_listed) AS mean_days_listed
FROM r GROUP BY source, location
"""
