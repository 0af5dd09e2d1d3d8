"""Grouping pages by their markup, whatever their texts.

Pages with the same marks (element names and class tokens) are one layout.
Layouts are alike if they share at least ``ALIKE`` of the marks that either
has. Likely pairs are found by locality-sensitive hashing: layouts that agree
in a band of minimum hashes. Within a band each layout is compared only with
the first one and its neighbour in an order that differs from band to band, so
many versions of one layout cost a line of comparisons, not all pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatscope.functions import html
from flatscope.operators.components import connected_components
from flatscope.session import work_dir

ALIKE = 0.8
# Layouts that are just alike agree in at least one band but for 1 case in 4,600.
BANDS, BAND_HASHES = 16, 4

PAGE = ["source", "crawl_id", "page_no", "fetched_at"]


def page_marks(pages: DataFrame) -> DataFrame:
    """The key of each page and its sorted ``marks``; a page without HTML has none."""
    marked = F.udf(lambda page: html.marks(page or ""), "array<string>")
    return pages.select(*PAGE, marked("html").alias("marks"))


def alike_layouts(layouts: DataFrame) -> DataFrame:
    """Links (a, b) between layouts that are alike, enough of them to connect each group of alike ones.

    ``layouts`` has distinct ``layout`` ids and their ``marks``.
    """

    def least(seed: int):
        return F.array_min(F.transform("marks", lambda m: F.xxhash64(F.lit(seed), m)))

    bands = F.array(*[F.xxhash64(F.lit(band), *[least(band * BAND_HASHES + i) for i in range(BAND_HASHES)]) for band in range(BANDS)])
    order = Window.partitionBy("band").orderBy(F.xxhash64("band", "layout"), "layout")
    listed = layouts.filter(F.size("marks") > 0).select("layout", F.explode(bands).alias("band"))
    near = F.array(F.lag("layout").over(order), F.first("layout").over(order))
    pairs = (listed.select(F.col("layout").alias("a"), near.alias("near")).select("a", F.explode("near").alias("b")).filter("a <> b")
             .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    one, other = (layouts.select(F.col("layout").alias(x), F.col("marks").alias(f"marks_{x}")) for x in "ab")
    shared = F.size(F.array_intersect("marks_a", "marks_b"))
    return pairs.join(one, "a").join(other, "b").filter(shared >= ALIKE * F.size(F.array_union("marks_a", "marks_b"))).select("a", "b")


def page_template_groups(pages: DataFrame) -> DataFrame:
    """Each page with the template it belongs to and the first time that template was fetched.

    ``pages`` has one row per fetch. Alike pages are joined transitively.
    """
    work_dir(pages.sparkSession)
    marked = page_marks(pages).withColumn("layout", F.sha2(F.array_join("marks", "\n"), 256)).checkpoint()
    layouts = marked.groupBy("layout").agg(F.first("marks").alias("marks"), F.min("fetched_at").alias("since"))
    named = (layouts.join(connected_components(alike_layouts(layouts)).withColumnRenamed("node", "layout"), "layout", "left")
             .select("layout", F.coalesce("component", "layout").alias("template_id"), "since"))
    since = named.groupBy("template_id").agg(F.min("since").alias("template_since"))
    return (marked.select(*PAGE, "layout").join(named.join(since, "template_id").drop("since"), "layout")
            .select(*PAGE, "template_id", "template_since"))
