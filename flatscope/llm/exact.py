"""Exact duplicates by sorting the contents, with DataFrame functions only.

Texts are range-partitioned by splitters that Spark samples and sorted inside
each partition, which spills to disk where needed, so equal texts become
neighbours; neighbours are compared in full. The splitters are the leading
bytes and a hash of the texts, which keeps them small whatever the texts hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatscope.session import work_dir

LEADING = 16


def unchanged(text: Column) -> Column:
    return text


def exact_duplicates(documents: DataFrame, normalise=unchanged, keep: str = "smallest", tasks: int | None = None) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal if ``normalise`` makes them the same bytes; null counts as
    empty, so null and empty texts form one group. ``keep_id`` is the smallest
    or largest doc_id of the group, as ``keep`` says, and ``group_size`` its
    number of rows. Rows that repeat a doc_id are counted each. Only doc_id and
    text are read; an empty table gives no rows.

    The copies of a text that are more than one of ``tasks`` tasks should sort (by default
    the session's shuffle partitions) are dealt to several runs of that size. The
    heads of these runs, at most twice as many as tasks, are then compared in full as well and joined.
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    spark = documents.sparkSession
    work_dir(spark)
    tasks = tasks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce(normalise(F.col("text")), F.lit(""))
    rows = documents.select("doc_id", text.alias("text")).withColumn("hash", F.xxhash64("text"))
    by_hash = rows.groupBy("hash").agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("text") + 16).alias("bytes")).checkpoint()
    total = by_hash.agg(F.sum("bytes")).first()[0] or 0
    pieces = F.ceil(F.col("bytes") * tasks / F.lit(max(total, 1)))
    common = by_hash.select("hash", pieces.alias("pieces")).filter("n > 1 AND pieces > 1")
    has_common = not common.isEmpty()
    run = ["lead", "hash", "piece"]
    dealt = (rows.join(F.broadcast(common), "hash", "left")
             .withColumn("lead", F.substring("text", 1, LEADING))
             .withColumn("piece", F.coalesce(F.pmod(F.xxhash64("doc_id"), F.col("pieces")), F.lit(0)))
             .repartitionByRange(*run))
    # Equal neighbours of the sorted partitions; the range partitioning above already serves this window.
    neighbours = Window.partitionBy(*run, "text")
    runs = dealt.select("doc_id", "hash", F.sha2("text", 256).alias("text_sha256"), best("doc_id").over(neighbours).alias("head"),
                        F.count(F.lit(1)).over(neighbours).alias("size"), F.col("pieces").isNotNull().alias("is_common"))
    if not has_common:
        return _decided(runs, F.col("head"), F.col("size"))
    runs = runs.checkpoint()
    heads = runs.filter("is_common").select("hash", "text_sha256", "head", "size").distinct()
    equal = Window.partitionBy("text")
    joined = (rows.withColumnRenamed("doc_id", "head").join(F.broadcast(heads), ["hash", "head"])
              .filter(F.sha2("text", 256) == F.col("text_sha256")).select("head", "size", "text", "text_sha256").distinct()
              .select("head", "text_sha256", best("head").over(equal).alias("keep"), F.sum("size").over(equal).alias("all")))
    return _decided(runs.join(F.broadcast(joined), ["head", "text_sha256"], "left"),
                    F.coalesce("keep", "head"), F.coalesce("all", "size"))


def _decided(runs: DataFrame, keep_id: Column, size: Column) -> DataFrame:
    return runs.select("doc_id", keep_id.alias("keep_id"), size.cast("long").alias("group_size"),
                       (F.col("doc_id") == keep_id).alias("kept"), "text_sha256")


# Expected-result SQL (DuckDB) of the duplicates of unchanged texts with the largest id kept, used to test them.
EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
