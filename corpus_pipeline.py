"""From raw documents to training batches, stage by stage.

Low-quality and toxic documents go, repeated passages are cut, one document of
each group of near copies stays, and the rest is packed into batches. Each
stage takes (spark, docs, sf_dir) and its result is written as Parquet before
the next one reads it, so a lost executor costs no more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatscope.llm import lines, quality, simhash, toxicity
from flatscope.llm.jobs import GOOD_FROM, TOXIC_FROM, TOXIC_TERMS, packed, word_vocabulary
from flatscope.session import fresh_dir
from flatscope.sources.tables import table_path


def _only(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is in ``chosen``, with the columns of ``docs``."""
    return docs.join(chosen.select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model accepts."""
    labels = spark.read.parquet(table_path(sf_dir, "labels")).select("doc_id", F.col("quality").alias("good"))
    return quality.keep(docs, quality.train(docs, labels), GOOD_FROM)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity chain doesn't count as toxic."""
    chain = toxicity.train(docs, spark.read.parquet(table_path(sf_dir, "labels")), TOXIC_TERMS)
    return toxicity.keep(docs, chain, TOXIC_FROM)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, each without the passages that an earlier one has too."""
    cut = lines.remove_repeated_chunks(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies, and every row without an id.

    Rows that share an id are told apart by their texts: each counts in the
    group its own text belongs to, and one row of a group stays.
    """
    row = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    known = docs.filter("doc_id IS NOT NULL")
    groups = simhash.near_duplicates(known.select(row.alias("doc_id"), "text"), words=3, distance=3)
    first = groups.filter("doc_id = component_id").select("doc_id.*").distinct()
    same = Window.partitionBy(known["doc_id"], F.xxhash64(known["text"])).orderBy(known["doc_id"])
    chosen = known.join(first, (known["doc_id"] == first["doc_id"]) & (F.xxhash64(known["text"]) == first["text_hash"]), "left_semi")
    one = chosen.select(F.struct(*docs.columns).alias("kept"), F.row_number().over(same).alias("copy")).filter("copy = 1").select("kept.*")
    return one.unionByName(docs.filter("doc_id IS NULL"))


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's place in a training batch."""
    return packed(docs, word_vocabulary())


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("line_dedup", cut_repeated_passages),
    ("near_dedup", keep_one_of_near_copies),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; the result of each is kept in the shared work folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = fresh_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}_{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
