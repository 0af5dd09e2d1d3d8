"""Corpus jobs over the tables of a data folder, each ``(spark, root)``.

``root`` holds ``documents``, ``labels``, ``embeddings``, ``pages`` and
``benchmark`` as Parquet. The jobs bind the operators of this package to these tables and
derive short digests from their results.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatscope.llm import bpe, contamination, exact, language, lines, packing, phrases, quality, simhash, topk, toxicity, url_rules
from flatscope.llm.labelled import fold
from flatscope.sources.tables import table_path

# Words that mark the two finer categories of toxic texts.
TOXIC_TERMS = {
    "insult": ["idiot", "moron", "stupid", "clown", "loser"],
    "contempt": ["pathetic", "worthless", "disgusting", "scum", "trash"],
}
TOXIC_FROM = 0.5
GOOD_FROM = 0.3
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def word_vocabulary(path: str | None = None) -> bpe.Vocabulary:
    """The vocabulary file at ``path``, by default the word vocabulary in the folder that TOKENIZER_DIR names."""
    return bpe.load(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def packed(documents: DataFrame, vocabulary: bpe.Vocabulary) -> DataFrame:
    """Training batches of ``documents``, whose lengths are counted in tokens of ``vocabulary``."""
    return packing.pack(bpe.count_tokens(documents, vocabulary), F.col("n_tokens"))


def sha256_hex(text: Column) -> Column:
    return F.sha2(text, 256)


def word_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document and of the words in it; a third of the documents is held out from training."""
    documents = _table(spark, root, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = language.train(documents, documents.filter(~held_out).select("doc_id", "lang"))
    return language.label_words(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it belongs to."""
    return simhash.near_duplicates(_table(spark, root, "documents"), words=3, distance=3)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    vectors = _table(spark, root, "embeddings")
    return topk.nearest(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability of each toxicity category for every document, and whether it counts as toxic."""
    documents = _table(spark, root, "documents")
    chain = toxicity.train(documents, _table(spark, root, "labels"), TOXIC_TERMS)
    return (toxicity.score(documents, chain).withColumnRenamed("toxic", "toxicity")
            .withColumn("toxic", F.col("toxicity") >= TOXIC_FROM))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document the copy that stays: of equal texts the one with the largest id."""
    return exact.exact_duplicates(_table(spark, root, "documents"), keep="largest")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; a fifth of the documents is held out from training."""
    documents = _table(spark, root, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    labels = _table(spark, root, "labels").filter(~held_out).select("doc_id", F.col("quality").alias("good"))
    return quality.score(documents, quality.train(documents, labels)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that an earlier document has too."""
    return lines.remove_repeated_chunks(_table(spark, root, "documents"))


def training_batches(spark: SparkSession, root: str) -> DataFrame:
    """Every document's batch: documents of similar length up to a token budget."""
    return packed(_table(spark, root, "documents"), word_vocabulary())


def token_digests(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Number of tokens of every document, and digests of its token ids and of the text decoded from them.

    ``vocabulary`` is the path of a vocabulary file; by default the word
    vocabulary in the folder that TOKENIZER_DIR names.
    """
    known = word_vocabulary(vocabulary)
    decoded = bpe.decode(bpe.encode(_table(spark, root, "documents"), known), known)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          sha256_hex(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
                          sha256_hex(F.col("text")).alias("decoded_sha256"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.apply_rules(_table(spark, root, "pages"), rules)


def bound_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words stand together more often than chance."""
    return phrases.collocations(_table(spark, root, "documents"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document stand in passages of the benchmark, and of which of its items."""
    shared = contamination.shared_passages(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    items = F.array_sort(F.col("items").cast("array<string>"))
    return shared.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         sha256_hex(F.array_join(items, ",")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
