"""Choosing the labelled rows that a classifier learns from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The row's fold: CRC-32 of the id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string")) % folds


def training_rows(labels: DataFrame, most: int) -> DataFrame:
    """At most ``most`` labelled rows, spread evenly over the ids by a hash and the same on every run."""
    return labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def with_texts(documents: DataFrame, chosen: DataFrame) -> DataFrame:
    """The chosen rows with their texts. The chosen rows are few by construction, so they are sent to every task."""
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
