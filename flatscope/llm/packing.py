"""Training batches of documents of similar length, with as little padding as possible.

Documents of one bucket are padded to the bucket's length. Dynamic programming
over the histogram of all lengths finds the bucket lengths that need the least
padding in total; within each bucket, batches are filled up to a token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatscope.operators.ordering import with_sequence

BUCKETS = 24
TOKEN_BUDGET = 65_536


def word_count(text: Column) -> Column:
    """Runs of characters other than white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0))


def best_buckets(length: np.ndarray, rows: np.ndarray, tokens: np.ndarray, buckets: int) -> list[int]:
    """The at most ``buckets`` lengths, of the given rising ones, that pad the fewest tokens.

    ``rows`` and ``tokens`` are the number and total tokens of the documents
    of each length step; every document goes to the smallest bucket it fits in.
    """
    n = np.concatenate([[0], np.cumsum(rows)]).astype(float)
    t = np.concatenate([[0], np.cumsum(tokens)]).astype(float)
    least = np.full(len(length) + 1, np.inf)
    least[0] = 0.0
    cuts = []
    for _ in range(min(buckets, len(length))):
        padded, cut = np.full_like(least, np.inf), np.zeros(len(least), int)
        padded[0] = 0.0
        for end in range(1, len(least)):
            cost = least[:end] + length[end - 1] * (n[end] - n[:end]) - (t[end] - t[:end])
            cut[end] = int(cost.argmin())
            padded[end] = cost[cut[end]]
        least = padded
        cuts.append(cut)
    ends, end = [], len(length)
    for cut in reversed(cuts):
        if end:
            ends.append(int(length[end - 1]))
            end = cut[end]
    return sorted(ends)


def pack(documents: DataFrame, tokens: Column | None = None, buckets: int = BUCKETS, budget: int = TOKEN_BUDGET) -> DataFrame:
    """doc_id, n_tokens, bucket_length, batch_id and place for every row of ``documents``.

    ``tokens`` is the number of tokens of a row, by default the words of its
    text; null counts as 0. Rows of a batch share a bucket and are padded to
    ``bucket_length``; a batch holds as many as fit the budget, and a document
    longer than the budget is a batch of its own. No row is cut or left out.
    Only the last batch of a bucket can have room left. Rows are mixed within
    a bucket by a hash of the id. An empty table gives no rows.

    The driver sees the histogram only. Lengths are rounded up to seven
    leading binary digits there, so it has at most 64 entries for each
    doubling of the longest text.
    """
    counted = documents.select("doc_id", F.coalesce(word_count(F.col("text")) if tokens is None else tokens, F.lit(0))
                               .cast("long").alias("n_tokens"))
    digits = F.greatest(F.length(F.bin("n_tokens")) - 7, F.lit(0))
    unit = F.pow(F.lit(2), digits).cast("long")
    counted = counted.withColumn("step", F.greatest(F.ceil(F.col("n_tokens") / unit) * unit, F.lit(1)).cast("long")).checkpoint()
    histogram = sorted(counted.groupBy("step").agg(F.count(F.lit(1)).alias("n"), F.sum("n_tokens").alias("t")).collect())
    step, rows, total = (np.array([r[i] for r in histogram], np.int64) for i in range(3))
    lengths = best_buckets(step, rows, total, buckets) or [1]
    # For each bucket: its first row in the order below, the rows of a batch, and its first batch.
    held = np.bincount(np.searchsorted(lengths, step), rows, len(lengths)).astype(int)
    room = np.maximum(1, budget // np.array(lengths))
    first_row = np.concatenate([[0], np.cumsum(held)[:-1]])
    first_batch = np.concatenate([[0], np.cumsum(-(-held // room))[:-1]])
    of_bucket = lambda values: F.element_at(F.array(*[F.lit(int(v)).cast("long") for v in values]), F.col("bucket") + 1)
    bucket = sum((F.when(F.col("step") > length, 1).otherwise(0) for length in lengths), F.lit(0))
    placed = with_sequence(counted.withColumn("bucket", bucket), [F.col("bucket"), F.xxhash64("doc_id"), F.col("doc_id")], "seq", 0)
    index = F.col("seq") - of_bucket(first_row)
    return placed.select("doc_id", "n_tokens", of_bucket(lengths).alias("bucket_length"),
                         (of_bucket(first_batch) + F.floor(index / of_bucket(room))).alias("batch_id"),
                         F.pmod(index, of_bucket(room)).cast("int").alias("place"))
