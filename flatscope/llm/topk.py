"""Exact nearest vectors by inner product with a bit-sliced index.

Components are quantised to integers, and the index keeps one bitmap for each
binary digit of each component, with one bit for each vector. A query adds the
bitmaps of its components, shifted by its own digits, in bitmap arithmetic.
The digits of all scores are then bitmaps too, and the best vectors are
selected from the highest digit down, without computing a score for any other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatscope.session import work_dir

BLOCK = 65_536  # vectors that are searched at once
QUERIES = 256


def quantised(embedding: Column, scale: int = 256) -> Column:
    """floor(scale * x) of every component; null if the vector or a component is null or not finite."""
    usable = embedding.isNotNull() & F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def bit_slices(vectors: np.ndarray, low: int, digits: int) -> np.ndarray:
    """Bitmaps [component, digit, word] of the vectors' components less ``low``; 64 vectors to a word."""
    n, d = vectors.shape
    raised = np.zeros((d, -(-n // 64) * 64), np.uint64)
    raised[:, :n] = (vectors - low).T
    bits = ((raised[:, None, :] >> np.arange(digits, dtype=np.uint64)[None, :, None]) & np.uint64(1)).astype(np.uint8)
    return np.packbits(bits, axis=2, bitorder="little").view(np.uint64)


def _sum_slices(slices: np.ndarray, opposite: np.ndarray, query: np.ndarray) -> list[np.ndarray]:
    """Digits of the sum of |q| * u over the components, with the opposite of u where q is negative.

    Three bitmaps of one digit are replaced by their sum digit and a carry to
    the next one until every digit has one bitmap.
    """
    columns: list[list[np.ndarray]] = [[] for _ in range(80)]
    for component, weight in enumerate(query.tolist()):
        source, weight, shift = (slices if weight > 0 else opposite)[component], abs(weight), 0
        while weight:
            if weight & 1:
                for digit, bitmap in enumerate(source):
                    columns[shift + digit].append(bitmap)
            weight >>= 1
            shift += 1
    found = []
    for at, column in enumerate(columns):
        while len(column) > 2:
            a, b, c = column.pop(), column.pop(), column.pop()
            either = a ^ b
            column.append(either ^ c)
            columns[at + 1].append((a & b) | (either & c))
        if len(column) == 2:
            a, b = column
            columns[at + 1].append(a & b)
            column = [a ^ b]
        found.append(column[0] if column else None)
    return found


def _positions(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def top_rows(slices: list[np.ndarray], rows: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest sums among the bitmap ``rows``; equal sums go to the smaller id."""
    sure, open_rows = np.zeros_like(rows), rows
    for bitmap in reversed(slices):
        if bitmap is None:
            continue
        higher = open_rows & bitmap
        n = int(np.bitwise_count(sure | higher).sum())
        if n > k:
            open_rows = higher
        else:
            sure |= higher
            open_rows = open_rows & ~bitmap
            if n == k:
                return _positions(sure)
    # What is still open has equal sums in every digit.
    chosen, tied = _positions(sure), _positions(open_rows)
    missing = k - len(chosen)
    if len(tied) > missing:
        tied = tied[np.argsort(ids[tied], kind="stable")[:missing]]
    return np.concatenate([chosen, tied])


def sums_at(slices: list[np.ndarray], at: np.ndarray) -> np.ndarray:
    """The sums at the given positions, put together from their digits."""
    word, bit = at // 64, (at % 64).astype(np.uint64)
    return sum((((bitmap[word] >> bit) & np.uint64(1)).astype(np.int64) << digit
                for digit, bitmap in enumerate(slices) if bitmap is not None), np.zeros(len(at), np.int64))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """query_id, rank (from 1), vec_id and score: the k vectors with the highest inner product for each query.

    Both tables have vec_id and embedding. Components count as
    floor(scale * x). A query is not compared with vectors of its own id nor
    with vectors of another length; equal scores are ranked by the smaller
    vec_id. Vectors that are null, or hold a null or non-finite component, and
    rows without an id take no part. Fewer than k candidates are all returned.
    A query id with several vectors is asked once, with the first of them in
    array order; rows of ``vectors`` that share an id are candidates each.

    Blocks of vectors meet blocks of queries in a join on their numbers, so no
    side has to fit into a task or be sent to all of them.
    """
    work_dir(vectors.sparkSession)
    ready = lambda df: (df.select("vec_id", quantised(F.col("embedding"), scale).alias("q")).filter("vec_id IS NOT NULL AND size(q) > 0")
                        .withColumn("dims", F.size("q")))
    rows = ready(vectors)
    asked = ready(queries).groupBy("vec_id").agg(F.min("q").alias("q")).withColumn("dims", F.size("q"))
    span = rows.agg(F.count(F.lit(1)), F.min(F.array_min("q")), F.max(F.array_max("q"))).first()
    n, low, high = span[0], span[1] or 0, span[2] or 0
    digits = max(1, int(high - low).bit_length())
    n_blocks = max(1, -(-n // BLOCK))
    n_groups = max(1, -(-asked.count() // QUERIES))

    def indexed(batches):
        for batch in batches:
            dims = batch.column("dims").to_numpy()
            for d in np.unique(dims):
                part = batch.filter(pa.array(dims == d))
                flat = part.column("q").flatten().to_numpy().reshape(-1, d)
                slices = bit_slices(flat, low, digits)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(d)], pa.int32()), pa.array([part.column("vec_id").cast(pa.int64()).to_numpy().tobytes()], pa.binary()),
                     pa.array([slices.tobytes()], pa.binary())],
                    ["dims", "ids", "slices"])

    index = rows.mapInArrow(indexed, "dims int, ids binary, slices binary")
    # Each piece of the index goes to one block; each block meets each group of queries once.
    index = (index.withColumn("block", F.pmod(F.xxhash64("ids"), F.lit(n_blocks)).cast("int"))
             .withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1)))))
    asked = (asked.withColumn("group", F.pmod(F.xxhash64("vec_id"), F.lit(n_groups)).cast("int"))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))))

    def searched(left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        if left.num_rows and right.num_rows:
            d = left["dims"][0].as_py()
            ids = [np.frombuffer(x, np.int64) for x in left["ids"].to_pylist()]
            words = [-(-len(x) // 64) for x in ids]
            spread_ids = np.concatenate([np.pad(x, (0, 64 * w - len(x))) for x, w in zip(ids, words)])
            taken = np.concatenate([np.arange(64 * w) < len(x) for x, w in zip(ids, words)])
            slices = np.concatenate([np.frombuffer(s, np.uint64).reshape(d, digits, w)
                                     for s, w in zip(left["slices"].to_pylist(), words)], axis=2)
            opposite = ~slices
            for query_id, q in zip(right["vec_id"].to_pylist(), right["q"].to_pylist()):
                q = np.array(q, np.int64)
                rows = np.packbits(taken & (spread_ids != query_id), bitorder="little").view(np.uint64)
                sums = _sum_slices(slices, opposite, q)
                at = top_rows(sums, rows, spread_ids, k)
                # Back from the raised components, and from the opposites where q is negative.
                scores = sums_at(sums, at) + low * int(q.sum()) + (2**digits - 1) * int(q[q < 0].sum())
                out += zip([query_id] * len(at), spread_ids[at].tolist(), scores.tolist())
        return pa.table({"query_id": pa.array([x[0] for x in out], pa.int64()), "vec_id": pa.array([x[1] for x in out], pa.int64()),
                         "score": pa.array([x[2] for x in out], pa.int64())})

    keys = ["dims", "block", "group"]
    best = (index.groupBy(*keys).cogroup(asked.select(*keys, "vec_id", "q").groupBy(*keys))
            .applyInArrow(searched, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
