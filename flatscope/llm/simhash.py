"""Near duplicates by SimHash fingerprints.

A fingerprint is cut into 32 segments of two bits, and the number of set bits
of each segment makes a point in 32 dimensions. The Manhattan distance of two
points is never more than the number of bits in which the fingerprints differ,
so fingerprints that differ in few bits lie close together. Close points are
met on a grid: with a distance of at most d, they agree completely in d of 2d
groups of dimensions. Fingerprints that share such a cell are compared bit by bit.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatscope.llm.texts import slices
from flatscope.operators.components import connected_components
from flatscope.session import work_dir

SEED = 42
CELL_BLOCK = 512
_ODD_BITS = 0x5555555555555555


def shingle_hashes(text: str, words: int) -> list[int]:
    """XXH64 of every run of ``words`` words, ignoring the case of A-Z; of all words if there are fewer."""
    found = text.encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return []
    runs = zip(*(found[i:] for i in range(words))) if len(found) > words else [found]
    digest = xxhash.xxh64_intdigest
    return [digest(b" ".join(run), SEED) for run in runs]


def fingerprint(hashes: np.ndarray) -> int:
    """The bits that are set in over half of the hashes."""
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 100_000):
        part = hashes[at:at + 100_000]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(documents: DataFrame, words: int = 3) -> DataFrame:
    """(doc_id, bits) of every whole text, as a signed 64-bit number; 0 for a text without words."""

    def of(batches):
        for batch in slices(batches, 1):
            bits = [fingerprint(np.array(shingle_hashes(t or "", words), np.uint64)) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(bits, np.uint64).view(np.int64))], ["doc_id", "bits"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(of, f"doc_id {kind}, bits long")


def _tied(group: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that join, with as few as possible, what the close pairs of the group join."""
    x = np.unique(group)
    close = np.bitwise_count(x[:, None] ^ x[None, :]) <= distance
    label = np.arange(len(x))
    while True:
        least = np.where(close, label[None, :], len(x)).min(axis=1)
        if (least == label).all():
            return [(int(x[i]), int(x[k])) for i, k in enumerate(label) if i != k]
        label = least


def close_pairs(bits: DataFrame, distance: int = 3) -> DataFrame:
    """Links (a, b) that connect the distinct numbers of column ``bits`` as all pairs within ``distance`` bits would.

    Each cell gives just the links that tie together what its close pairs
    connect, so a large group of near copies gives about as many links as it
    has members; a link may skip the numbers between its ends. A crowded cell is cut into
    blocks, and every two blocks are compared by a task of their own.
    """
    if not distance:
        return bits.select(F.col("bits").alias("a"), F.col("bits").alias("b")).limit(0)
    # Set bits of each segment, side by side in one number.
    low, high = F.col("bits").bitwiseAND(F.lit(_ODD_BITS)), F.shiftrightunsigned("bits", 1).bitwiseAND(F.lit(_ODD_BITS))
    counts = low.bitwiseXOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))
    groups = [sum(3 << 2 * s for s in range(g, 32, 2 * distance)) for g in range(2 * distance)]
    masks = [sum(chosen) for chosen in combinations(groups, distance)]
    signed = lambda x: x - 2**64 if x >= 2**63 else x
    cells = F.array(*[F.struct(F.lit(i).alias("grid"), counts.bitwiseAND(F.lit(signed(m)).cast("long")).alias("cell")) for i, m in enumerate(masks)])
    met = (bits.select("bits", F.explode(cells).alias("at")).select("bits", "at.grid", "at.cell")
           .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("grid", "cell"))).filter("n > 1"))
    blocks = F.ceil(F.col("n") / CELL_BLOCK)
    own = F.pmod(F.xxhash64("bits"), blocks)
    pairs = (met.withColumn("blocks", blocks.cast("int")).withColumn("own", own.cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("bits", "grid", "cell", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    keys = ["grid", "cell", "low", "high"]

    def compared(batches):
        held = None
        for batch in _with_end(batches):
            if batch is not None:
                rows = np.column_stack([batch.column(k).to_numpy().astype(np.int64) for k in (*keys, "bits")])
                held = rows if held is None else np.vstack([held, rows])
            if held is None or not len(held):
                continue
            new = np.flatnonzero((held[1:, :4] != held[:-1, :4]).any(axis=1)) + 1
            start = np.concatenate([[0], new, [len(held)] if batch is None else []]).astype(int)
            values, size = held[:, 4].astype(np.uint64), np.diff(start)
            two = start[:-1][size == 2]
            near = two[np.bitwise_count(values[two] ^ values[two + 1]) <= distance]
            found = list(zip(values[near].tolist(), values[near + 1].tolist()))
            for at in np.flatnonzero(size > 2):
                found += _tied(values[start[at]:start[at + 1]], distance)
            held = held[start[-1]:]
            if found:
                ends = np.array(found, np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    return pairs.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compared, "a long, b long")


def _with_end(batches):
    yield from batches
    yield None


def near_duplicates(documents: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id for every row of ``documents``.

    Texts are linked if their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest doc_id that can be reached over links,
    the row's own included. Texts without words, null among them, have the
    fingerprint zero and are linked like any other. Other columns are not read.
    """
    work_dir(documents.sparkSession)
    marked = fingerprints(documents, words).checkpoint()
    # Equal fingerprints are one node; the smallest id is found before the shuffle.
    nodes = marked.groupBy("bits").agg(F.min("doc_id").alias("first")).checkpoint()
    joined = connected_components(close_pairs(nodes.select("bits"), distance)).withColumnRenamed("node", "bits")
    named = nodes.join(joined, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    names = named.join(smallest, "component").select("bits", "component_id").checkpoint()
    return marked.join(names, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
