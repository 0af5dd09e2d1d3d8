"""Repeated passages across documents, found as overlapping chunks of lines.

A chunk is a run of neighbouring lines with more than ``SHORT`` words, cut as
soon as it has them, and known by a rolling hash over the hashes of its lines.
Chunks begin and end at every line and overlap. Where they are cut depends on
their own lines only, so a passage has the same chunks wherever it stands, and
together they cover it from its first line to its last.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatscope.llm.texts import slices

SHORT = 25  # words; a run of lines with no more than these stays, however often it occurs
_PRIME = 0x9E3779B97F4A7C15


def line_chunks(text: str) -> Iterator[tuple[int, str, int]]:
    """(hash, line, number of words) of every line; joined by newlines they give the text."""
    for line in text.split("\n"):
        yield xxhash.xxh64_intdigest(line.encode("utf-8", "surrogatepass")), line, len(line.split())


def chunks(lines: list[tuple[int, str, int]]) -> Iterator[tuple[int, int, int]]:
    """(hash, first line, line behind the last) of every chunk of the given ``line_chunks``.

    For each line these are the shortest run of more than ``SHORT`` words that
    begins with it and the shortest that ends with it, if there are such.
    Lines without words neither begin nor end a chunk.
    """
    rolled = [0]
    for own, _, _ in lines:
        rolled.append((rolled[-1] * _PRIME + own) % 2**64)

    def chunk(first, behind):
        return (rolled[behind] - rolled[first] * pow(_PRIME, behind - first, 2**64)) % 2**64 - 2**63, first, behind

    worded = [(i, n) for i, (_, _, n) in enumerate(lines) if n]
    start = words = 0
    for i, n in worded:
        words += n
        before = start
        while words > SHORT:
            yield chunk(worded[start][0], i + 1)
            words -= worded[start][1]
            start += 1
        if start == before and start:
            yield chunk(worded[start - 1][0], i + 1)


def without_chunks(text: str, hashes: set[int]) -> str:
    """``text`` without the lines of all chunks that have one of these hashes."""
    lines = list(line_chunks(text))
    kept, done = [], 0
    for first, behind in sorted((first, behind) for h, first, behind in chunks(lines) if h in hashes):
        kept += lines[done:first]
        done = max(done, behind)
    return "\n".join(line for _, line, _ in kept + lines[done:])


def _unused(name: str, df: DataFrame) -> str:
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def remove_repeated_chunks(documents: DataFrame) -> DataFrame:
    """``documents`` with its columns, each text without the passages that a document with a smaller doc_id has too.

    A passage is a run of whole lines with more than ``SHORT`` words in total.
    Each stays in the first document that has it, and repeats within that
    document stay as well. Passages are the same only if all their bytes are;
    should two different chunks share a hash, both stay everywhere. Null
    texts and rows with a null doc_id stay as they are; a text of which
    nothing is left becomes empty. All other columns are kept, whatever their names.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    names = documents.columns
    position, end = names.index("text"), len(names)
    shared, clashing = _unused("shared", documents), _unused("clashing", documents)

    def listed(batches):
        for batch in slices(batches, 1):
            rows = [(i, h) for i, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()) if t
                    for h in {h for h, _, _ in chunks(list(line_chunks(t)))}]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], batch.schema.field(0).type), pa.array([r[1] for r in rows], pa.int64())], ["doc_id", "hash"])

    of_documents = documents.select("doc_id", "text").filter("doc_id IS NOT NULL").mapInArrow(listed, f"doc_id {id_type}, hash long")
    repeated = (of_documents.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                .filter("first < last").select("hash", "first"))
    # The first document's chunks are listed as well: their bytes are compared with those of the later ones.
    found = (of_documents.join(repeated, "hash").groupBy("doc_id")
             .agg(F.collect_set(F.struct("hash", (F.col("doc_id") > F.col("first")).alias("later"))).alias(shared)))
    joined = documents.join(found, "doc_id", "left").select(*[documents[c] for c in names], shared)

    def shared_bytes(batches):
        for batch in slices(batches, position):
            rows = set()
            for text, those in zip(batch.column(position).to_pylist(), batch.column(end).to_pylist()):
                if text and those:
                    hashes, lines = {x["hash"] for x in those}, list(line_chunks(text))
                    rows.update((h, "\n".join(line for _, line, _ in lines[first:behind]))
                                for h, first, behind in chunks(lines) if h in hashes)
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string())], ["hash", "chunk"])

    # One row with the hashes, hardly ever any, that different chunks share.
    different = (joined.mapInArrow(shared_bytes, "hash long, chunk string").distinct()
                 .groupBy("hash").agg(F.count(F.lit(1)).alias("chunks")).filter("chunks > 1")
                 .agg(F.collect_list("hash").alias(clashing)))

    def without(batches):
        for batch in slices(batches, position):
            texts = [without_chunks(text, gone) if text and gone else text for text, gone in zip(
                batch.column(position).to_pylist(),
                ({x["hash"] for x in those or () if x["later"]}.difference(kept)
                 for those, kept in zip(batch.column(end).to_pylist(), batch.column(end + 1).to_pylist())))]
            columns = batch.columns[:end]
            columns[position] = pa.array(texts, batch.schema.field(position).type)
            yield pa.RecordBatch.from_arrays(columns, names)

    return joined.crossJoin(F.broadcast(different)).mapInArrow(without, documents.schema)
