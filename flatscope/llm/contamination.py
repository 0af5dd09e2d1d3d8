"""Passages of test texts in training documents, found by winnowing.

Of every ``WINDOW`` words in a row, the run of ``RUN`` words with the least hash is a
fingerprint. It depends on these words only, so a document that shares them
has the same fingerprint at the same place. Where a document has a fingerprint of
the tests, the match is extended to all windows around it, and these are compared
word by word. Test texts of fewer words are looked for at every place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatscope.llm.filters import bit_table, may_hold
from flatscope.llm.texts import LOWER, Words, find_words, longer_runs, slices, text_bytes, word_strings
from flatscope.session import work_dir

WINDOW = 10
RUN = 5
SALTS = 32
_IN_WORD = np.array([48 <= b < 58 or 97 <= b < 123 or b >= 128 for b in range(256)])


def _read(texts: pa.Array) -> tuple[pa.LargeStringArray, Words]:
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    words = find_words(data, offsets, _IN_WORD)
    return word_strings(data, _IN_WORD, words.start, words.end), words


def _places(words: Words, length: int) -> np.ndarray:
    """Where ``length`` words of one text begin."""
    text = words.text_no()
    return np.flatnonzero(text[:len(text) - length + 1] == text[length - 1:]) if len(text) >= length else np.zeros(0, np.int64)


def _run_hashes(words: Words, length: int) -> np.ndarray:
    runs = words.hash
    for _ in range(length - 1):
        runs = longer_runs(runs, words.hash)
    return runs


def _fingerprints(windows: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """For each window the place of its run with the least hash, the last of equal ones."""
    least = windows.copy()
    for step in range(1, WINDOW - RUN + 1):
        least = np.where(runs[windows + step] <= runs[least], windows + step, least)
    return least


def _joined(words: pa.LargeStringArray, start: np.ndarray, length: int) -> pa.Array:
    """``length`` words from each start on, with spaces between them."""
    offsets = pa.array(np.arange(len(start) + 1) * length, pa.int64())
    return pc.binary_join(pa.LargeListArray.from_arrays(offsets, words.take(pa.array((start[:, None] + np.arange(length)).ravel()))),
                          pa.scalar(" ", pa.large_string())).cast(pa.string())


def known_windows(tests: DataFrame) -> DataFrame:
    """(hash, length, window, item_id): each item's runs of ``WINDOW`` words, or all its words if they are fewer."""

    def cut(batches):
        for batch in slices(batches, 1):
            strings, words = _read(batch.column(1))
            text, size = words.text_no(), np.diff(words.of_text)
            windows = _places(words, WINDOW)
            found = [(WINDOW, windows, _run_hashes(words, RUN)[_fingerprints(windows, _run_hashes(words, RUN))])]
            for length in np.unique(size[(size > 0) & (size < WINDOW)]).tolist():
                start = words.of_text[:-1][size == length]
                found.append((length, start, _run_hashes(words, length)[start]))
            for length, start, hashes in found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), pa.array(np.full(len(start), length, np.int32)), _joined(strings, start, length),
                     batch.column(0).take(pa.array(text[start]))], ["hash", "length", "window", "item_id"])

    kind = tests.schema["item_id"].dataType.simpleString()
    return tests.select("item_id", "text").mapInArrow(cut, f"hash long, length int, window string, item_id {kind}").distinct()


def shared_passages(documents: DataFrame, tests: DataFrame) -> DataFrame:
    """What each of ``documents`` (doc_id, text) shares with ``tests`` (item_id, text).

    One row for each document: doc_id, n_words, n_hit (words in a passage that a test has too),
    places (start and behind of every shared window, counted in words) and items, the ids
    of the tests. Words are runs of letters and digits without the case of A-Z.
    A passage is shared if a window of ``WINDOW`` words is, or all words of a shorter test.

    Null and empty texts have no words. Documents that share an id are told apart by their
    texts. Other columns are not read; an empty table of tests leaves all documents without hits.
    """
    work_dir(documents.sparkSession)
    known = known_windows(tests).checkpoint()
    table = bit_table(known.select("hash"))
    short = sorted(r.length for r in known.filter(F.col("length") < WINDOW).select("length").distinct().collect())  # WINDOW - 1 at most

    def searched(batches):
        for batch in slices(batches, 1):
            strings, words = _read(batch.column(1))
            windows, runs = _places(words, WINDOW), _run_hashes(words, RUN)
            hits = np.unique(_fingerprints(windows, runs))
            hits = hits[may_hold(table, runs[hits])]
            around = np.zeros(len(words.hash) + 1, bool)
            for step in range(WINDOW - RUN + 1):
                around[np.maximum(hits - step, 0)] = True
            found = [(WINDOW, windows[around[windows]])]
            for length in short:
                start = _places(words, length)
                found.append((length, start[may_hold(table, _run_hashes(words, length)[start])]))
            start = np.concatenate([s for _, s in found])
            text = words.text_no()[start]
            order = np.argsort(text, kind="stable")
            ends = np.searchsorted(text[order], np.arange(batch.num_rows + 1))
            place = (start - words.of_text[text])[order]
            length = np.concatenate([np.full(len(s), n) for n, s in found])[order]
            window = pa.concat_arrays([_joined(strings, s, n) for n, s in found]).take(pa.array(order))
            rows = pa.StructArray.from_arrays([pa.array(place, pa.int64()), pa.array(place + length, pa.int64()), window], ["start", "behind", "window"])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(np.diff(words.of_text), pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)],
                ["doc_id", "text_hash", "n_words", "found"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    read = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        searched, f"doc_id {kind}, text_hash long, n_words long, found array<struct<start: long, behind: long, window: string>>").select(
        F.struct("doc_id", "text_hash").alias("row"), "n_words", "found").checkpoint()
    # A window that very many documents have is spread over SALTS keys.
    salted = known.select("window", "item_id", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    shared = (read.select("row", F.pmod(F.xxhash64("row"), F.lit(SALTS)).cast("int").alias("salt"), F.inline("found"))
              .join(salted, ["window", "salt"]).groupBy("row")
              .agg(F.sort_array(F.collect_set(F.struct("start", "behind"))).alias("places"), F.collect_set("item_id").alias("items")))
    covered = F.aggregate("places", F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")), lambda so_far, p: F.struct(
        (so_far["n"] + F.greatest(p["behind"] - F.greatest(p["start"], so_far["end"]), F.lit(0))).alias("n"),
        F.greatest(so_far["end"], p["behind"]).alias("end")), lambda so_far: so_far["n"])
    none = lambda name: F.coalesce(name, F.array().cast(shared.schema[name].dataType)).alias(name)
    return read.select("row", "n_words").join(shared, "row", "left").select(
        "row.doc_id", "n_words", F.coalesce(covered, F.lit(0)).cast("long").alias("n_hit"), none("places"), none("items"))
