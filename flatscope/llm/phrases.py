"""Phrases whose words stand together more often than chance: counts as sorted streams.

Runs of one, two and three words are counted in turn; a run can only be frequent
if its two shorter parts are. The frequent runs are then put in order twice. In
prefix order each run follows the runs that it begins with, in suffix order those
that it ends with, so one pass over a sorted stream hands every run the counts of
its parts: a part is the last shorter run that went by. Nothing is looked up, and
a stream can be cut anywhere if the last counts before the cut are known.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatscope.llm.filters import bit_table, may_hold
from flatscope.llm.texts import LOWER, find_words, longer_runs, mixed, range_hashes, slices, text_bytes, word_strings
from flatscope.session import work_dir

LONGEST = 3
SLICE_BYTES = 1_000_000
GROUPS = 64
_BREAKS = np.isin(np.arange(256), [*b".,;:!?", *range(10, 14)])
_IN_WORD = ~(_BREAKS | np.isin(np.arange(256), [9, 32]))


def _hashes(names: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(names)
    return range_hashes(data, offsets[:-1], offsets[1:]) if len(data) else np.zeros(len(names), np.uint64)


def _run_hashes(of_language: np.ndarray, of_word: np.ndarray, length: int) -> list[np.ndarray]:
    """Hashes of the runs of one to ``length`` words that begin at every word."""
    runs = [mixed(of_word ^ of_language)]
    for _ in range(1, length):
        runs.append(longer_runs(runs[-1], of_word))
    return runs


def _counted_runs(languages: pa.Array, texts: pa.Array, length: int, frequent: np.ndarray | None) -> pa.RecordBatch:
    """(lang, phrase, n) of the runs of ``length`` words whose shorter parts may be ``frequent``."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    found = find_words(data, offsets, _IN_WORD)
    words = word_strings(data, _IN_WORD, found.start, found.end).dictionary_encode()
    word, names = words.indices.to_numpy().astype(np.int64), words.dictionary
    langs = languages.dictionary_encode()
    lang = langs.indices.to_numpy().astype(np.int64)[found.text_no()]
    piece = np.concatenate([[0], np.cumsum(_BREAKS[data])])[found.start] + found.text_no()  # never falls, rises at every break
    n = len(word) - length + 1
    start = np.flatnonzero(piece[:n] == piece[length - 1:]) if n > 0 else np.zeros(0, np.int64)
    if frequent is not None:
        parts = _run_hashes(_hashes(langs.dictionary)[lang], found.hash, length - 1)[-1]
        start = start[may_hold(frequent, parts[start]) & may_hold(frequent, parts[start + 1])]
    key = lang[start]
    for place in range(length):
        key = np.unique(key, return_inverse=True)[1] * len(names) + word[start + place]
    _, first, count = np.unique(key, return_index=True, return_counts=True)
    start = start[first]
    phrase = pc.binary_join_element_wise(*[names.take(pa.array(word[start + place])) for place in range(length)], pa.scalar(" ", pa.large_string()))
    return pa.RecordBatch.from_arrays([langs.dictionary.take(pa.array(lang[start])).cast(pa.string()), phrase.cast(pa.string()), pa.array(count)],
                                      ["lang", "phrase", "n"])


def count_runs(texts: DataFrame, length: int, frequent: np.ndarray | None = None) -> DataFrame:
    """(lang, phrase, a): occurrences of the runs of ``length`` words in all ``texts`` (lang, text).

    Runs of which a shorter part isn't in the bit table ``frequent`` can be missing.
    """

    def counted(batches):
        for batch in slices(batches, 1, SLICE_BYTES):
            yield _counted_runs(batch.column(0), batch.column(1), length, frequent)

    return texts.mapInArrow(counted, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("a"))


def run_table(runs: DataFrame, length: int) -> np.ndarray:
    """The bit table of the runs (lang, phrase) of ``length`` words."""

    def hashed(batches):
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            words = find_words(data, offsets, _IN_WORD)
            last = _run_hashes(np.repeat(_hashes(batch.column(0)), length), words.hash, length)[-1][::length]
            yield pa.RecordBatch.from_arrays([pa.array(last.view(np.int64))], ["hash"])

    return bit_table(runs.select("lang", "phrase").mapInArrow(hashed, "hash long"))


def with_parts(runs: DataFrame, words: list[Column], one: str, two: str) -> DataFrame:
    """``runs`` with the counts of the one and the two words that come first in the order of ``words``.

    ``words`` are a run's words from the first or from the last on, empty behind its end.
    """
    in_order = runs.orderBy("lang", *words).checkpoint()
    placed = in_order.withColumn("part", F.spark_partition_id())
    last = lambda length: F.expr(f"max_by(a, place) FILTER (WHERE length = {length})")
    ends = placed.withColumn("place", F.monotonically_increasing_id()).groupBy("part").agg(last(1).alias("one"), last(2).alias("two"))
    # One row for each partition.
    before, seen = {}, [0, 0]
    for row in sorted(ends.collect()):
        before[row.part] = tuple(seen)
        seen = [new if new is not None else old for new, old in zip((row.one, row.two), seen)]

    def merged(batches):
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            last = last or list(before[batch.column("part")[0].as_py()])
            count, length = batch.column("a").to_numpy(), batch.column("length").to_numpy()
            columns = batch.columns[:-1]
            for i in range(2):
                at = np.maximum.accumulate(np.where(length == i + 1, np.arange(len(count)), -1))
                part = np.where(at < 0, last[i], count[at])
                last[i] = int(part[-1])
                columns.append(pa.array(part))
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], one, two])

    kinds = ", ".join(f"`{n}` {t}" for n, t in in_order.dtypes)
    return placed.mapInArrow(merged, f"{kinds}, {one} long, {two} long")


def collocations(documents: DataFrame, least: int = 10, most: int = 2000) -> DataFrame:
    """The ``most`` phrases of two or three words in each language that are bound most closely.

    Columns: lang, rank, phrase, a (its occurrences), l and r (those of the two
    parts at its weakest cut), n (all words of the language) and score, a * a / (l * r) in
    millionths, rounded down. Words are counted without the case of A-Z, within pieces between
    ``.,;:!?`` and line ends. A phrase of fewer than ``least`` occurrences isn't
    considered, and one that is part of a longer frequent phrase at least half of the time is left out.

    Only lang and text are read. A null lang counts as ``und``, a null text as empty. Repeated
    rows count each. An empty table gives no rows.
    """
    work_dir(documents.sparkSession)
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    ones = count_runs(texts, 1).checkpoint()
    counted = [ones.filter(F.col("a") >= least)]
    for length in range(2, LONGEST + 1):
        counted.append(count_runs(texts, length, run_table(counted[-1], length - 1)).filter(F.col("a") >= least).checkpoint())
    runs = None
    for length, some in enumerate(counted, start=1):
        some = some.select("lang", "phrase", F.lit(length).alias("length"), "a")
        runs = some if runs is None else runs.unionByName(some)
    words = F.split("phrase", " ")
    nth = lambda i: F.coalesce(F.get(words, i), F.lit(""))
    runs = with_parts(runs, [nth(F.lit(i)) for i in range(LONGEST)], "first1", "first2")
    runs = with_parts(runs, [nth(F.col("length") - 1 - i) for i in range(LONGEST)], "last1", "last2")
    candidates = runs.filter("length > 1").withColumn("cuts", F.when(F.col("length") == 2, F.array(_cut("first1", "last1")))
                                                      .otherwise(F.array(_cut("first1", "last2"), _cut("first2", "last1")))).checkpoint()
    # The parts of a longer phrase that it accounts for; at most four longer phrases can say so of one part.
    longer = candidates.filter(F.col("length") == LONGEST).select("lang", "a", words.alias("w"), F.explode(F.array(
        F.struct(F.lit(1).alias("at"), F.col("first2").alias("part")), F.struct(F.lit(2).alias("at"), F.col("last2").alias("part")))).alias("p"))
    covered = longer.filter("100 * a >= 50 * p.part").select("lang", F.array_join(F.slice("w", F.col("p.at"), F.lit(2)), " ").alias("phrase")).distinct()
    scored = (candidates.join(covered, ["lang", "phrase"], "left_anti")
              .withColumn("cut", F.array_min(F.transform("cuts", lambda c, i: F.struct(c["score"].alias("score"), i.alias("i"), c["l"].alias("l"), c["r"].alias("r")))))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    best = [F.desc("score"), F.desc("a"), F.col("phrase")]
    within = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(*best))
    some = scored.withColumn("group", F.pmod(F.xxhash64("phrase"), F.lit(GROUPS)))
    first = some.withColumn("rank", within("lang", "group")).filter(F.col("rank") <= most).withColumn("rank", within("lang")).filter(F.col("rank") <= most)
    totals = ones.groupBy("lang").agg(F.sum("a").alias("n"))
    return first.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def _cut(left: str, right: str) -> Column:
    """The counts of the two parts, and the score in exact arithmetic."""
    whole = lambda c: f"CAST({c} AS DECIMAL(15, 0))"
    score = F.expr(f"CAST((1000000 * {whole('a')} * {whole('a')}) DIV ({whole(left)} * {whole(right)}) AS BIGINT)")
    return F.struct(score.alias("score"), F.col(left).alias("l"), F.col(right).alias("r"))
