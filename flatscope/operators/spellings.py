"""Finding texts that differ by one or two characters, without comparing all pairs.

Two texts within two edits of each other become equal when at most two
characters are deleted from each. So every text is listed under all its
remainders after up to two deletions, and only texts that share a remainder
are compared. That is a few hundred to two thousand entries for a text of up to
``SHORT`` characters. A longer text is cut into quarters instead: two edits
leave at least two of them as they are, so it is listed under its pairs of
quarters, and looked up under all places where two edits can have moved them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatscope.session import work_dir

EDITS = 2
SHORT = 64

_DELETIONS = """
flatten(transform(sequence(1, n + 1), p -> transform(sequence(p + 1, n + 2), q ->
    xxhash64(digits, concat(substring(text, 1, p - 1), substring(text, p + 1, q - p - 1), substring(text, q + 1, n))))))
"""


def _quarters(most_longer: int) -> str:
    """SQL for the hashes of all pairs of quarters of each text that two edits can turn into ``text``.

    Such a text is up to ``most_longer`` characters shorter. Its quarters i and
    j then stand in ``text`` moved by a and b characters, and every move takes
    an edit. Without moves these are the pairs of quarters of ``text`` itself.
    """
    steps = range(-EDITS, EDITS + 1) if most_longer else [0]
    moves = [(shorter, i, j, a, b) for shorter in range(most_longer + 1) for a in steps for b in steps
             if abs(a) + abs(b - a) + abs(shorter - b) <= EDITS for i in range(4) for j in range(i + 1, 4)]
    listed = ", ".join(f"array{move}" for move in moves)

    def quarter(i: str, moved: str) -> str:
        start = f"((n - m[0]) * {i} div 4)"
        return f"substring(text, cast({start} + 1 + {moved} AS int), cast((n - m[0]) * ({i} + 1) div 4 - {start} AS int))"

    return (f"array_distinct(transform(array({listed}), m -> "
            f"xxhash64(digits, n - m[0], m[1], m[2], {quarter('m[1]', 'm[3]')}, {quarter('m[2]', 'm[4]')})))")


def close_spellings(texts: DataFrame) -> DataFrame:
    """Pairs of different texts at edit distance 1 or 2 that have the same ASCII digits in the same order.

    ``texts`` has distinct, non-null values in ``text``. One row per pair:
    text_a, the first by code points, text_b and distance. An edit inserts,
    deletes or replaces one character; case and accents count.
    """
    work_dir(texts.sparkSession)
    # A small table makes much work here, so it is dealt to all cores. It is
    # written once, so that the numbers stay the same in all that follows.
    numbered = texts.repartition(texts.sparkSession.sparkContext.defaultParallelism, "text").select(
        F.monotonically_increasing_id().alias("id"), "text", F.char_length("text").alias("n"),
        F.regexp_replace("text", "[^0-9]", "").alias("digits")).checkpoint()

    # Both ways take texts around the border, so that no pair across it is lost.
    short = numbered.filter(F.col("n") <= SHORT + EDITS).select("id", F.explode(F.array_distinct(F.expr(_DELETIONS))).alias("key"))
    long = numbered.filter(F.col("n") > SHORT)
    listed = long.select("id", F.explode(F.expr(_quarters(0))).alias("key"))
    looked_up = long.select("id", F.explode(F.expr(_quarters(EDITS))).alias("key"))

    def pairs(left: DataFrame, right: DataFrame, condition: str) -> DataFrame:
        return (left.withColumnRenamed("id", "a").join(right.withColumnRenamed("id", "b"), "key").filter(condition)
                .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))

    candidates = pairs(short, short, "a < b").union(pairs(listed, looked_up, "a <> b")).distinct()
    one = numbered.select(F.col("id").alias("a"), F.col("text").alias("one"), F.col("digits").alias("digits_a"))
    other = numbered.select(F.col("id").alias("b"), F.col("text").alias("other"), F.col("digits").alias("digits_b"))
    return (candidates.join(one, "a").join(other, "b").filter("digits_a = digits_b")
            .select(F.least("one", "other").alias("text_a"), F.greatest("one", "other").alias("text_b"),
                    F.levenshtein("one", "other", EDITS).alias("distance"))
            .filter("distance > 0"))


def location_spelling_matches(counted: DataFrame) -> DataFrame:
    """Location texts that are probably one place spelled in two ways, with the cards of each.

    ``counted`` has raw_location and cards; rows of one text are added up.
    """
    work_dir(counted.sparkSession)
    # The counts are needed three times; without a checkpoint, all cards would be read and shuffled for each.
    counted = counted.select("raw_location", "cards").checkpoint()
    places = counted.groupBy(F.col("raw_location").alias("text")).agg(F.sum("cards").alias("cards"))
    cards = [places.select(F.col("text").alias(f"text_{x}"), F.col("cards").alias(f"cards_{x}")) for x in "ab"]
    return (close_spellings(places.select("text")).join(cards[0], "text_a").join(cards[1], "text_b")
            .select(F.col("text_a").alias("location_a"), F.col("text_b").alias("location_b"), "distance", "cards_a", "cards_b"))
