"""The same flat on two portals although its title, price or area differ.

Listings of one day and location are compared if two of three facts agree:
whole square metres, price, and the first words of the title. How much each
degree of agreement says about a match is learned from the compared pairs
alone, without known matches, by expectation-maximisation: pairs are a mix of
matches and chance, and in each of the two the facts vary independently.
"""

from __future__ import annotations

from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatscope.operators.matching import title_key
from flatscope.session import work_dir

FIRST_WORDS = 2
LOOK = ["run_date", "location", "price", "m2", "title"]
# Degrees of agreement of price, area and title, from 0 (none) up.
DEGREES = {"price": 4, "area": 3, "title": 4}
ROUNDS = 200


def _degree(*conditions: Column) -> Column:
    """How many of the conditions, each stricter than the one before, hold from the first on."""
    degree = F.lit(0)
    for i, condition in enumerate(conditions, 1):
        degree = F.when(condition, i).otherwise(degree)
    return degree


def _agreement() -> list[Column]:
    """Degrees of agreement of two listings, whose columns end in _a and _b."""
    apart, price = F.abs(F.col("price_a") - F.col("price_b")), F.greatest(F.abs("price_a"), F.abs("price_b"))
    area = F.abs(F.col("m2_a") - F.col("m2_b"))
    shared, words = F.size(F.array_intersect("words_a", "words_b")), F.size(F.array_union("words_a", "words_b"))
    return [_degree(apart <= price * 0.15, apart <= price * 0.05, apart == 0).alias("price"),
            _degree(area < 1, area == 0).alias("area"),
            _degree(shared >= words * 0.5, shared >= words * 0.75, F.col("title_a") == F.col("title_b")).alias("title")]


def learn_match_probabilities(patterns: dict[tuple[int, ...], int]) -> dict[tuple[int, ...], float]:
    """Probability of a match for each pattern of degrees, from the number of pairs that show it.

    There are at most as many patterns as combinations of ``DEGREES``, whatever
    the number of pairs. At the start, a degree counts twice as much as the one
    below it for a match, and half as much for chance.
    """
    sizes = list(DEGREES.values())
    total = sum(patterns.values())
    share = 0.5
    match, chance = ([[2.0 ** (sign * d) / sum(2.0 ** (sign * e) for e in range(n)) for d in range(n)] for n in sizes] for sign in (1, -1))
    found: dict[tuple[int, ...], float] = {}
    for _ in range(ROUNDS):
        for pattern in sorted(patterns):
            yes = share * prod(m[d] for m, d in zip(match, pattern))
            no = (1 - share) * prod(c[d] for c, d in zip(chance, pattern))
            found[pattern] = yes / (yes + no)
        matches = sum(found[p] * n for p, n in patterns.items())
        share = (matches + 1) / (total + 2)
        for fact, size in enumerate(sizes):
            for degree in range(size):
                # One more pair spread over all degrees keeps unseen ones possible.
                seen = [(found[p], n) for p, n in sorted(patterns.items()) if p[fact] == degree]
                match[fact][degree] = (sum(q * n for q, n in seen) + 1 / size) / (matches + 1)
                chance[fact][degree] = (sum((1 - q) * n for q, n in seen) + 1 / size) / (total - matches + 1)
    return found


def flat_match_probabilities(records: DataFrame, first: str = "olx", second: str = "ot", least: float = 0.5) -> DataFrame:
    """Pairs of links that probably show one flat on both portals on a day: run_date, olx_url, ot_url, match_probability.

    Rows without location, price, area, title or link take no part. Listings
    that look the same are compared once, however many links show them. The
    case of titles and the white space around them don't count.
    """
    spark = records.sparkSession
    work_dir(spark)
    usable = (records.select("source", "url", "run_date", "location", "price", "m2", title_key(F.col("title")).alias("title"))
              .dropna().distinct())
    words = F.filter(F.split("title", r"(?U)\s+"), lambda w: w != "")
    looks = usable.select("source", *LOOK).distinct().withColumn("words", words)
    area, start = F.floor("m2"), F.array_join(F.slice("words", 1, FIRST_WORDS), " ")
    keys = F.array(*[F.xxhash64(F.lit(i), *facts) for i, facts in enumerate(
        [(area, F.col("price")), (area, start), (F.col("price"), start)])])

    def side(source: str, end: str) -> DataFrame:
        return looks.filter(F.col("source") == source).select(
            "run_date", "location", *[F.col(c).alias(c + end) for c in ("price", "m2", "title", "words")], F.explode(keys).alias("key"))

    facts = [c + end for end in ("_a", "_b") for c in ("price", "m2", "title")]
    compared = (side(first, "_a").join(side(second, "_b"), ["run_date", "location", "key"])
                .select("run_date", "location", *facts, *_agreement()).distinct().checkpoint())
    patterns = {tuple(r)[:-1]: r["count"] for r in compared.groupBy(*DEGREES).count().collect()}
    learned = spark.createDataFrame([(*p, q) for p, q in learn_match_probabilities(patterns).items() if q >= least],
                                    ", ".join(f"{c} int" for c in DEGREES) + ", match_probability double")

    def links(source: str, end: str, name: str) -> DataFrame:
        return usable.filter(F.col("source") == source).select(
            "run_date", "location", *[F.col(c).alias(c + end) for c in ("price", "m2", "title")], F.col("url").alias(name))

    matched = compared.join(F.broadcast(learned), list(DEGREES)).drop(*DEGREES)
    place = ["run_date", "location"]
    return (matched.join(links(first, "_a", "olx_url"), [*place, *facts[:3]]).join(links(second, "_b", "ot_url"), [*place, *facts[3:]])
            .groupBy("run_date", "olx_url", "ot_url").agg(F.max("match_probability").alias("match_probability")))
