"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatscope.session import work_dir


def _state(links: DataFrame) -> tuple[int, int]:
    """Count and order-free checksum of the links, to see whether a round changed anything."""
    row = links.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("x")).first()
    return row.n, row.x or 0


def _star(links: DataFrame) -> DataFrame:
    """Link every neighbour of a node to the smallest of the node and its neighbours."""
    smallest = links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return links.join(smallest, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node that has a link, named by the smallest node it can reach.

    ``links`` holds columns ``a`` and ``b`` of one comparable type, in any
    direction and with repeats. Rows with a null end and links of a node to
    itself are ignored; an empty table gives an empty result.

    Each round moves links towards smaller nodes in two steps: neighbours
    larger than a node are tied to the smallest node of its neighbourhood,
    then the smaller ones are. Links never outnumber those of the start, every
    round keeps the components as they are, and the rounds end when each
    component is one star around its smallest node. Minima are combined before
    the shuffle, and the result of every round is checkpointed.
    """
    work_dir(links.sparkSession)
    down = (links.filter(F.col("a") != F.col("b"))
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint())
    before = _state(down)
    while before[0]:
        both = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = (_star(both).filter(F.col("b") > F.col("a"))
                  .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct().checkpoint())
        starred = _star(larger)
        down = (starred.select(F.explode(F.array(
                    F.struct(F.col("b").alias("a"), F.col("least").alias("b")),
                    F.struct(F.col("a").alias("a"), F.col("least").alias("b")))).alias("link"))
                .select("link.a", "link.b").filter(F.col("a") != F.col("b")).distinct().checkpoint())
        after = _state(down)
        if after == before:
            break
        before = after
    tied = down.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return tied.unionByName(down.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
