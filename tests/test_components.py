"""Connected components against a plain union-find."""

import random

from flatscope.operators.components import connected_components


def union_find(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def components(spark, links):
    return {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}


def test_random_graph_chain_and_star(spark):
    rng = random.Random(5)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(180)]
    links += [(1000 + i, 1001 + i) for i in range(60)] + [(5000, 5000 + i) for i in range(1, 40)]
    links += [(7, 7), (None, 3), (4, None), (5000, 5001), (5001, 5000)]
    assert components(spark, links) == union_find(links)


def test_no_links(spark):
    assert components(spark, []) == {}
