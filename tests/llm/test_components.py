import random

import numpy as np

from tessera.llm.components import connected_components, local_stars


def brute_force(links):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in parent if root(x) != x}


def test_random_graphs_and_a_long_chain(spark):
    draw = random.Random(5)
    chain = [(i, i + 1) for i in range(1000, 1200)]
    links = [(draw.randrange(500), draw.randrange(500)) for _ in range(260)] + draw.sample(chain, len(chain)) + [(2000, x) for x in range(2001, 2100)]
    expected = brute_force(links)
    found = connected_components(spark.createDataFrame([*links, (None, 3), (7, 7)], "a long, b long").repartition(7))
    assert {r["node"]: r["component"] for r in found.collect()} == expected
    node, other = local_stars(*map(np.array, zip(*links)))
    assert dict(zip(node.tolist(), other.tolist())) == expected


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
