"""Connected components against a plain search, and a node with very many neighbours."""

import random

import pytest

from quarry.operators.components import components


def plain(edges):
    parent = {}

    def top(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        p, q = top(a), top(b)
        parent[max(p, q)] = min(p, q)
    return {x: top(x) for x in parent}


def check(spark, edges):
    rows = components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    got = {r.node: r.component for r in rows}
    assert len(rows) == len(got)
    assert got == plain([e for e in edges if None not in e and e[0] != e[1]])


@pytest.mark.parametrize("seed", [1, 2])
def test_random_graphs(spark, seed):
    draw = random.Random(seed)
    edges = [(draw.randrange(-50, 300), draw.randrange(-50, 300)) for _ in range(200)]
    check(spark, edges + edges[:20] + [(b, a) for a, b in edges[:20]] + [(7, 7), (None, 3), (4, None)])


def test_hubs_and_a_long_chain(spark):
    largest = [(10_000, i) for i in range(0, 3_000, 3)]
    smallest = [(-1, i) for i in range(1, 3_000, 3)]
    chain = [(i, i + 1) for i in range(20_000, 20_100)]
    check(spark, largest + smallest + chain)


def test_no_edges(spark):
    assert components(spark.createDataFrame([], "a bigint, b bigint")).collect() == []
