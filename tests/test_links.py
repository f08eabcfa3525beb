"""Linked groups against a plain search, and accounts linked by emails."""

import random

from tidewater.operators.links import linked_groups
from tidewater.plans.profiles import link_accounts


def _groups(links):
    """Lowest node that can be reached, for every node with a link to another."""
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        todo = [start] if start not in found else []
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = start
                todo += near[node]
    return {n: g for n, g in found.items() if near[n] != {n}}


def _check(spark, links):
    rows = linked_groups(spark.createDataFrame(links, "a string, b string")).collect()
    got = {r.node: r.group_id for r in rows}
    expected = _groups(links)
    assert len(rows) == len(got)
    assert got == {n: g for n, g in expected.items() if g != n}


def test_random_links(spark):
    rng = random.Random(3)
    for nodes in (6, 40, 90):
        _check(spark, [(f"{rng.randrange(nodes):02}", f"{rng.randrange(nodes):02}") for _ in range(nodes * 2 // 3)])


def test_long_chain_in_any_order(spark):
    names = [f"{i:03}" for i in range(200)]
    random.Random(5).shuffle(names)
    _check(spark, list(zip(names, names[1:])))


def test_no_links(spark):
    assert linked_groups(spark.createDataFrame([("a", "a")], "a string, b string")).count() == 0


def test_accounts(spark):
    rows = [("u3", "X@a.b"), ("u1", "x@A.B"), ("u3", "y"), ("u2", "y"), ("u2", "y"), ("u4", ""), ("u5", ""), ("u6", None), ("u7", "É"), ("u8", "é"), (None, "y")]
    got = {tuple(r) for r in link_accounts(spark.createDataFrame(rows, "user_id string, email string")).collect()}
    assert got == {("u1", "u1", 3), ("u2", "u1", 3), ("u3", "u1", 3)} | {(u, u, 1) for u in ("u4", "u5", "u6", "u7", "u8")}
