"""Commit ancestry against a plain traversal of random graphs (all commits are made up)."""

import random

import pytest

from commitlake.operators import ancestry
from tests.builders import DOC_SCHEMA, doc


def row(sha, parents, date):
    columns = list(doc(sha=sha, date=date))
    columns[2] = None if parents is None else [(p,) for p in parents]
    return tuple(columns)


def traversal(graph, dates):
    """Per commit: landed parents, generation and oldest ancestor, by visiting every ancestor."""
    parents = {c: {p for p in ps if p in graph} for c, ps in graph.items()}

    def above(c):
        seen, stack = set(), list(parents[c])
        while stack:
            p = stack.pop()
            if p not in seen:
                seen.add(p)
                stack += parents[p]
        return seen

    ancestors = {c: above(c) for c in graph}
    cyclic = {c for c in graph if any(a in ancestors[a] for a in ancestors[c] | {c})}
    generation = dict.fromkeys(cyclic)
    for c in sorted(graph.keys() - cyclic, key=lambda c: len(ancestors[c])):
        generation[c] = 1 + max((generation[p] for p in parents[c]), default=0)
    oldest = {c: min(((dates[a], a) for a in ancestors[c] | {c} if dates[a]), default=(None, None))[1] for c in graph}
    return {c: (len(parents[c]), generation[c], oldest[c]) for c in graph}


@pytest.mark.parametrize(("kind", "block_size"), [("chain", 30), ("merges", 35), ("cycles", 35), ("cycles", 1000)])
def test_ancestry_equals_a_traversal(spark, kind, block_size):
    pick = random.Random(kind)
    graph, dates = {}, {}
    for k in range(70):
        near = range(max(0, k - 6), k)
        ps = {f"c{k - 1:02d}"} if kind == "chain" and k else {f"c{pick.choice(near):02d}" for _ in range(pick.choice((1, 1, 2, 3)))} if k else set()
        if kind == "cycles" and k % 23 == 5:
            ps.add(f"c{min(69, k + pick.choice((0, 1, 4))):02d}")
        if pick.random() < 0.1:
            ps.add("never-landed")
        graph[f"c{k:02d}"] = ps if pick.random() < 0.95 or kind == "chain" else set()
        month = 1 + k // 12 if pick.random() < 0.9 else pick.randrange(1, 7)
        dates[f"c{k:02d}"] = None if pick.random() < 0.1 else f"2024-0{month}-10T00:00:00Z"
    rows = [row(c.upper() if pick.random() < 0.2 else c, sorted(ps) or None, dates[c] or "bad") for c, ps in graph.items()]
    rows += rows[:9] + [row(None, ["c01"], "2020-01-01T00:00:00Z"), row("c03", ["C02", None], "bad")]
    graph["c03"] = graph["c03"] | {"c02"}
    got = {r[0]: tuple(r)[1:] for r in ancestry.commit_ancestry(spark.createDataFrame(rows, DOC_SCHEMA), block_size).collect()}
    assert got == traversal(graph, dates)


def test_no_documents_have_no_ancestry(spark):
    assert ancestry.commit_ancestry(spark.createDataFrame([], DOC_SCHEMA)).count() == 0


def test_histories_that_cross_repositories_stay_in_one_block(spark):
    # Made-up histories of ten commits each, whose parents lie in another repository.
    rows = []
    for history in range(12):
        for k in range(10):
            columns = list(row(f"h{history:02d}c{k}", [f"h{history:02d}c{k - 1}"] if k else None, f"2024-01-{k + 1:02d}T00:00:00Z"))
            columns[3] = f"org/repo{k % 3}"
            rows.append(tuple(columns))
    graph = ancestry.landed_graph(spark.createDataFrame(rows, DOC_SCHEMA), block_size=30)
    assert graph.where("size(outside) > 0").count() == 0 and graph.select("block").distinct().count() > 1
