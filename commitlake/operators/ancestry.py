"""Generations and oldest ancestors of landed commits, however deep the history is.

A history can be as deep as it is long, and a step per round would never end. Commits are therefore dealt to
blocks of bounded size: histories that share a commit stay together, small ones several to a block, and one too
large for a block is cut by time. A round solves every block as far as it goes, in one pass over its commits, and
then hands results across the edges between blocks. So rounds count the changes of block on the way back, not
commits, and only histories larger than a block need more than one. Commits that hang on a cycle are never
finished, which is how bad data is recognised.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commitlake import session
from commitlake.functions.timeparse import parse_iso_instant
from commitlake.operators.identity import smallest_linked

BLOCK = 200_000
# ``inside`` and ``outside`` are a commit's unfinished parents in its own block and in others; ``date`` and
# ``ancestor`` describe the oldest ancestor met so far.
_STATE = (
    "block bigint, id string, landed_parents bigint, generation bigint, date bigint, ancestor string, "
    "inside array<string>, outside array<string>, finished boolean"
)


def _dealt(commits: DataFrame, group: F.Column, total: int, block_size: int) -> DataFrame:
    """The commits with a ``block``. Groups of up to ``block_size`` commits stay whole; larger ones are cut by
    day, and a day with more commits than that by sha."""
    days = commits.groupBy(group.alias("g"), F.col("day").alias("d")).agg(F.count(F.lit(1)).alias("n"))
    in_group = Window.partitionBy("g")
    days = days.select("g", "d", "n", F.sum("n").over(in_group).alias("size"), (F.sum("n").over(in_group.orderBy("d")) - F.col("n")).alias("before"))
    shared = F.pmod(F.xxhash64("g"), F.lit(2 * total // block_size + 1))
    part = F.when(F.col("size") > block_size, F.xxhash64("g", F.floor(F.col("before") / block_size))).otherwise(shared)
    days = days.select("g", "d", part.alias("part"), F.ceil(F.col("n") / block_size).alias("splits"))
    split = F.pmod(F.xxhash64("id"), F.col("splits"))
    return commits.join(days, (group == F.col("g")) & (F.col("day") == F.col("d"))).select(
        "id", "date", "day", F.when(F.col("splits") > 1, F.xxhash64("part", split)).otherwise(F.col("part")).alias("block")
    )


def _with_parents(blocks: DataFrame, named: DataFrame) -> DataFrame:
    """The commits with their landed parents in the same block (``inside``) and in others (``outside``)."""
    placed = named.join(blocks.select(F.col("id").alias("parent"), F.col("block").alias("parent_block")), "parent")
    parents = placed.groupBy("id").agg(F.collect_list(F.struct("parent", "parent_block")).alias("parents"))
    none = F.array().cast("array<string>")

    def of_block(same: bool) -> F.Column:
        chosen = F.filter("parents", lambda p: (p["parent_block"] == F.col("block")) == F.lit(same))
        return F.coalesce(F.transform(chosen, lambda p: p["parent"]), none)

    return blocks.join(parents, "id", "left").select(*blocks.columns, of_block(True).alias("inside"), of_block(False).alias("outside"))


def connect_block(block: pa.Table) -> pa.Table:
    """Name each commit's ``history`` after one of the commits that it is connected with inside the block."""
    ids = block["id"].to_pylist()
    place = {i: k for k, i in enumerate(ids)}
    root = list(range(len(ids)))

    def find(k: int) -> int:
        while root[k] != k:
            root[k] = k = root[root[k]]
        return k

    for k, parents in enumerate(block["inside"].to_pylist()):
        for p in parents:
            root[find(k)] = find(place[p])
    histories = pa.array([ids[find(k)] for k in range(len(ids))], pa.string())
    return block.select(["id", "date", "day", "outside"]).append_column("history", histories)


def _histories(landed: DataFrame, named: DataFrame, total: int, block_size: int) -> DataFrame:
    """The commits with the ``history`` they belong to: those connected through parents have the same.

    Slices of time are connected first, each in one pass, so that only links between slices are left to follow.
    """
    slices = _with_parents(_dealt(landed, F.lit(0), total, block_size), named)
    schema = "id string, date bigint, day bigint, outside array<string>, history string"
    parts = session.checkpoint(slices.groupBy("block").applyInArrow(connect_block, schema))
    across = parts.select(F.explode("outside").alias("link"), F.col("history").alias("member")).distinct()
    ends = parts.join(across.select(F.col("link").alias("id")).distinct(), "id").select(F.col("id").alias("link"), F.col("history").alias("member"))
    joined = smallest_linked(across.unionByName(ends)).select(F.col("member").alias("history"), "label")
    return parts.join(joined, "history", "left").select("id", "date", "day", F.coalesce("label", "history").alias("history"))


def landed_graph(docs: DataFrame, block_size: int = BLOCK) -> DataFrame:
    """One row per landed commit, with its distinct landed parents, dealt to blocks."""
    commits = docs.where(F.col("sha").isNotNull()).select(
        F.lower("sha").alias("id"), "parents", "object_modified_at", F.unix_micros(parse_iso_instant(F.col("commit.committer.date"))).alias("date")
    )
    landed = commits.groupBy("id").agg(F.min("date").alias("date"), F.min(F.unix_micros("object_modified_at")).alias("landed_at"))
    day = F.floor(F.coalesce("date", "landed_at", F.lit(0)) / 86_400_000_000)
    landed = session.checkpoint(landed.select("id", "date", day.alias("day")))
    named = commits.select("id", F.explode("parents.sha").alias("parent")).select("id", F.lower("parent").alias("parent")).distinct()
    total = landed.count()
    if total > block_size:
        named = session.checkpoint(named)
        blocks = _dealt(session.checkpoint(_histories(landed, named, total, block_size)), F.col("history"), total, block_size)
    else:
        blocks = landed.withColumn("block", F.lit(0).cast("long"))
    return _with_parents(blocks, named).select(
        "block",
        "id",
        (F.size("inside") + F.size("outside")).cast("long").alias("landed_parents"),
        F.lit(1).cast("long").alias("generation"),
        "date",
        F.when(F.col("date").isNotNull(), F.col("id")).alias("ancestor"),
        "inside",
        "outside",
        F.lit(False).alias("finished"),
    )


def solve_block(block: pa.Table) -> pa.Table:
    """Finish every commit of a block whose ancestors are finished or in the block, and spread the oldest
    ancestors to all their descendants in it."""
    rows = block.to_pydict()
    ids, generation = rows["id"], rows["generation"]
    place = {i: k for k, i in enumerate(ids)}
    children = [[] for _ in ids]
    for k, parents in enumerate(rows["inside"]):
        for p in parents:
            children[place[p]].append(k)

    reached = [False] * len(ids)
    dated = sorted((d, a, k) for k, (d, a) in enumerate(zip(rows["date"], rows["ancestor"], strict=True)) if d is not None)
    for date, ancestor, k in dated:
        stack = [] if reached[k] else [k]
        while stack:
            k = stack.pop()
            if not reached[k]:
                reached[k], rows["date"][k], rows["ancestor"][k] = True, date, ancestor
                stack += children[k]

    waiting = [len(i) + len(o) for i, o in zip(rows["inside"], rows["outside"], strict=True)]
    ready = [k for k, n in enumerate(waiting) if not n]
    while ready:
        k = ready.pop()
        rows["finished"][k] = True
        for c in children[k]:
            generation[c] = max(generation[c], generation[k] + 1)
            waiting[c] -= 1
            if not waiting[c]:
                ready.append(c)
    rows["inside"] = [[p for p in parents if not rows["finished"][place[p]]] for parents in rows["inside"]]
    return pa.table(rows, schema=block.schema)


def _across(unfinished: DataFrame, solved: DataFrame) -> DataFrame:
    """The unfinished commits with what the last round found out about their parents in other blocks.
    ``changed`` marks those that met an older ancestor."""
    found = solved.select(F.col("id").alias("parent"), (F.col("generation") + 1).alias("g"), F.when(F.col("date").isNotNull(), F.struct("date", "ancestor")).alias("o"), F.col("finished").alias("f"))
    edges = unfinished.select("id", F.explode("outside").alias("parent")).join(found, "parent")
    news = edges.groupBy("id").agg(F.max(F.when(F.col("f"), F.col("g"))).alias("g"), F.min("o").alias("o"), F.collect_list(F.when(~F.col("f"), F.col("parent"))).alias("left"))
    own = F.when(F.col("date").isNotNull(), F.struct("date", "ancestor"))
    oldest = F.least(own, F.col("o"))
    return unfinished.join(news, "id", "left").select(
        "block",
        "id",
        "landed_parents",
        F.greatest("generation", "g").alias("generation"),
        oldest["date"].alias("date"),
        oldest["ancestor"].alias("ancestor"),
        "inside",
        F.coalesce("left", F.array().cast("array<string>")).alias("outside"),
        "finished",
        (~oldest.eqNullSafe(own)).alias("changed"),
    )


def commit_ancestry(docs: DataFrame, block_size: int = BLOCK) -> DataFrame:
    """Per landed commit: its landed parents, its generation and its oldest landed ancestor.

    Shas compare in lower case, and parents that never landed are ignored. A commit without landed parents
    has generation 1, any other one more than the greatest of its parents, and null if it or an ancestor is
    its own ancestor. ``oldest_ancestor`` is the commit, among itself and all ancestors, with the earliest
    committer date, then the smallest sha; null if none has a date.
    """
    state, finished = landed_graph(docs, block_size), []
    while True:
        solved = session.checkpoint(state.groupBy("block").applyInArrow(solve_block, _STATE))
        unfinished = solved.where(~F.col("finished"))
        counts = solved.agg(F.count_if("finished").alias("finished"), F.count(F.lit(1)).alias("all")).first()
        finished.append(solved.where("finished"))
        if counts["finished"] == counts["all"]:
            break
        state = session.checkpoint(_across(unfinished, solved))
        if not counts["finished"] and state.where("changed").isEmpty():
            break
        state = state.drop("changed")
    on_cycles = unfinished.withColumn("generation", F.lit(None).cast("long"))
    return reduce(DataFrame.unionByName, finished, on_cycles).select(F.col("id").alias("commit_sha"), "landed_parents", "generation", F.col("ancestor").alias("oldest_ancestor"))
