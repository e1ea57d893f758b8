"""Author identity clusters: emails linked through shared names, followed transitively.

Connected components of the bipartite email-name graph by iterated minimum-label
propagation. Each round is two partially aggregated group-bys and three joins over the distinct
(name, author) edges; every round's labels are stored in the cluster's checkpoint directory,
which cuts their lineage. All joins shuffle: labels grow with the input, and a broadcast would
send them through the driver in every round. The loop ends when no label changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake import session
from commitlake.functions.text import author_key


def author_name_edges(raw: DataFrame) -> DataFrame:
    """Distinct (name, author) pairs; '' authors and '' names are ignored."""
    return (
        raw.select(author_key(F.col("author_email")).alias("author"), F.col("author_name").alias("name"))
        .where((F.col("author") != "") & (F.col("name") != "") & F.col("author").isNotNull() & F.col("name").isNotNull())
        .distinct()
    )


def smallest_linked(links: DataFrame, max_rounds: int = 10_000) -> DataFrame:
    """Per ``member``, as ``label`` the smallest member that it is connected with through shared ``link`` values.

    Each round moves every member's label to the smallest label among the members it shares a
    link with (through the links' groups, never emitting pairs within a group), then jumps each
    label to that label's own label. Labels are always members of the same component, so the jump
    keeps them correct while halving long chains; the loop ends when no label changes.
    """
    links = session.checkpoint(links)
    labels = links.select("member").distinct().withColumn("label", F.col("member"))
    for _ in range(max_rounds):
        least = links.join(labels.hint("merge"), "member").groupBy("link").agg(F.min("label").alias("least"))
        proposed = links.join(least.hint("merge"), "link").groupBy("member").agg(F.min("least").alias("least"))
        stepped = labels.join(proposed.hint("merge"), "member").select("member", F.least("label", "least").alias("label"), F.col("label").alias("previous"))
        hops = labels.select(F.col("member").alias("label"), F.col("label").alias("hop"))
        updated = session.checkpoint(
            stepped.join(hops.hint("merge"), "label").select("member", F.least("label", "hop").alias("label"), "previous")
        )
        labels = updated.select("member", "label")
        if updated.where(F.col("label") < F.col("previous")).isEmpty():
            return labels
    raise RuntimeError(f"components still change after {max_rounds} rounds")


def author_identity_clusters(raw: DataFrame, max_rounds: int = 10_000) -> DataFrame:
    """One row per author: the smallest author of its cluster and the cluster's size."""
    edges = author_name_edges(raw).select(F.col("name").alias("link"), F.col("author").alias("member"))
    labels = smallest_linked(edges, max_rounds)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes.hint("merge"), "label").select(F.col("member").alias("author"), F.col("label").alias("cluster_id"), "cluster_size")
