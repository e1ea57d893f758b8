"""Landed snapshots: choosing the newest one and writing new ones.

A snapshot is identified by its ``snapshot_object`` name (``<prefix>/YYYY-MM-DD/HH-MM-SS.json``)
and the time it was written. Reading the newest one is an aggregate over those two columns
only (pruned by the Parquet scan), followed by a filter on the chosen name that Parquet
statistics can push down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.sources.api import CURRENT_PREFIX, LEGACY_PREFIX


class NoSnapshotFound(RuntimeError):
    """Neither the current nor the legacy prefix holds a snapshot."""


def newest_snapshot(docs: DataFrame, prefixes: tuple[str, ...] = (CURRENT_PREFIX, LEGACY_PREFIX)) -> str:
    """The newest snapshot object under the first prefix that has any.

    Newest means the greatest modification time, ties to the greatest object name. Only the
    per-prefix maxima (one row per prefix) reach the driver.
    """
    rank = F.lit(len(prefixes))
    for i, prefix in reversed(list(enumerate(prefixes))):
        rank = F.when(F.col("snapshot_object").startswith(prefix), F.lit(i)).otherwise(rank)
    best = (
        docs.select(rank.alias("prefix_rank"), "object_modified_at", "snapshot_object")
        .where(F.col("prefix_rank") < len(prefixes))
        .groupBy("prefix_rank")
        .agg(F.max(F.struct("object_modified_at", "snapshot_object")).alias("newest"))
        .orderBy("prefix_rank")
        .first()
    )
    if best is None:
        raise NoSnapshotFound(f"no snapshot under {', '.join(prefixes)}")
    return best["newest"]["snapshot_object"]


def latest_snapshot_scan(docs: DataFrame) -> DataFrame:
    """All documents of the newest snapshot, unchanged and with repeats."""
    return docs.where(F.col("snapshot_object") == newest_snapshot(docs))


def raw_snapshot_sink(documents: DataFrame, root: str) -> str:
    """Write a batch of documents as JSON Lines under its snapshot object name; return the path.

    Every row of the batch carries the same ``snapshot_object``; the files go to
    ``<root>/<snapshot_object>/``. JSON Lines (not one array) keeps the snapshot splittable.
    """
    name = documents.select("snapshot_object").first()[0]
    path = f"{root.rstrip('/')}/{name}"
    documents.write.mode("errorifexists").json(path)
    return path


def read_snapshot(spark, path: str, schema) -> DataFrame:
    """Read a landed snapshot back with an explicit schema."""
    return spark.read.schema(schema).json(path)
