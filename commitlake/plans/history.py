"""Jobs over the deduplicated commit history and approximate summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlake import session
from commitlake.operators import ancestry, history, identity, monitoring, sketches, transform
from commitlake.plans.commits import DEFAULT_AS_OF, commit_docs, raw_commits
from commitlake.plans.pipeline import new_warehouse
from commitlake.sources.warehouse import RAW, Warehouse, truncate_load

HISTORY_TABLE = "commit_history"
MERGED_TABLE = "current_commits"
BUCKETS = 64
PERIODS_TABLE = "commit_version_periods"


def commit_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw commit rows that keep their snapshot name and landing time."""
    return transform.transform_commits(
        commit_docs(spark, data_dir), DEFAULT_AS_OF, keep=("snapshot_object", "object_modified_at")
    )


def current_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per commit sha, from all landed documents in one pass."""
    return history.commit_history_upsert(commit_versions(spark, data_dir))


def upsert_history(warehouse: Warehouse, versions: DataFrame) -> None:
    """Bring the stored history up to date with a batch of landed commit versions.

    The batch's newest version of each commit is appended, and readers take the newest stored one.
    So a batch costs what it holds itself, whatever the history's size, and no earlier file is
    rewritten. Applying a batch twice, or batches in another order, gives the same history.
    """
    warehouse.append(RAW, HISTORY_TABLE, history.newest_versions(versions))


def compact_history(warehouse: Warehouse) -> None:
    """Rewrite the stored history without replaced versions; run it between batches."""
    truncate_load(warehouse, RAW, HISTORY_TABLE, session.checkpoint(history.newest_versions(warehouse.read(RAW, HISTORY_TABLE))))


def read_history(warehouse: Warehouse) -> DataFrame:
    """The stored history: one current row per commit."""
    return history.commit_history_upsert(warehouse.read(RAW, HISTORY_TABLE))


def merge_history(warehouse: Warehouse, versions: DataFrame, buckets: int = BUCKETS) -> list[int]:
    """Bring a stored table with exactly one row per commit up to date with a batch of landed versions.

    Commits are dealt to buckets by their sha, and a batch rewrites only the buckets that it has commits
    for; all others keep their files. Returns those buckets. Applying a batch twice, or batches in another
    order, gives the same rows. ``buckets`` counts when the table is created, which then remembers it: choose
    it so that a bucket holds a few GB and a batch has commits for few of them. ``upsert_history`` suits many
    small batches better, ``merge_history`` many readers.
    """
    table = warehouse.table(RAW, MERGED_TABLE)
    stored = warehouse.exists(RAW, MERGED_TABLE)
    if stored:
        buckets = int(warehouse.spark.sql(f"SHOW TBLPROPERTIES {table} ('buckets')").first()["value"])
    bucket = F.pmod(F.xxhash64("commit_sha"), F.lit(buckets)).cast("int").alias("bucket")
    batch = versions.where(F.col("commit_sha").isNotNull()).select("*", bucket)
    touched = sorted(r[0] for r in batch.select("bucket").distinct().collect())
    if stored:
        current = warehouse.read(RAW, MERGED_TABLE).where(F.col("bucket").isin(touched))
        batch = current.unionByName(batch)
    # Dealt out by bucket once, the rows are compared and written where they are.
    newest = history.newest_versions(batch.repartition("bucket"), ("bucket", "commit_sha")).select("*", bucket)
    warehouse.replace_partitions(RAW, MERGED_TABLE, newest, "bucket", dealt=True)
    if not stored:
        warehouse.spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('buckets' = '{buckets}')")
    return touched


def commit_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all landed documents into a new history table and return its current rows."""
    wh = new_warehouse(spark, "history")
    upsert_history(wh, commit_versions(spark, data_dir))
    return read_history(wh)


def commit_history_table(spark: SparkSession, data_dir: str, recent: int = 3) -> DataFrame:
    """The stored history after loading the backlog and then each of the ``recent`` newest snapshots."""
    versions, name = commit_versions(spark, data_dir), F.col("snapshot_object")
    landed = versions.groupBy(name).agg(F.max("object_modified_at").alias("landed_at"))
    newest = [r[0] for r in landed.orderBy(F.col("landed_at").desc(), name.desc()).limit(recent).collect()]
    wh = new_warehouse(spark, "history")
    merge_history(wh, versions.where(~name.isin(newest)))
    for snapshot in reversed(newest):
        merge_history(wh, versions.where(name == snapshot))
    return wh.read(RAW, MERGED_TABLE).select(*history.HISTORY_COLUMNS)


def commit_version_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every distinct version of each commit with its period of validity, and read them back."""
    wh = new_warehouse(spark, "history")
    truncate_load(wh, RAW, PERIODS_TABLE, history.commit_version_periods(commit_versions(spark, data_dir)))
    return wh.read(RAW, PERIODS_TABLE)


def reverted_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reverts in the commit history, linked to the commits they undo."""
    return history.reverted_commits(current_commits(spark, data_dir))


def missing_parent_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parent commits that were never landed, for a backfill to request."""
    return history.missing_parent_commits(commit_docs(spark, data_dir))


def commit_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed commit's generation and oldest landed ancestor."""
    return ancestry.commit_ancestry(commit_docs(spark, data_dir))


def repo_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repository and day: commits, merges, distinct authors and comments."""
    return history.repo_daily_activity(current_commits(spark, data_dir))


def top_authors_per_repo(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten most active authors of each repository."""
    return history.top_authors_per_repo(current_commits(spark, data_dir), k)


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct authors per repository."""
    return sketches.approx_distinct_authors(raw_commits(spark, data_dir))


def approx_message_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate message-length quantiles per repository."""
    return sketches.approx_message_length_quantiles(raw_commits(spark, data_dir))


def approx_top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors holding at least one percent of all commit rows."""
    return sketches.approx_top_authors(raw_commits(spark, data_dir))


def author_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emails linked through shared author names, as clusters."""
    return identity.author_identity_clusters(raw_commits(spark, data_dir))


def commit_relanding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repository, how many commits were landed again and had their comment count change."""
    return monitoring.commit_relanding(commit_versions(spark, data_dir))


def rebased_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repository, commits committed more than thirty days after they were authored."""
    return monitoring.rebased_commits(raw_commits(spark, data_dir))


def contributor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repository and month, active authors and the share also active the month before."""
    return monitoring.contributor_retention(current_commits(spark, data_dir))
