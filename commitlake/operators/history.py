"""The deduplicated commit history: one current row per commit across all snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commitlake.functions.text import author_key
from commitlake.operators.joins import salted_join
from commitlake.operators.topk import top_k_per_group
from commitlake.schemas import RAW_COMMIT_COLUMNS

HISTORY_COLUMNS = RAW_COMMIT_COLUMNS + ["snapshot_object"]


_NEWEST = ["object_modified_at", "ingestion_timestamp", "comment_count"]
# The load time comes last: when a version was processed must not decide which one is kept.
_TIES = [c for c in HISTORY_COLUMNS if c not in (*_NEWEST, "commit_sha", "loaded_at")] + ["loaded_at"]


def newest_versions(versions: DataFrame, keys: tuple[str, ...] = ("commit_sha",)) -> DataFrame:
    """One row per commit_sha (exact, case kept), or per ``keys``: the newest landed version wins.

    ``versions`` are raw commit rows carrying ``snapshot_object`` and ``object_modified_at``,
    which the result keeps. The winner has the greatest modification time, then ingestion stamp,
    then comment count; the remaining columns only break full ties, so the choice is
    deterministic and identical copies collapse. ``max`` over a struct is a partial aggregate, so
    a sha repeated across many snapshots is reduced inside each task before the shuffle.
    """
    best = (
        versions.where(F.col("commit_sha").isNotNull())
        .groupBy(*keys)
        .agg(F.max(F.struct(*_NEWEST, *_TIES)).alias("v"))
    )
    return best.select("commit_sha", *[F.col(f"v.{c}").alias(c) for c in [*HISTORY_COLUMNS[1:], "object_modified_at"]])


def commit_history_upsert(versions: DataFrame) -> DataFrame:
    """The newest landed version of every commit, in the history's columns."""
    return newest_versions(versions).select(*HISTORY_COLUMNS)


def upsert(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Apply one batch of versions to a history that still carries ``object_modified_at``.

    New shas are inserted; an existing sha is replaced only by a newer version. Applying
    snapshots one at a time in landing order equals one pass over all of them.
    """
    return newest_versions(history.unionByName(batch.select(*history.columns))).select(*history.columns)


# Stamps of a landing, which differ although the commit's content is the same.
_LANDING_STAMPS = ("ingestion_timestamp", "loaded_at", "snapshot_object")


def commit_version_periods(versions: DataFrame) -> DataFrame:
    """Every distinct content a commit had, with the period between landings in which it was valid.

    Landings that change nothing but their own stamps extend a period; content that returns after
    a change starts a new one. ``version`` counts from 1, and the current period has no ``valid_to``.
    A commit takes at most one row per landing time into its window.
    """
    content = [c for c in HISTORY_COLUMNS if c not in ("commit_sha", *_LANDING_STAMPS)]
    in_time = Window.partitionBy("commit_sha").orderBy("object_modified_at")
    landed = newest_versions(versions, ("commit_sha", "object_modified_at")).withColumn("_content", F.struct(*content))
    changed = landed.withColumn("_before", F.lag("_content").over(in_time)).where(~F.col("_content").eqNullSafe(F.col("_before")))
    return changed.select(
        "commit_sha",
        *[c for c in content if c != "source"],
        F.row_number().over(in_time).alias("version"),
        F.col("object_modified_at").alias("valid_from"),
        F.lead("object_modified_at").over(in_time).alias("valid_to"),
    )


REVERT_NOTE = "This reverts commit ([0-9a-f]{40})(?![0-9a-f])"


def reverted_commits(history: DataFrame) -> DataFrame:
    """Each revert with the commit its message says it undoes, that commit's author and how long it lasted.

    A message may name several commits; naming one twice counts once. A commit that isn't in the
    history has ``found`` false. ``survived_seconds`` lies between the two committer dates.
    """
    named = F.array_distinct(F.regexp_extract_all("commit_message", F.lit(REVERT_NOTE), F.lit(1)))
    reverts = history.select(F.col("commit_sha").alias("revert_sha"), F.explode(named).alias("reverted_sha"), "source_repository", F.col("committer_date").alias("reverted_at"))
    # The history is first cut down to commits that some revert names, one row each.
    undone = history.select(F.col("commit_sha").alias("reverted_sha"), F.col("author_email").alias("reverted_author"), "committer_date", F.lit(True).alias("found"))
    undone = undone.join(reverts.select("reverted_sha").distinct(), "reverted_sha")
    return salted_join(reverts, undone, ["reverted_sha"]).select(
        "revert_sha",
        "reverted_sha",
        "source_repository",
        F.coalesce("found", F.lit(False)).alias("found"),
        "reverted_author",
        F.timestamp_diff("SECOND", F.col("committer_date"), F.col("reverted_at")).alias("survived_seconds"),
    )


def missing_parent_commits(docs: DataFrame) -> DataFrame:
    """Parents that landed documents name but that never landed themselves, per repository.

    Shas compare in lower case. ``children`` counts the distinct commits that name the parent, and
    ``last_named_at`` is the latest landing time of their documents. A parent landed by any
    repository isn't missing; null parents name nothing.
    """
    named = docs.select(
        "source_repository", F.lower("sha").alias("child"), "object_modified_at", F.explode(F.col("parents.sha")).alias("parent")
    ).where(F.col("parent").isNotNull())
    missing = named.groupBy("source_repository", F.lower("parent").alias("missing_sha")).agg(
        F.count_distinct("child").alias("children"), F.max("object_modified_at").alias("last_named_at")
    )
    landed = docs.select(F.lower("sha").alias("missing_sha")).distinct()
    return missing.join(landed, "missing_sha", "left_anti").select("source_repository", "missing_sha", "children", "last_named_at")


def repo_daily_activity(history: DataFrame) -> DataFrame:
    """Per (repository, commit date): commits, true merges, distinct authors and comments."""
    per_author = history.groupBy("source_repository", "commit_date", author_key(F.col("author_email")).alias("a")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("is_actual_merge").alias("m"),
        F.sum("comment_count").alias("c"),
    )
    return per_author.groupBy("source_repository", "commit_date").agg(
        F.sum("n").cast("long").alias("commits"),
        F.sum("m").cast("long").alias("merges"),
        F.count("a").alias("authors"),
        F.sum("c").cast("long").alias("comments"),
    )


def top_authors_per_repo(history: DataFrame, k: int = 10) -> DataFrame:
    """The k most active authors of each repository by commits, ranked without ties."""
    per_author = (
        history.select("source_repository", author_key(F.col("author_email")).alias("author"), "is_actual_merge")
        .where(F.col("author") != "")
        .groupBy("source_repository", "author")
        .agg(F.count(F.lit(1)).alias("commits"), F.count_if("is_actual_merge").alias("merges"))
    )
    ranked = top_k_per_group(
        per_author,
        ["source_repository"],
        [F.col("commits").desc(), F.col("author").asc()],
        k,
        split_key=["author"],
    )
    return ranked.select("source_repository", F.col("rank").cast("int"), "author", "commits", "merges")
