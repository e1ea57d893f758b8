"""Operational summaries: how late commits land, how much of the work bots do, and how often
platform containers log errors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.functions.text import author_key

LATE_AFTER_HOURS = 24 * 7


def merge_label_agreement(features: DataFrame) -> DataFrame:
    """Per repository, how the merge label taken from messages agrees with true merges (several
    parents): rows with both, either and neither, and the label's precision and recall, which are
    NULL where nothing was labelled or merged."""
    label = F.coalesce(F.col("is_merge") == 1, F.lit(False))
    merge = F.coalesce(F.col("is_actual_merge"), F.lit(False))
    counts = features.groupBy("source_repository").agg(
        F.count_if(label & merge).alias("both"),
        F.count_if(label & ~merge).alias("label_only"),
        F.count_if(~label & merge).alias("merge_only"),
        F.count_if(~label & ~merge).alias("neither"),
    )
    both = F.col("both").cast("double")
    return counts.withColumns(
        {
            "label_precision": F.try_divide(both, F.col("both") + F.col("label_only")),
            "label_recall": F.try_divide(both, F.col("both") + F.col("merge_only")),
        }
    )


def landing_delay_by_repo(raw: DataFrame, late_after_hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Per repository: rows with both an author date and a landing stamp, the mean and
    largest delay between them in hours, and how many landed more than a week later.

    The landing stamp is the naive UTC ``ingestion_timestamp`` text; rows whose stamp or
    author date does not parse are left out of the delay figures but counted in ``rows``.
    """
    landed = F.try_to_timestamp(F.col("ingestion_timestamp"), F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))
    delay_hours = (F.unix_micros(landed) - F.unix_micros(F.col("author_date"))) / F.lit(3_600_000_000.0)
    return (
        raw.select("source_repository", delay_hours.alias("delay_hours"))
        .groupBy("source_repository")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("delay_hours").alias("dated_rows"),
            F.avg("delay_hours").alias("avg_delay_hours"),
            F.max("delay_hours").alias("max_delay_hours"),
            F.count_if(F.col("delay_hours") > late_after_hours).alias("late_rows"),
        )
    )


def bot_commit_share(raw: DataFrame) -> DataFrame:
    """Per repository: rows, rows by bot accounts ('[bot]' before the '@'), their share in
    percent, and the number of distinct bot authors."""
    author = author_key(F.col("author_email"))
    is_bot = author.contains("[bot]@")
    per_author = raw.select("source_repository", author.alias("author"), is_bot.alias("is_bot")).groupBy(
        "source_repository", "author", "is_bot"
    ).agg(F.count(F.lit(1)).alias("n"))
    return per_author.groupBy("source_repository").agg(
        F.sum("n").cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("is_bot"), F.col("n"))), F.lit(0)).cast("long").alias("bot_rows"),
        F.count_if(F.col("is_bot")).alias("bot_authors"),
    ).select(
        "source_repository",
        "rows",
        "bot_rows",
        (F.col("bot_rows") * F.lit(100.0) / F.col("rows")).alias("bot_pct"),
        "bot_authors",
    )


def log_error_rate(entries: DataFrame) -> DataFrame:
    """Per container and UTC day of event time: entries, entries whose level is 'error' in any
    case, and the error share in percent."""
    is_error = F.coalesce(F.lower(F.col("level")) == "error", F.lit(False))
    return entries.groupBy("container_name", F.to_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(is_error).alias("errors"),
    ).withColumn("error_pct", F.col("errors") * F.lit(100.0) / F.col("entries"))


# A run of ASCII letters and digits with a digit in it. Possessive, and tried only where a run begins, so
# that long runs cost one pass.
_NUMBERED = "(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*+"


def error_entries(entries: DataFrame) -> DataFrame:
    """Entries with the level 'error' in any case or 'ERROR' in their message."""
    return entries.where((F.lower("level") == "error") | F.col("message").contains("ERROR"))


def log_error_signatures(entries: DataFrame) -> DataFrame:
    """Per container and message pattern: error entries, and when the first and the last one happened.

    The pattern is the message's first line with '#' for every word that has a digit, so ids, times and counts
    don't tell faults apart.
    """
    signature = F.regexp_replace(F.substring_index("message", "\n", 1), _NUMBERED, "#")
    return error_entries(entries).groupBy("container_name", signature.alias("signature")).agg(
        F.count(F.lit(1)).alias("entries"), F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen")
    )


REBASE_AFTER_DAYS = 30


def commit_relanding(versions: DataFrame) -> DataFrame:
    """Per repository: distinct commits, commits landed in more than one snapshot, commits
    whose comment count changed between landings, and the most landings of one commit.

    ``versions`` are raw commit rows with their ``snapshot_object``; rows without a sha are
    left out. Rows are first reduced per (repository, sha), so no commit is held whole in a
    task beyond its own copies.
    """
    per_commit = (
        versions.where(F.col("commit_sha").isNotNull())
        .groupBy("source_repository", "commit_sha")
        .agg(
            F.count_distinct("snapshot_object").alias("landings"),
            F.min("comment_count").alias("low"),
            F.max("comment_count").alias("high"),
        )
    )
    return per_commit.groupBy("source_repository").agg(
        F.count(F.lit(1)).alias("commits"),
        F.count_if(F.col("landings") > 1).alias("relanded"),
        F.count_if(F.col("high") > F.col("low")).alias("comment_count_changed"),
        F.max("landings").cast("long").alias("max_landings"),
    )


def rebased_commits(raw: DataFrame, after_days: int = REBASE_AFTER_DAYS) -> DataFrame:
    """Per repository: rows with both dates, rows committed more than ``after_days`` days after
    they were authored (rebases, cherry-picks), and the largest such gap in days."""
    gap_days = (F.unix_micros(F.col("committer_date")) - F.unix_micros(F.col("author_date"))) / F.lit(86_400_000_000.0)
    return (
        raw.select("source_repository", gap_days.alias("gap_days"))
        .groupBy("source_repository")
        .agg(
            F.count("gap_days").alias("dated_rows"),
            F.count_if(F.col("gap_days") > after_days).alias("rebased_rows"),
            F.max("gap_days").alias("max_gap_days"),
        )
    )


def contributor_retention(history: DataFrame) -> DataFrame:
    """Per repository and calendar month of commit date: active authors, how many of them were
    also active the month before, and that share in percent ('' authors and undated rows are
    left out).

    Authors are reduced to one row per (repository, month, author) first; the previous month
    is found with an equi-join on (repository, author, month), one partner per row; a NULL
    repository is matched as its own repository.
    """
    active = (
        history.select(
            "source_repository",
            F.trunc("commit_date", "month").alias("month"),
            author_key(F.col("author_email")).alias("author"),
        )
        .where(F.col("month").isNotNull() & (F.col("author") != ""))
        .distinct()
    )
    before = active.select(
        F.col("source_repository").alias("b_repository"),
        F.col("author").alias("b_author"),
        F.add_months("month", 1).alias("b_month"),
        F.lit(True).alias("was_active"),
    )
    on = (
        F.col("source_repository").eqNullSafe(F.col("b_repository"))
        & (F.col("author") == F.col("b_author"))
        & (F.col("month") == F.col("b_month"))
    )
    joined = active.join(before, on, "left")
    return joined.groupBy("source_repository", "month").agg(
        F.count(F.lit(1)).alias("authors"),
        F.count_if(F.col("was_active")).alias("returning_authors"),
    ).withColumn("retention_pct", F.col("returning_authors") * F.lit(100.0) / F.col("authors"))
