"""Model features per raw commit row.

All per-row features are one projection. The author statistics are an aggregate joined back
on the email (partial aggregation first, so a hot author costs one pre-aggregated row per
task), never a window over the email.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.functions.patterns import COMPANY_DOMAIN, EMAIL_DOMAIN, ISSUE_REF, PR_REF
from commitlake.operators.joins import salted_join
from commitlake.functions.text import contains_merge, flag, word_count
from commitlake.schemas import FEATURE_COLUMNS


def author_stats(raw: DataFrame) -> DataFrame:
    """Per exact author_email: rows with a sha, and the mean comment count over all rows."""
    return (
        raw.where(F.col("author_email").isNotNull())
        .groupBy("author_email")
        .agg(
            F.count("commit_sha").alias("author_commit_count"),
            F.try_divide(F.sum("comment_count").cast("double"), F.count("comment_count")).alias(
                "author_avg_comments"
            ),
        )
    )


def text_size_features(df: DataFrame) -> DataFrame:
    """``message_length`` (code points) and ``message_word_count`` (runs of non-space)."""
    message = F.col("commit_message")
    return df.withColumns({"message_length": F.length(message), "message_word_count": word_count(message)})


def issue_ref_flag(df: DataFrame) -> DataFrame:
    """``has_issue_ref``: '#' followed by a decimal digit somewhere in the message."""
    return df.withColumn("has_issue_ref", flag(F.col("commit_message").rlike(ISSUE_REF)))


def pr_ref_flag(df: DataFrame) -> DataFrame:
    """``has_pr_ref``: 'pr' or 'pull request' in any case, anywhere (so 'Improve' counts)."""
    return df.withColumn("has_pr_ref", flag(F.col("commit_message").rlike(PR_REF)))


def merge_label(df: DataFrame) -> DataFrame:
    """The label ``is_merge``: the message mentions 'merge' (not the parent count)."""
    return df.withColumn("is_merge", flag(contains_merge(F.col("commit_message"))))


def time_features(df: DataFrame) -> DataFrame:
    """``hour_of_day``, ``is_weekend`` (Saturday, Sunday) and ``is_business_hours`` (9-17).

    ``day_of_week`` is set anew with Monday = 0: the mart counts from Sunday, and a model must see the
    same numbers whichever table it is trained on.
    """
    hour = F.hour("author_date")
    return df.withColumns(
        {
            "hour_of_day": hour,
            "day_of_week": F.weekday("author_date"),
            "is_weekend": flag(F.weekday("author_date").isin(5, 6)),
            "is_business_hours": flag(hour.between(9, 17)),
        }
    )


def email_features(df: DataFrame) -> DataFrame:
    """``author_domain`` (after the first '@', NULL if none) and ``is_company_email``."""
    domain = F.nullif(F.regexp_extract("author_email", EMAIL_DOMAIN, 1), F.lit(""))
    return df.withColumn("author_domain", domain).withColumn(
        "is_company_email", flag(F.col("author_domain").rlike(COMPANY_DOMAIN))
    )


def comment_flag(df: DataFrame) -> DataFrame:
    """``has_comments``: the comment count is above 0."""
    return df.withColumn("has_comments", flag(F.col("comment_count") > 0))


def row_features(raw: DataFrame) -> DataFrame:
    """The per-row features: one projection after Catalyst collapses the steps."""
    return (
        raw.transform(text_size_features)
        .transform(issue_ref_flag)
        .transform(pr_ref_flag)
        .transform(merge_label)
        .transform(time_features)
        .transform(email_features)
        .transform(comment_flag)
    )


def author_feature_join(rows: DataFrame, stats: DataFrame) -> DataFrame:
    """Attach author statistics to every row by exact email; a NULL email gets NULL stats."""
    return salted_join(rows, stats, ["author_email"], spread_by=["commit_sha", "author_date"])


def ml_features(raw: DataFrame) -> DataFrame:
    """All raw columns plus the twelve model features; one row per raw row."""
    enriched = author_feature_join(row_features(raw), author_stats(raw))
    return enriched.select(*raw.columns, *FEATURE_COLUMNS)
