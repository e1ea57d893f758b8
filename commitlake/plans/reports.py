"""Summary and listing jobs over commits, snapshots and input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commitlake.operators import drift, features, marts, monitoring, reports, transform
from commitlake.plans.commits import DEFAULT_AS_OF, commit_docs, raw_commits, staged_commits
from commitlake.sources.tables import INPUT_TABLES, read_table


def snapshot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed snapshot: commits, merges and regular commits, per repository and total."""
    return reports.snapshot_stats(commit_docs(spark, data_dir))


def merge_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class balance of true merges over all raw commit rows."""
    return reports.merge_distribution(raw_commits(spark, data_dir))


def repo_merge_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repository merge rate, most commits first."""
    return reports.repo_merge_rate(raw_commits(spark, data_dir))


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.ml_features(raw_commits(spark, data_dir))


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows per merge label value."""
    return reports.label_counts(_features(spark, data_dir))


def class_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of feature rows per merge label value."""
    return reports.class_share(_features(spark, data_dir))


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and mean of each model feature."""
    return reports.feature_summary(_features(spark, data_dir))


def email_domain_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author email domain: commits, distinct emails, share and company flag."""
    return reports.email_domain_share(_features(spark, data_dir))


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every input table."""
    return reports.row_counts({name: read_table(spark, data_dir, name) for name in INPUT_TABLES})


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the raw, feature and mart tables as the pipeline would build them."""
    raw = raw_commits(spark, data_dir)
    return reports.row_counts(
        {
            "raw.commits": raw,
            "analytics.ml_features": features.ml_features(raw),
            "analytics.commit_metrics": marts.commit_metrics(staged_commits(spark, data_dir)),
        }
    )


def table_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Five raw commit rows, in no particular order."""
    return reports.table_preview(raw_commits(spark, data_dir), n)


def merge_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repository, how well the message-based merge label matches true merges."""
    return monitoring.merge_label_agreement(_features(spark, data_dir))


def landing_delay_by_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repository, how long after authoring commits land, and how many land a week late."""
    return monitoring.landing_delay_by_repo(raw_commits(spark, data_dir))


def bot_commit_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repository, the share of commit rows authored by bot accounts."""
    return monitoring.bot_commit_share(raw_commits(spark, data_dir))


def feature_drift_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing day and model feature, how far the day's commits depart from all data."""
    raw = transform.transform_commits(commit_docs(spark, data_dir), DEFAULT_AS_OF, keep=("object_modified_at",))
    return drift.feature_drift_daily(features.ml_features(raw))
