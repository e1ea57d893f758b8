"""Jobs over the landed commit documents."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from commitlake import session
from commitlake.operators import features, marts, staging, transform
from commitlake.sources.tables import read_table

# The load time stamped on raw rows when the caller gives none: after every landed snapshot.
DEFAULT_AS_OF = dt.datetime(2024, 7, 2, tzinfo=dt.timezone.utc)


def commit_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    session.configure(spark)
    return read_table(spark, data_dir, "commit_docs")


def raw_commits(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return transform.transform_commits(commit_docs(spark, data_dir), as_of)


def staged_commits(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return staging.stg_commits(raw_commits(spark, data_dir, as_of))


def transform_commits(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every landed document as one cleaned 20-column raw commit row."""
    return raw_commits(spark, data_dir, as_of)


def flatten_commit_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed document flattened to named columns with raw values."""
    return transform.flatten_commit_docs(commit_docs(spark, data_dir))


def stg_commits(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The staging model over the raw rows of every landed document."""
    return staged_commits(spark, data_dir, as_of)


def author_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author (email, name) statistics over staged commits."""
    return marts.author_metrics(staged_commits(spark, data_dir))


def commit_metrics(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The commit mart: staged commits with author statistics joined on email."""
    return marts.commit_metrics(staged_commits(spark, data_dir, as_of))


def commit_metrics_by_author_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart joined on the (email, name) pair it groups by: one row per staged commit."""
    return marts.commit_metrics(staged_commits(spark, data_dir), by_author_key=True)


def temporal_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit counts and means per date and hour slot."""
    return marts.temporal_metrics(staged_commits(spark, data_dir))


def weekday_hour_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit counts and merge-message share per weekday and hour."""
    return marts.weekday_hour_activity(staged_commits(spark, data_dir))


def author_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exact author email of the raw rows: commits with a sha and mean comments."""
    return features.author_stats(raw_commits(spark, data_dir))


def ml_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw commit rows with the twelve model features."""
    return features.ml_features(raw_commits(spark, data_dir))
