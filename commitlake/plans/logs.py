"""Batch jobs over shipped container log lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlake import session
from commitlake.operators import incidents, lag, logs, monitoring
from commitlake.sources.tables import read_table


def log_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per container and day, how long stored entries took from event to arrival."""
    return lag.log_ingest_lag(logs.log_entries(log_lines(spark, data_dir)))


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    session.configure(spark)
    return read_table(spark, data_dir, "log_lines")


def log_relabel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Platform containers' lines with their labels."""
    return logs.log_relabel(log_lines(spark, data_dir))


def log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level, event time and message of each relabelled line."""
    return logs.log_parse(logs.log_relabel(log_lines(spark, data_dir)))


def log_reject_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed entries without those more than 168 hours old on arrival."""
    return logs.log_entries(log_lines(spark, data_dir))


def log_search(
    spark: SparkSession,
    data_dir: str,
    container: str | None = "analytics-pipeline",
    contains: str | None = "ERROR",
    container_regex: str | None = None,
) -> DataFrame:
    """Entries of a container whose message contains a text."""
    return logs.log_search(logs.log_entries(log_lines(spark, data_dir)), container, contains, container_regex)


def log_tail(
    spark: SparkSession,
    data_dir: str,
    container: str = "analytics-postgres",
    end: dt.datetime | None = None,
    limit: int = 1000,
) -> DataFrame:
    """A container's last hour of entries, newest first; by default up to its newest entry."""
    entries = logs.log_entries(log_lines(spark, data_dir))
    if end is None:
        end = session.newest_instant(entries.where(F.col("container_name") == container), "event_time") or (
            dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        )
    return logs.log_tail(entries, end, container, limit)


def log_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries per container, level and hour of event time."""
    return logs.log_level_counts(logs.log_entries(log_lines(spark, data_dir)))


def log_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per container and day, the share of stored entries logged at error level."""
    return monitoring.log_error_rate(logs.log_entries(log_lines(spark, data_dir)))


def log_error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recurring faults: error entries grouped by container and message pattern."""
    return monitoring.log_error_signatures(logs.log_entries(log_lines(spark, data_dir)))


def training_run_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Containers that logged errors while a training run was in progress, per run."""
    errors = monitoring.error_entries(logs.log_entries(log_lines(spark, data_dir)))
    return incidents.errors_during_runs(read_table(spark, data_dir, "runs"), errors)


def errors_after_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors per container, by the snapshot that landed last before them."""
    errors = monitoring.error_entries(logs.log_entries(log_lines(spark, data_dir)))
    return incidents.errors_after_landing(read_table(spark, data_dir, "commit_docs"), errors)
