"""Streaming jobs run to completion over the input tables (``availableNow``) and read back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from commitlake import session
from commitlake.plans.commits import DEFAULT_AS_OF
from commitlake.sources.tables import table_path
from commitlake.streaming import logs as log_streams
from commitlake.streaming import snapshots as snapshot_streams


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _stream_source(spark: SparkSession, data_dir: str, table: str) -> tuple[str, str]:
    """Folder and file pattern that stream a table, which may be one file or a folder of part files."""
    path = table_path(data_dir, table)
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = at.getFileSystem(spark._jsc.hadoopConfiguration())
    return (path, "*") if files.getFileStatus(at).isDirectory() else (data_dir, f"{table}.parquet")


def log_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all shipped log lines into a date-partitioned store and return the stored rows."""
    session.configure(spark)
    root = session.fresh_location(spark, "log-store")
    lines = log_streams.read_log_stream(spark, *_stream_source(spark, data_dir, "log_lines"))
    _run(log_streams.start_log_ingest(lines, f"{root}/entries", f"{root}/_checkpoint"))
    return log_streams.read_log_store(spark, f"{root}/entries")


def log_level_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level counts per container and hour, maintained by a stream over arriving lines."""
    session.configure(spark)
    root = session.fresh_location(spark, "log-counts")
    lines = log_streams.read_log_stream(spark, *_stream_source(spark, data_dir, "log_lines"))
    _run(log_streams.start_level_counts(lines, f"{root}/counts", f"{root}/_checkpoint"))
    return log_streams.read_level_counts(spark, f"{root}/counts")


def commit_snapshot_stream(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Stream landed documents into the raw commit history and return the history rows."""
    session.configure(spark)
    root = session.fresh_location(spark, "commit-history")
    source = table_path(data_dir, "commit_docs")
    schema = spark.read.parquet(source).schema
    folder, files = _stream_source(spark, data_dir, "commit_docs")
    docs = snapshot_streams.read_snapshot_stream(spark, folder, schema, files)
    _run(snapshot_streams.start_snapshot_history(docs, as_of, f"{root}/history", f"{root}/_checkpoint"))
    return snapshot_streams.read_history(spark, f"{root}/history")
