"""Newly landed commit snapshots transformed into an append-only raw commit history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from commitlake.operators import transform
from commitlake.schemas import RAW_COMMIT_COLUMNS


def read_snapshot_stream(
    spark: SparkSession, source_dir: str, schema, file_glob: str = "*", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Landed snapshot files in ``source_dir`` matching ``file_glob`` as a stream, in
    modification-time order."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def start_snapshot_history(
    docs: DataFrame, as_of: dt.datetime, store: str, checkpoint: str, available_now: bool = True
):
    """Transform each arriving batch of documents and append the raw rows, with their
    ``snapshot_object``, to a Parquet history table (exactly once per batch)."""
    rows = transform.transform_commits(docs, as_of, keep=("snapshot_object",))
    writer = (
        rows.writeStream.format("parquet")
        .option("path", store)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def read_history(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(store).select(*RAW_COMMIT_COLUMNS, "snapshot_object")


def start_history_upsert(
    docs: DataFrame, as_of: dt.datetime, warehouse, checkpoint: str, available_now: bool = True
):
    """Upsert each arriving batch of documents into the stored commit history (one current row
    per sha). Replaying a batch after a failure is harmless: the upsert keeps the newest
    version, so applying the same versions twice changes nothing."""
    from commitlake.plans.history import upsert_history

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        versions = transform.transform_commits(batch, as_of, keep=("snapshot_object", "object_modified_at"))
        upsert_history(warehouse, versions)

    writer = docs.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()
