"""Log ingestion and per-hour level counts as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlake.operators import logs
from commitlake.schemas import LOG_ENTRY_COLUMNS, LOG_LINE


def read_log_stream(
    spark: SparkSession, source_dir: str, file_glob: str = "*", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Shipped log lines as a stream of the Parquet files in ``source_dir`` matching
    ``file_glob``, oldest file first."""
    reader = spark.readStream.schema(LOG_LINE).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def start_log_ingest(lines: DataFrame, store: str, checkpoint: str, available_now: bool = True):
    """Relabel, parse and reject stale lines, then append them to a Parquet store partitioned by
    UTC event date. The file sink commits each micro-batch exactly once via its metadata log."""
    entries = logs.log_entries(lines).withColumn("event_date", F.to_date("event_time"))
    # A day's entries meet in a few tasks, so that a batch doesn't write a file per task and day.
    entries = entries.repartition("event_date", F.pmod(F.xxhash64("container_id", "message"), F.lit(8)))
    writer = (
        entries.writeStream.format("parquet")
        .option("path", store)
        .option("checkpointLocation", checkpoint)
        .partitionBy("event_date")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def read_log_store(spark: SparkSession, store: str) -> DataFrame:
    """The committed entries of a log store (only files the stream committed are read)."""
    schema = logs.log_entries(spark.createDataFrame([], LOG_LINE)).schema.add("event_date", "date")
    return spark.read.schema(schema).parquet(store).select(*LOG_ENTRY_COLUMNS)


def start_level_counts(lines: DataFrame, store: str, checkpoint: str, available_now: bool = True):
    """Per micro-batch, count entries by container, level and hour and write the partial counts
    under ``batch_id=<id>``, replacing any earlier attempt of the same batch.

    No streaming state is kept: a replayed batch overwrites its own partial counts, and the
    total is the sum of all batches' partials (see ``read_level_counts``). Late lines that
    passed the 168-hour rule add to their own hour whenever they arrive.
    """
    entries = logs.log_entries(lines)
    # An empty first part lets totals be read before any line has arrived.
    nothing = logs.log_level_counts(logs.log_entries(lines.sparkSession.createDataFrame([], LOG_LINE)))
    nothing.write.mode("ignore").parquet(f"{store}/batch_id=-1")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        counts = logs.log_level_counts(batch)
        counts.write.mode("overwrite").parquet(f"{store}/batch_id={batch_id}")

    writer = entries.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def _compacted_through(spark: SparkSession, store: str) -> tuple[int, DataFrame | None]:
    """The newest compaction of a level-count store: (last batch id it covers, its totals)."""
    try:
        compacted = spark.read.parquet(f"{store}/_compacted")
    except Exception:
        return -1, None
    through = compacted.agg(F.max("through")).first()[0]
    if through is None:
        return -1, None
    return through, compacted.where(F.col("through") == through).drop("through")


def read_level_counts(spark: SparkSession, store: str) -> DataFrame:
    """The current totals: the newest compaction plus the partial counts of every committed
    batch after it, summed per key."""
    through, compacted = _compacted_through(spark, store)
    batches = spark.read.parquet(store)
    parts = batches.where(F.col("batch_id") > through).drop("batch_id")
    if compacted is not None:
        parts = compacted.unionByName(parts)
    return parts.groupBy("container_name", "level", "hour").agg(F.sum("lines").cast("long").alias("lines"))


def compact_level_counts(spark: SparkSession, store: str) -> int:
    """Write the current totals once, as ``_compacted/through=<last batch id>``, so later reads
    combine one small table with only the batches that follow. Nothing is deleted; returns the
    last batch id covered (-1 when the store has no batch yet)."""
    last = spark.read.parquet(store).agg(F.max("batch_id")).first()[0]
    through, _ = _compacted_through(spark, store)
    if last is None or last <= through:
        return through
    totals = read_level_counts(spark, store).withColumn("through", F.lit(last))
    totals.write.mode("append").partitionBy("through").parquet(f"{store}/_compacted")
    return last
