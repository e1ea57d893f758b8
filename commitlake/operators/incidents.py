"""Errors related in time to other events: the training run in progress, the snapshot landed before.

Both are joins on time, not on equal keys. Time is cut into hours, which the joins use as a key, so neither a
busy container nor a long period gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commitlake import session

HOUR = 3_600_000_000


def hour_of(time: Column) -> Column:
    """Hours since 1970."""
    return F.floor(F.unix_micros(time) / F.lit(HOUR))


def _between(first: Column, last: Column) -> Column:
    """The whole numbers from ``first`` to ``last``, none if they are in the wrong order."""
    return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<bigint>"))


def errors_during_runs(runs: DataFrame, errors: DataFrame) -> DataFrame:
    """Per training run and container: the errors logged while the run was in progress, and the first of them.

    A run is in progress from ``start_time`` to ``end_time``, both included, or without end. Only in a run's
    first and last hour is each error compared with it; for the hours between, and whole days where it
    covers them, the errors were added up beforehand. So a run takes one row per day and at most 48 more, and an
    error one row however many runs it falls into.
    """
    errors = session.checkpoint(errors.select("container_name", F.struct("event_time", "message").alias("first"), hour_of(F.col("event_time")).alias("hour")))
    single = errors.select(F.lit("error").alias("unit"), F.col("hour").alias("at"), "container_name", F.lit(1).cast("long").alias("errors"), "first")
    added = (F.count(F.lit(1)).alias("errors"), F.min("first").alias("first"))
    hours = errors.groupBy(F.lit("hour").alias("unit"), F.col("hour").alias("at"), "container_name").agg(*added)
    days = errors.groupBy(F.lit("day").alias("unit"), F.floor(F.col("hour") / 24).alias("at"), "container_name").agg(*added)

    newest = session.newest_instant(errors.select("first.event_time"), "event_time")
    end = F.coalesce(F.least("end_time", F.lit(newest).cast("timestamp")), F.lit(newest).cast("timestamp"))
    start_hour, end_hour = hour_of(F.col("start_time")), hour_of(F.col("_end"))
    start_day, end_day = F.floor(start_hour / 24), F.floor(end_hour / 24)
    one_day = start_day == end_day
    inner_hours = F.when(one_day, _between(start_hour + 1, end_hour - 1)).otherwise(
        F.concat(_between(start_hour + 1, start_day * 24 + 23), _between(end_day * 24, end_hour - 1))
    )

    def units(unit: str, places: Column) -> Column:
        return F.transform(places, lambda at: F.struct(F.lit(unit).alias("unit"), at.alias("at")))

    pieces = F.concat(
        units("error", F.array_distinct(F.array(start_hour, end_hour))), units("hour", inner_hours), units("day", _between(start_day + 1, end_day - 1))
    )
    in_progress = runs.withColumn("_end", end).where(F.col("start_time") <= F.col("_end"))
    covered = in_progress.select("run_uuid", "experiment", "status", "start_time", "_end", F.explode(pieces).alias("piece"))
    covered = covered.select("run_uuid", "experiment", "status", "start_time", "_end", "piece.unit", "piece.at")
    found = covered.join(single.unionByName(hours).unionByName(days), ["unit", "at"]).where(F.col("first.event_time").between(F.col("start_time"), F.col("_end")))
    return (
        found.groupBy("run_uuid", "container_name", "experiment", "status")
        .agg(F.sum("errors").alias("errors"), F.min("first").alias("first"))
        .select("run_uuid", "container_name", "experiment", "status", "errors", F.col("first.event_time").alias("first_error_at"), F.col("first.message").alias("first_message"))
    )


def errors_after_landing(docs: DataFrame, errors: DataFrame) -> DataFrame:
    """Per snapshot and container: the errors between its landing and the next one, and when they began.

    Of snapshots landed at the same time the greatest name counts; errors before the first landing are left
    out. An error looks among the landings of its own hour and the last one before, which is carried from hour
    to hour. Snapshots are named to the second, so an hour has few.
    """
    landings = docs.groupBy("snapshot_object").agg(F.max("object_modified_at").alias("landed_at"))
    landings = landings.groupBy("landed_at").agg(F.max("snapshot_object").alias("snapshot_object"))
    landing = F.struct("landed_at", "snapshot_object")
    errors = errors.groupBy("container_name", "event_time").agg(F.count(F.lit(1)).alias("n")).withColumn("hour", hour_of(F.col("event_time")))
    by_hour = landings.groupBy(hour_of(F.col("landed_at")).alias("hour")).agg(F.collect_list(landing).alias("own"))
    # One row per hour that has a landing or an error: the only ordering of all time, and a small one.
    in_time = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = errors.select("hour").distinct().join(by_hour, "hour", "full")
    candidates = hours.select("hour", "own", F.last(F.array_max("own"), ignorenulls=True).over(in_time).alias("before"))
    own = F.filter(F.coalesce("own", F.array().cast(landings.select(F.array(landing)).schema[0].dataType)), lambda s: s["landed_at"] <= F.col("event_time"))
    found = errors.join(candidates, "hour").withColumn("snapshot", F.coalesce(F.array_max(own), F.col("before"))).where(F.col("snapshot").isNotNull())
    return (
        found.groupBy("snapshot", "container_name")
        .agg(F.sum("n").alias("errors"), F.min("event_time").alias("first_error_at"))
        .select("snapshot.snapshot_object", "container_name", "snapshot.landed_at", "errors", "first_error_at")
    )
