"""How long log entries take from event to arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PERCENTILES = (50, 90, 99)


def log_ingest_lag(entries: DataFrame) -> DataFrame:
    """Per container and UTC day of the event: entries and their lag in seconds, as the smallest,
    the largest and exact percentiles.

    A percentile is the smallest lag that at least this share of the entries doesn't exceed. Its
    whole second is found first, from counts per second, and then its place within that second, so
    a busy container's day is never sorted as a whole.
    """
    group = ["container_name", "day"]
    lag = F.unix_micros("arrived_at") - F.unix_micros("event_time")
    counts = (
        entries.select("container_name", F.to_date("event_time").alias("day"), lag.alias("lag"))
        .groupBy(*group, "lag")
        .agg(F.count("*").alias("n"))
        .withColumn("second", F.floor(F.col("lag") / 1_000_000))
    )
    whole = Window.partitionBy(*group)
    seconds = counts.groupBy(*group, "second").agg(F.sum("n").alias("n"), F.min("lag").alias("low"), F.max("lag").alias("high"))
    seconds = seconds.select(
        *group,
        "second",
        "n",
        (F.sum("n").over(whole.orderBy("second")) - F.col("n")).alias("before"),
        F.sum("n").over(whole).alias("entries"),
        F.min("low").over(whole).alias("low"),
        F.max("high").over(whole).alias("high"),
    )
    # After the windows, which would count every row once per percentile otherwise.
    seconds = seconds.select("*", F.explode(F.array(*map(F.lit, PERCENTILES))).alias("percent"))
    seconds = seconds.withColumn("rank", F.expr("(entries * percent + 99) div 100")).where("rank > before and rank <= before + n").drop("n")
    same = F.col("c.container_name").eqNullSafe(F.col("s.container_name")) & (F.col("c.day") == F.col("s.day")) & (F.col("c.second") == F.col("s.second"))
    inside = counts.alias("c").join(seconds.alias("s"), same).select("s.*", "c.lag", "c.n")
    upto = Window.partitionBy(*group, "second", "percent").orderBy("lag")
    reached = inside.withColumn("upto", F.col("before") + F.sum("n").over(upto)).where("upto >= rank")
    return reached.groupBy(*group).agg(
        F.first("entries").alias("entries"),
        (F.first("low") / 1_000_000).alias("min_lag"),
        *[(F.min(F.when(F.col("percent") == p, F.col("lag"))) / 1_000_000).alias(f"p{p}") for p in PERCENTILES],
        (F.first("high") / 1_000_000).alias("max_lag"),
    )
