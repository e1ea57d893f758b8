"""Experiment tracking: run listings, latest params and metrics, per-experiment summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUN_STATUSES = ("FINISHED", "FAILED", "RUNNING", "KILLED")


def recent_runs(runs: DataFrame, k: int = 5) -> DataFrame:
    """The k most recently started runs, newest first, ties by run_uuid."""
    return runs.select("run_uuid", "experiment", "start_time", "end_time", "status").orderBy(
        F.col("start_time").desc(), F.col("run_uuid").asc()
    ).limit(k)


def experiments(runs: DataFrame) -> DataFrame:
    """The experiments with their run counts and first and latest start times, newest first."""
    return (
        runs.groupBy("experiment")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.min("start_time").alias("first_start"),
            F.max("start_time").alias("latest_start"),
        )
        .orderBy(F.col("latest_start").desc(), "experiment")
    )


def run_params_latest(runs: DataFrame, params: DataFrame, k: int = 20) -> DataFrame:
    """Parameters of the most recently started runs, newest first, first k rows."""
    return (
        runs.select("run_uuid", "start_time")
        .join(params.select("run_uuid", "key", "value"), "run_uuid")
        .orderBy(F.col("start_time").desc(), "run_uuid", "key", "value")
        .limit(k)
        .select("run_uuid", "start_time", "key", "value")
    )


def run_metrics_latest(runs: DataFrame, metrics: DataFrame, k: int = 20) -> DataFrame:
    """Metric rows of the most recently started runs, newest first, first k rows."""
    return (
        runs.select("run_uuid", "start_time")
        .join(metrics.select("run_uuid", "key", "step", "value", "logged_at"), "run_uuid")
        .orderBy(F.col("start_time").desc(), "run_uuid", "key", "step", "logged_at", "value")
        .limit(k)
        .select("run_uuid", "start_time", "key", "step", "value", "logged_at")
    )


def latest_metric(metrics: DataFrame, key: str) -> DataFrame:
    """Per run, the value of ``key`` with the greatest step, then the latest log time."""
    return (
        metrics.where(F.col("key") == key)
        .groupBy("run_uuid")
        .agg(F.max(F.struct("step", "logged_at", "value")).alias("m"))
        .select("run_uuid", F.col("m.value").alias("value"))
    )


def experiment_run_summary(runs: DataFrame, metrics: DataFrame, key: str = "test_f1") -> DataFrame:
    """Per experiment: runs by status and the finished run with the best latest ``key``."""
    counts = runs.groupBy("experiment").agg(
        F.count(F.lit(1)).alias("runs"),
        *[F.count_if(F.col("status") == s).alias(s.lower()) for s in RUN_STATUSES],
    )
    scored = (
        runs.where(F.col("status") == "FINISHED")
        .select("experiment", "run_uuid")
        .join(latest_metric(metrics, key), "run_uuid")
        .where(F.col("value").isNotNull() & ~F.isnan("value"))
    )
    best = scored.groupBy("experiment").agg(
        F.min(F.struct((-F.col("value")).alias("neg"), F.col("run_uuid"))).alias("b")
    ).select(
        "experiment",
        F.col("b.run_uuid").alias("best_run_uuid"),
        (-F.col("b.neg")).alias(f"best_{key}"),
    )
    return counts.join(best, "experiment", "left").select(
        "experiment", "runs", "finished", "failed", "running", "killed", "best_run_uuid", f"best_{key}"
    )


def training_trend_daily(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Per experiment and UTC day of start: runs, finished runs, and the finished ones' mean duration,
    test accuracy and test F1.

    A run counts with the latest value of a metric; missing and NaN values stay out of the means.
    """
    names = ("test_accuracy", "test_f1")
    latest = metrics.where(F.col("key").isin(*names)).groupBy("run_uuid").agg(
        *[F.max(F.when(F.col("key") == name, F.struct("step", "logged_at", "value")))["value"].alias(name) for name in names]
    )
    finished = F.col("status") == "FINISHED"
    seconds = (F.unix_micros("end_time") - F.unix_micros("start_time")) / F.lit(1_000_000.0)
    return runs.join(latest, "run_uuid", "left").groupBy("experiment", F.to_date("start_time").alias("day")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(finished).alias("finished"),
        F.avg(F.when(finished, seconds)).alias("avg_duration_seconds"),
        *[F.avg(F.when(finished & ~F.isnan(name), F.col(name))).alias(f"avg_{name}") for name in names],
    )
