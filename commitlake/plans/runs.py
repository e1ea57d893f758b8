"""Jobs over the experiment-tracking tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commitlake import session
from commitlake.operators import tracking
from commitlake.sources.tables import read_table


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    session.configure(spark)
    return read_table(spark, data_dir, name)


def recent_runs(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The five most recently started runs."""
    return tracking.recent_runs(_read(spark, data_dir, "runs"), k)


def run_params_latest(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Parameters of the newest runs, first twenty rows."""
    return tracking.run_params_latest(_read(spark, data_dir, "runs"), _read(spark, data_dir, "run_params"), k)


def run_metrics_latest(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Metrics of the newest runs, first twenty rows."""
    return tracking.run_metrics_latest(_read(spark, data_dir, "runs"), _read(spark, data_dir, "run_metrics"), k)


def experiment_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment: runs by status and the best finished run by latest test F1."""
    return tracking.experiment_run_summary(_read(spark, data_dir, "runs"), _read(spark, data_dir, "run_metrics"))


def training_trend_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment and day: how often training ran, how long it took and how good it was."""
    return tracking.training_trend_daily(_read(spark, data_dir, "runs"), _read(spark, data_dir, "run_metrics"))
