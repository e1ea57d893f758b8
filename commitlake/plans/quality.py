"""Data-quality jobs over the raw commit rows of every landed document."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from commitlake import session
from commitlake.sources.warehouse import RAW, Warehouse

from commitlake.operators import marts, quality
from commitlake.plans.commits import DEFAULT_AS_OF, raw_commits, staged_commits


def dq_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of the nine required columns the raw commit table lacks."""
    return quality.dq_required_columns(raw_commits(spark, data_dir))


def dq_sha_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose sha is not forty lower-case hex characters."""
    return quality.dq_sha_format(raw_commits(spark, data_dir))


def dq_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the dates are timestamps and the comment count numeric."""
    return quality.dq_column_types(raw_commits(spark, data_dir))


def dq_null_profile(spark: SparkSession, data_dir: str, threshold: float = 0.05) -> DataFrame:
    """NULL counts and shares of the eight critical columns."""
    return quality.dq_null_profile(raw_commits(spark, data_dir), threshold)


def dq_duplicates(spark: SparkSession, data_dir: str, key: str = "commit_sha") -> DataFrame:
    """Surplus rows per commit sha, their share and sample keys."""
    return quality.dq_duplicates(raw_commits(spark, data_dir), key)


def dq_min_rows(spark: SparkSession, data_dir: str, min_rows: int = 10) -> DataFrame:
    """Whether the raw table has the minimum number of rows."""
    return quality.dq_min_rows(raw_commits(spark, data_dir), min_rows)


def dq_gate(spark: SparkSession, data_dir: str, fail_on_error: bool = False) -> DataFrame:
    """The four checks' verdicts; raises on a failed check only when ``fail_on_error``."""
    return quality.dq_gate(raw_commits(spark, data_dir), fail_on_error=fail_on_error)


def dq_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals, passes, failures, warnings and success rate of the gate's four checks."""
    result = quality.run_quality_gate(raw_commits(spark, data_dir), fail_on_error=False)
    return result.report


def dq_row_contract(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Every raw row with its field-contract violations; valid rows land in the accepted table
    and rejected rows, with their violations, in the quarantine table."""
    wh = warehouse or Warehouse(spark, session.fresh_location(spark, "contract"), namespace=f"w{uuid.uuid4().hex[:8]}_")
    quality.split_by_contract(wh, quality.dq_row_contract(raw_commits(spark, data_dir)))
    return wh.read(RAW, quality.CONTRACT_TABLE).select(*quality.CONTRACT_COLUMNS)


def dq_unique(spark: SparkSession, data_dir: str, count_null: bool = False) -> DataFrame:
    """Commit shas occurring in more than one raw row."""
    return quality.dq_unique(raw_commits(spark, data_dir), count_null=count_null)


def dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-tolerance NULL checks on the raw, staging and mart tables."""
    raw = raw_commits(spark, data_dir)
    stg = staged_commits(spark, data_dir)
    return quality.dq_not_null({"raw": raw, "staging": stg, "mart": marts.commit_metrics(stg)})


def dq_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart rows with a negative engagement score."""
    return quality.dq_expression(marts.commit_metrics(staged_commits(spark, data_dir)))


def dq_email_format(spark: SparkSession, data_dir: str, max_invalid: int = 10) -> DataFrame:
    """Author emails failing the address pattern."""
    return quality.dq_email_format(raw_commits(spark, data_dir), max_invalid)


def dq_freshness(
    spark: SparkSession,
    data_dir: str,
    load_time: dt.datetime = DEFAULT_AS_OF,
    check_time: dt.datetime | None = None,
) -> DataFrame:
    """Age in whole days of the newest raw load at the check time (default: the load time)."""
    return quality.dq_freshness(raw_commits(spark, data_dir, load_time), check_time or load_time)
