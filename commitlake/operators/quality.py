"""Data-quality checks over commit tables.

Each check returns a small DataFrame of results. Row-level work is an aggregate with map-side
partial aggregation (one pass, or one shuffle on the key for the duplicate checks); only the
final one-row results are ever brought to the driver, by the gate.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commitlake.functions.patterns import EMAIL_ADDRESS, SHA
from commitlake.functions.text import strip_whitespace
from commitlake.schemas import RAW_COMMIT_COLUMNS

# Columns a commit table must have for the checks to run, in report order.
REQUIRED_COLUMNS = (
    "commit_sha",
    "author_name",
    "author_email",
    "author_date",
    "committer_name",
    "committer_email",
    "committer_date",
    "commit_message",
    "comment_count",
)
# Columns whose NULL share the null profile measures.
CRITICAL_COLUMNS = REQUIRED_COLUMNS[:8]

# Zero-tolerance NULL checks declared per published table.
NOT_NULL_COLUMNS = {
    "raw": ("commit_sha", "author_name", "author_email", "author_date", "commit_message"),
    "staging": ("commit_sha", "author_email", "author_date", "commit_message", "message_length"),
    "mart": ("commit_sha", "author_email", "engagement_score", "author_total_commits"),
}

PASSED, FAILED, WARNING = "PASSED", "FAILED", "WARNING"

log = logging.getLogger(__name__)


def _status(failed) -> F.Column:
    return F.when(failed, F.lit(FAILED)).otherwise(F.lit(PASSED))


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


def dq_required_columns(df: DataFrame, required: tuple[str, ...] = REQUIRED_COLUMNS) -> DataFrame:
    """One row: the required columns absent from ``df`` (in order) and the status."""
    missing = [c for c in required if c not in df.columns]
    return _spark(df).createDataFrame(
        [(FAILED if missing else PASSED, missing)], "status string, missing_columns array<string>"
    )


def sha_is_valid(c: F.Column) -> F.Column:
    return F.coalesce(c.rlike(SHA), F.lit(False))


def dq_sha_format(df: DataFrame, key: str = "commit_sha") -> DataFrame:
    """One row: rows whose sha is not forty lower-case hex characters (NULL included)."""
    return df.agg(
        F.count_if(~sha_is_valid(F.col(key))).alias("invalid_count"),
        F.count(F.lit(1)).alias("total_rows"),
    ).select("invalid_count", "total_rows", _status(F.col("invalid_count") > 0).alias("status"))


def column_type_problems(schema: T.StructType) -> list[str]:
    problems = []
    for name, ok in (
        ("author_date", lambda t: isinstance(t, (T.TimestampType, T.TimestampNTZType))),
        ("committer_date", lambda t: isinstance(t, (T.TimestampType, T.TimestampNTZType))),
        ("comment_count", lambda t: isinstance(t, T.NumericType)),
    ):
        if name in schema.fieldNames() and not ok(schema[name].dataType):
            problems.append(name)
    return problems


def dq_column_types(df: DataFrame) -> DataFrame:
    """One row: present columns of the wrong type (dates must be timestamps, count numeric)."""
    problems = column_type_problems(df.schema)
    return _spark(df).createDataFrame(
        [(FAILED if problems else PASSED, problems)], "status string, problems array<string>"
    )


def dq_null_profile(
    df: DataFrame, threshold: float = 0.05, columns: tuple[str, ...] = CRITICAL_COLUMNS
) -> DataFrame:
    """Per critical column present: NULL count and share; FAILED strictly above the threshold."""
    present = [c for c in columns if c in df.columns]
    if not present:
        return _spark(df).createDataFrame(
            [], "column_name string, null_count bigint, null_percentage double, total_rows bigint, status string"
        )
    counts = df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in present],
    )
    long = counts.select(
        "total_rows",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in present])
        ).alias("p"),
    )
    share = F.try_divide(F.col("p.null_count").cast("double"), F.col("total_rows"))
    return long.select(
        F.col("p.column_name").alias("column_name"),
        F.col("p.null_count").alias("null_count"),
        (share * F.lit(100.0)).alias("null_percentage"),
        "total_rows",
        _status(F.coalesce(share > F.lit(threshold), F.lit(False))).alias("status"),
    )


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """Rows per key value, NULL as one value; partial aggregation absorbs hot keys."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def _repeated(key: str) -> F.Column:
    """A key other than NULL with several rows. As one product the test stays above the
    aggregate, so that totals and samples share its shuffle and the table is read once."""
    return F.col("n") * F.col(key).isNotNull().cast("long") > 1


def dq_duplicates(df: DataFrame, key: str = "commit_sha", samples: int = 5) -> DataFrame:
    """One row: surplus rows per key (NULLs equal), their share, the smallest repeated keys."""
    schema = (
        "duplicate_count bigint, duplicate_percentage double, total_rows bigint, "
        "sample_duplicates array<string>, status string"
    )
    if key not in df.columns:
        return _spark(df).createDataFrame([(None, None, None, [], FAILED)], schema)
    per_key = key_counts(df, key)
    totals = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("duplicate_count"),
    )
    sample = (
        per_key.where(_repeated(key))
        .select(F.col(key).cast("string").alias("k"))
        .orderBy("k")
        .limit(samples)
        .agg(F.sort_array(F.collect_list("k")).alias("sample_duplicates"))
    )
    one = totals.unionByName(sample, allowMissingColumns=True).agg(
        F.max("total_rows").alias("total_rows"),
        F.max("duplicate_count").alias("duplicate_count"),
        F.coalesce(F.first("sample_duplicates", ignorenulls=True), F.array().cast("array<string>")).alias(
            "sample_duplicates"
        ),
    )
    return one.select(
        "duplicate_count",
        (F.try_divide(F.col("duplicate_count").cast("double"), F.col("total_rows")) * F.lit(100.0)).alias(
            "duplicate_percentage"
        ),
        "total_rows",
        "sample_duplicates",
        F.when(F.col("duplicate_count") > 0, F.lit(WARNING)).otherwise(F.lit(PASSED)).alias("status"),
    )


def dq_min_rows(df: DataFrame, min_rows: int = 10) -> DataFrame:
    """One row: the row count, the minimum, FAILED below it."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count",
        F.lit(min_rows).cast("int").alias("min_rows"),
        _status(F.col("row_count") < min_rows).alias("status"),
    )


def dq_report(results: DataFrame) -> DataFrame:
    """Totals of check results by status and the success rate in percent (0 without checks)."""
    return results.agg(
        F.count(F.lit(1)).alias("total_checks"),
        F.count_if(F.col("status") == PASSED).alias("passed"),
        F.count_if(F.col("status") == FAILED).alias("failed"),
        F.count_if(F.col("status") == WARNING).alias("warnings"),
    ).select(
        "total_checks",
        "passed",
        "failed",
        "warnings",
        F.coalesce(
            F.round(F.try_divide(F.col("passed") * F.lit(100.0), F.col("total_checks")), 2), F.lit(0.0)
        ).alias("success_rate"),
    )


def dq_row_contract(raw: DataFrame) -> DataFrame:
    """Every raw row with its contract violations (in field order) and a ``valid`` flag.

    After stripping white space: the sha must have 40 characters, five texts must be
    non-empty, both dates present and the comment count at least 0.
    """

    def blank(c: str) -> F.Column:
        return F.coalesce(F.length(strip_whitespace(F.col(c))) == 0, F.lit(True))

    checks = [
        ("commit_sha", F.coalesce(F.length(strip_whitespace(F.col("commit_sha"))) != 40, F.lit(True))),
        ("author_name", blank("author_name")),
        ("author_email", blank("author_email")),
        ("author_date", F.col("author_date").isNull()),
        ("committer_name", blank("committer_name")),
        ("committer_email", blank("committer_email")),
        ("committer_date", F.col("committer_date").isNull()),
        ("commit_message", blank("commit_message")),
        ("comment_count", F.coalesce(F.col("comment_count") < 0, F.lit(True))),
    ]
    violations = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull()
    )
    return raw.withColumn("violations", violations).select(
        *raw.columns, (F.size("violations") == 0).alias("valid"), "violations"
    )


CONTRACT_TABLE = "commits_checked"
CONTRACT_COLUMNS = RAW_COMMIT_COLUMNS + ["valid", "violations"]


def split_by_contract(warehouse, checked: DataFrame) -> None:
    """Write checked rows once, partitioned by ``valid``: ``valid=true`` is the accepted
    output, ``valid=false`` the quarantine with each row's violations."""
    warehouse.ensure("raw")
    checked.write.mode("overwrite").partitionBy("valid").saveAsTable(warehouse.table("raw", CONTRACT_TABLE))


def accepted_rows(warehouse) -> DataFrame:
    return warehouse.read("raw", CONTRACT_TABLE).where(F.col("valid")).select(*RAW_COMMIT_COLUMNS)


def quarantined_rows(warehouse) -> DataFrame:
    return warehouse.read("raw", CONTRACT_TABLE).where(~F.col("valid")).select(*RAW_COMMIT_COLUMNS, "violations")


def dq_unique(df: DataFrame, key: str = "commit_sha", count_null: bool = False) -> DataFrame:
    """Key values that occur in more than one row, with their row count."""
    repeated = key_counts(df, key).where(F.col("n") > 1)
    if not count_null:
        repeated = repeated.where(F.col(key).isNotNull())
    return repeated.select(key, F.col("n").alias("occurrences"))


def dq_not_null(tables: dict[str, DataFrame], declared: dict[str, tuple[str, ...]] = NOT_NULL_COLUMNS) -> DataFrame:
    """One row per declared (table, column): NULL cells and PASSED only at zero."""
    parts = []
    for table_name, columns in declared.items():
        df = tables[table_name]
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        parts.append(
            counts.select(
                F.explode(
                    F.array(
                        *[
                            F.struct(
                                F.lit(table_name).alias("table_name"),
                                F.lit(c).alias("column_name"),
                                F.col(c).alias("null_count"),
                            )
                            for c in columns
                        ]
                    )
                ).alias("r")
            ).select("r.*")
        )
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result.withColumn("status", _status(F.col("null_count") > 0))


def dq_expression(mart: DataFrame, expression: str = "engagement_score >= 0") -> DataFrame:
    """Rows for which the declared expression is false; a NULL result passes."""
    return mart.where(~F.expr(expression))


def email_is_invalid(c: F.Column) -> F.Column:
    return c.isNotNull() & ~c.rlike(EMAIL_ADDRESS)


def dq_email_format(df: DataFrame, max_invalid: int = 10, column: str = "author_email") -> DataFrame:
    """One row: emails failing the address pattern (NULL not counted) and the status."""
    return df.agg(
        F.count_if(email_is_invalid(F.col(column))).alias("invalid_count"),
        F.count(F.lit(1)).alias("total_rows"),
    ).select("invalid_count", "total_rows", _status(F.col("invalid_count") >= max_invalid).alias("status"))


def dq_freshness(df: DataFrame, check_time: dt.datetime, max_age_days: int = 1) -> DataFrame:
    """One row: the newest ``loaded_at``, its age in whole days at ``check_time``, the status."""
    newest = df.agg(F.max("loaded_at").alias("newest_loaded_at"))
    age_micros = F.unix_micros(F.lit(check_time).cast("timestamp")) - F.unix_micros(F.col("newest_loaded_at"))
    age = F.floor(age_micros / F.lit(86_400_000_000)).cast("long")
    return newest.select(
        "newest_loaded_at",
        age.alias("age_days"),
        _status(F.coalesce(age > max_age_days, F.lit(False))).alias("status"),
    )


@dataclass
class GateResult:
    """The gate's four check rows, their summary and whether the batch may pass."""

    results: DataFrame
    report: DataFrame
    passed: bool


class QualityGateFailed(RuntimeError):
    """Raised after reporting when a check fails and the gate is set to stop the run."""

    def __init__(self, result: GateResult):
        super().__init__("data quality gate failed")
        self.result = result


def quality_profile(raw: DataFrame, key: str, columns: tuple[str, ...]) -> dict:
    """Everything the gate needs, from one shuffle on the key with partial aggregation.

    Rows are first reduced per key (row count, NULL counts, invalid shas), which totals and samples
    both read from the cache; one global row and five keys are all that is collected.
    """
    per_key = raw.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        (F.count_if(~sha_is_valid(F.col("commit_sha"))) if "commit_sha" in raw.columns else F.lit(0).cast("long")).alias("bad_sha"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in columns],
    ).persist()
    totals = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("total_rows"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("duplicate_count"),
        F.coalesce(F.sum("bad_sha"), F.lit(0)).alias("invalid_sha"),
        *[F.coalesce(F.sum(f"null_{c}"), F.lit(0)).alias(f"null_{c}") for c in columns],
    )
    samples = (
        per_key.where((F.col("n") > 1) & F.col(key).isNotNull())
        .select(F.col(key).cast("string").alias("sample"))
        .orderBy("sample")
        .limit(5)
    )
    try:
        rows = totals.unionByName(samples, allowMissingColumns=True).collect()
    finally:
        per_key.unpersist()
    profile = next(r for r in rows if r["total_rows"] is not None).asDict()
    profile["sample_duplicates"] = sorted(r["sample"] for r in rows if r["sample"] is not None)
    profile.pop("sample", None)
    return profile


def run_quality_gate(
    raw: DataFrame,
    threshold: float = 0.05,
    key: str = "commit_sha",
    min_rows: int = 10,
    fail_on_error: bool = True,
) -> GateResult:
    """Schema, null, duplicate and row-count checks with messages and JSON details.

    Raises ``QualityGateFailed`` after building the report when a check fails and
    ``fail_on_error`` is set; a warning never stops the run.
    """
    spark = _spark(raw)
    missing = [c for c in REQUIRED_COLUMNS if c not in raw.columns]
    present = tuple(c for c in CRITICAL_COLUMNS if c in raw.columns)
    has_key = key in raw.columns
    profile = (
        quality_profile(raw, key, present)
        if has_key
        else {"total_rows": raw.count(), "invalid_sha": raw.where(~sha_is_valid(F.col("commit_sha"))).count() if "commit_sha" in raw.columns else 0, **{f"null_{c}": raw.where(F.col(c).isNull()).count() for c in present}}
    )
    total = int(profile["total_rows"])
    rows = []

    if missing:
        rows.append(("schema_validation", FAILED, f"Missing required columns: {missing}", {"missing_columns": missing}))
    else:
        invalid = int(profile.get("invalid_sha", 0))
        type_problems = column_type_problems(raw.schema)
        problems = ([f"{invalid} invalid commit SHAs"] if invalid else []) + [
            f"{c} has the wrong type" for c in type_problems
        ]
        rows.append(
            (
                "schema_validation",
                FAILED if problems else PASSED,
                "; ".join(problems) if problems else "Schema validation passed",
                {"invalid_sha_count": invalid, "type_problems": type_problems},
            )
        )

    nulls = {}
    failing = []
    for c in present:
        n = int(profile[f"null_{c}"])
        share = n / total if total else None
        nulls[c] = {
            "null_count": n,
            "null_percentage": None if share is None else round(share * 100, 2),
            "total_rows": total,
        }
        if share is not None and share > threshold:
            failing.append(c)
    rows.append(
        (
            "null_validation",
            FAILED if failing else PASSED,
            f"Columns with more than {threshold:.0%} NULLs: {failing}" if failing else "Null validation passed",
            nulls,
        )
    )

    if has_key:
        dups = int(profile["duplicate_count"])
        rows.append(
            (
                "duplicate_detection",
                WARNING if dups else PASSED,
                f"Found {dups} duplicate records" if dups else "No duplicates found",
                {
                    "duplicate_count": dups,
                    "duplicate_percentage": round(dups / total * 100, 2) if total else None,
                    "sample_duplicates": profile["sample_duplicates"],
                },
            )
        )
    else:
        rows.append(("duplicate_detection", FAILED, f"Key column {key} not found", {"key": key}))

    rows.append(
        (
            "row_count_validation",
            FAILED if total < min_rows else PASSED,
            f"Row count {total} {'below' if total < min_rows else 'meets'} minimum {min_rows}",
            {"row_count": total, "min_rows": min_rows},
        )
    )

    results = spark.createDataFrame(
        [(c, s, m, json.dumps(d, sort_keys=True)) for c, s, m, d in rows],
        "check string, status string, message string, details string",
    )
    passed = all(s != FAILED for _, s, _, _ in rows)
    statuses = [s for _, s, _, _ in rows]
    log.info(
        "quality gate: %d checks, %d passed, %d failed, %d warnings, success rate %.2f%%",
        len(rows), statuses.count(PASSED), statuses.count(FAILED), statuses.count(WARNING),
        100.0 * statuses.count(PASSED) / len(rows),
    )
    result = GateResult(results=results, report=dq_report(results), passed=passed)
    if not passed and fail_on_error:
        raise QualityGateFailed(result)
    return result


def dq_gate(raw: DataFrame, fail_on_error: bool = True, **kwargs) -> DataFrame:
    """The gate's verdict per check: check, status and whether it passed (not FAILED)."""
    try:
        result = run_quality_gate(raw, fail_on_error=fail_on_error, **kwargs)
    except QualityGateFailed as failure:
        failure.verdict = failure.result.results.select(
            "check", "status", (F.col("status") != FAILED).alias("passed")
        )
        raise
    return result.results.select("check", "status", (F.col("status") != FAILED).alias("passed"))
