"""The batch pipeline over a warehouse: land, transform-load, gate, models, features, train.

Each stage reads only stored tables and writes its own, so any stage can be rerun alone after
a stop. Every function takes a ``Warehouse`` (catalog databases under one location); the
``(spark, data_dir)`` jobs at the end build a fresh warehouse per run.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlake import session
from commitlake.operators import features, marts, quality, reports, staging, transform
from commitlake.plans import ml as ml_jobs
from commitlake.plans.api import ingest_responses
from commitlake.plans.commits import DEFAULT_AS_OF, commit_docs
from commitlake.schemas import LANDED_DOCUMENT, STAGING_COLUMNS
from commitlake.sources import snapshots
from commitlake.sources.tables import read_table
from commitlake.sources.warehouse import (
    ANALYTICS,
    MART_SCHEMA,
    RAW,
    STAGING,
    Warehouse,
    fallback_scan,
    table_scan,
    truncate_load,
)

log = logging.getLogger(__name__)

RAW_TABLE = "commits"
MART_TABLE = "commit_metrics"
FEATURE_TABLE = "ml_features"
STAGING_VIEW = "stg_commits"


def new_warehouse(spark: SparkSession, label: str = "warehouse") -> Warehouse:
    session.configure(spark)
    return Warehouse(spark, session.fresh_location(spark, label), namespace=f"w{uuid.uuid4().hex[:8]}_")


# --- transform and load --------------------------------------------------------------------


@dataclass
class LoadResult:
    snapshot_object: str
    rows_loaded: int
    merge_distribution: DataFrame
    repo_merge_rate: DataFrame


def load_latest_snapshot(warehouse: Warehouse, docs: DataFrame, as_of: dt.datetime) -> LoadResult:
    """Transform the newest snapshot and replace the raw table with it (full refresh)."""
    name = snapshots.newest_snapshot(docs)
    raw = transform.transform_commits(docs.where(F.col("snapshot_object") == name), as_of)
    count = truncate_load(warehouse, RAW, RAW_TABLE, raw)
    stored = table_scan(warehouse, RAW, RAW_TABLE)
    result = LoadResult(name, count, reports.merge_distribution(stored), reports.repo_merge_rate(stored))
    shares = result.merge_distribution.first()
    log.info(
        "loaded %d rows from %s; merges %s (%s%%), regular %s (%s%%)",
        count, name, shares["merge_commits"], shares["merge_pct"], shares["regular_commits"], shares["regular_pct"],
    )
    for row in result.repo_merge_rate.collect():
        log.info("repository %s: %d commits, %d merges, %s%%", *row)
    return result


def snapshot_transform_load(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Load the newest snapshot into a fresh raw table and return the stored rows."""
    wh = new_warehouse(spark)
    load_latest_snapshot(wh, commit_docs(spark, data_dir), as_of)
    return wh.read(RAW, RAW_TABLE)


# --- quality gate --------------------------------------------------------------------------


def raw_quality_gate(spark: SparkSession, data_dir: str, fail_on_error: bool = False) -> DataFrame:
    """The four checks with messages and JSON details, over the freshly loaded raw table."""
    wh = new_warehouse(spark)
    load_latest_snapshot(wh, commit_docs(spark, data_dir), DEFAULT_AS_OF)
    return quality.run_quality_gate(wh.read(RAW, RAW_TABLE), fail_on_error=fail_on_error).results


# --- models ----------------------------------------------------------------------------------

@dataclass
class ModelBuild:
    mart: DataFrame
    tests: DataFrame
    passed: bool


def model_tests(raw: DataFrame, stg: DataFrame, mart: DataFrame) -> DataFrame:
    """The declared model tests with their failing-row counts."""
    not_null = quality.dq_not_null({"raw": raw, "staging": stg, "mart": mart}).select(
        F.concat_ws(".", F.lit("not_null"), "table_name", "column_name").alias("test"),
        F.col("null_count").alias("failing_rows"),
    )
    parts = [not_null]
    for name, df in (("raw", raw), ("staging", stg), ("mart", mart)):
        dups = quality.dq_unique(df).agg(F.coalesce(F.sum("occurrences"), F.lit(0)).cast("long").alias("failing_rows"))
        parts.append(dups.select(F.lit(f"unique.{name}.commit_sha").alias("test"), "failing_rows"))
    parts.append(
        quality.dq_expression(mart).agg(F.count(F.lit(1)).alias("failing_rows")).select(
            F.lit("expression_is_true.mart.engagement_score").alias("test"), "failing_rows"
        )
    )
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result.withColumn("status", F.when(F.col("failing_rows") > 0, "FAILED").otherwise("PASSED"))


def publish_layers(warehouse: Warehouse, mart_layer: str = MART_SCHEMA) -> tuple[DataFrame, DataFrame]:
    """Publish staging as a view over the raw table and the mart as a table (replaced)."""
    warehouse.publish_view(STAGING, STAGING_VIEW, staging.view_sql(warehouse.table(RAW, RAW_TABLE)))
    stg = warehouse.read(STAGING, STAGING_VIEW).select(*STAGING_COLUMNS)
    truncate_load(warehouse, mart_layer, MART_TABLE, marts.commit_metrics(stg))
    return stg, table_scan(warehouse, mart_layer, MART_TABLE)


def build_models(warehouse: Warehouse, mart_layer: str = MART_SCHEMA) -> ModelBuild:
    """Publish staging and the mart, then run the declared model tests."""
    stg, mart = publish_layers(warehouse, mart_layer)
    tests = model_tests(warehouse.read(RAW, RAW_TABLE), stg, mart).cache()
    failing = tests.where(F.col("status") == "FAILED").collect()
    for row in failing:
        log.warning("model test %s failed on %d rows", row["test"], row["failing_rows"])
    return ModelBuild(mart, tests, not failing)


def warehouse_models_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish staging and the mart from the loaded raw table; return the mart."""
    wh = new_warehouse(spark)
    load_latest_snapshot(wh, commit_docs(spark, data_dir), DEFAULT_AS_OF)
    return build_models(wh).mart


# --- features --------------------------------------------------------------------------------


def build_features(warehouse: Warehouse) -> tuple[str, DataFrame]:
    """Features of the mart if the analytics schema has it, else of the raw table.

    Only a missing table falls back. A failed write of the feature table is logged and the
    computed rows are still returned.
    """
    source, df = fallback_scan(warehouse, [(ANALYTICS, MART_TABLE), (RAW, RAW_TABLE)])
    return source, feature_table_sink(warehouse, features.ml_features(df))


def feature_table_sink(warehouse: Warehouse, rows: DataFrame) -> DataFrame:
    """Replace the feature table, schema included; a failed write is logged, not raised."""
    try:
        truncate_load(warehouse, ANALYTICS, FEATURE_TABLE, rows)
        return table_scan(warehouse, ANALYTICS, FEATURE_TABLE)
    except Exception as error:
        log.error("writing the feature table failed: %s", error)
        return rows


def feature_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the newest snapshot, then build and store the feature table."""
    wh = new_warehouse(spark)
    load_latest_snapshot(wh, commit_docs(spark, data_dir), DEFAULT_AS_OF)
    return build_features(wh)[1]


# --- full run --------------------------------------------------------------------------------

STAGES = ("ingest", "transform_load", "validate", "models", "features", "train")


def landed_documents(spark: SparkSession, data_dir: str, landing_root: str) -> DataFrame:
    """Existing landed documents plus the snapshots written under ``landing_root``, whose
    landing time is their files' modification time."""
    docs = commit_docs(spark, data_dir)
    new = spark.read.schema(LANDED_DOCUMENT).json(f"{landing_root}/*/*/*").select(
        "*", F.col("_metadata.file_modification_time").alias("object_modified_at")
    )
    return docs.unionByName(new.select(*docs.columns))


def run_pipeline(
    spark: SparkSession, data_dir: str, warehouse: Warehouse, landing_root: str, start_at: str = STAGES[0]
) -> DataFrame:
    """Run the six stages in order; the first failure marks later stages SKIPPED.

    Every stage reads only stored tables (the landing folder and the warehouse), so after a stop
    the run can resume with ``start_at`` naming the first stage to run; stages before it are
    not run again and are reported SKIPPED.
    """
    if start_at not in STAGES:
        raise ValueError(f"unknown stage {start_at!r}; stages are {STAGES}")
    first = STAGES.index(start_at)
    statuses: list[tuple[str, int, str]] = []
    failed = False
    docs = commit_docs(spark, data_dir)
    newest = session.newest_instant(docs, "object_modified_at")
    as_of = max(DEFAULT_AS_OF, newest + dt.timedelta(minutes=1)) if newest else DEFAULT_AS_OF

    def ingest():
        ingest_responses(spark, read_table(spark, data_dir, "api_responses"), as_of, landing_root)
        return True

    def load():
        load_latest_snapshot(warehouse, landed_documents(spark, data_dir, landing_root), as_of)
        return True

    def validate():
        quality.run_quality_gate(warehouse.read(RAW, RAW_TABLE), fail_on_error=True)
        return True

    def models():
        return build_models(warehouse).passed

    def feats():
        build_features(warehouse)
        return True

    def train():
        ml_jobs.train_and_record(
            spark, warehouse.read(ANALYTICS, FEATURE_TABLE), warehouse, f"{warehouse.location}/models"
        )
        return True

    for position, (stage, step) in enumerate(zip(STAGES, (ingest, load, validate, models, feats, train)), start=1):
        if failed or position - 1 < first:
            statuses.append((stage, position, "SKIPPED"))
            continue
        try:
            ok = step()
        except Exception as error:
            log.error("stage %s failed: %s", stage, error)
            ok = False
        if not ok:
            failed = True
        statuses.append((stage, position, "SUCCEEDED" if ok else "FAILED"))
    return spark.createDataFrame(statuses, "stage string, position int, status string")


def full_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole pipeline into a fresh warehouse; one status row per stage."""
    wh = new_warehouse(spark)
    return run_pipeline(spark, data_dir, wh, f"{wh.location}/landing")


# --- post-run checks -------------------------------------------------------------------------

PUBLISHED = (("raw.commits", RAW, RAW_TABLE), ("analytics.commit_metrics", MART_SCHEMA, MART_TABLE),
             ("analytics.ml_features", ANALYTICS, FEATURE_TABLE))


def table_populated(warehouse: Warehouse) -> DataFrame:
    rows = []
    for label, layer, name in PUBLISHED:
        present = warehouse.exists(layer, name)
        count = warehouse.read(layer, name).count() if present else 0
        rows.append((label, present, count, "PASSED" if present and count > 0 else "FAILED"))
    return warehouse.spark.createDataFrame(rows, "table_name string, present boolean, row_count bigint, status string")


def dq_table_populated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the raw, mart and feature tables exist and hold rows after load, models, features."""
    wh = new_warehouse(spark)
    load_latest_snapshot(wh, commit_docs(spark, data_dir), DEFAULT_AS_OF)
    build_models(wh)
    build_features(wh)
    return table_populated(wh)


INTEGRATION_COLUMNS = ("commit_sha", "author_name", "author_email", "author_date", "commit_message", "comment_count")


def integration_checks(warehouse: Warehouse, as_of: dt.datetime) -> DataFrame:
    """Post-run checks of the published tables: one row per check with its observed value."""
    spark = warehouse.spark
    rows: list[tuple[str, int | None, str]] = []
    populated = {r["table_name"]: r for r in table_populated(warehouse).collect()}
    for check, label in (("raw_populated", "raw.commits"), ("mart_populated", "analytics.commit_metrics"),
                         ("features_populated", "analytics.ml_features")):
        r = populated[label]
        rows.append((check, r["row_count"], r["status"]))
    if warehouse.exists(RAW, RAW_TABLE):
        raw = warehouse.read(RAW, RAW_TABLE)
        missing = [c for c in INTEGRATION_COLUMNS if c not in raw.columns]
        rows.append(("raw_required_columns", len(missing), "FAILED" if missing else "PASSED"))
        nulls = quality.dq_not_null({"raw": raw}, {"raw": quality.NOT_NULL_COLUMNS["raw"]}).agg(F.sum("null_count")).first()[0]
        rows.append(("raw_not_null", int(nulls), "FAILED" if nulls else "PASSED"))
        fresh = quality.dq_freshness(raw, as_of).first()
        rows.append(("raw_freshness", fresh["age_days"], fresh["status"]))
        dup_keys = quality.dq_unique(raw, count_null=True).count()
        rows.append(("raw_duplicate_shas", dup_keys, "FAILED" if dup_keys else "PASSED"))
        email = quality.dq_email_format(raw).first()
        rows.append(("raw_email_format", email["invalid_count"], email["status"]))
    else:
        for check in ("raw_required_columns", "raw_not_null", "raw_freshness", "raw_duplicate_shas", "raw_email_format"):
            rows.append((check, None, "FAILED"))
    return spark.createDataFrame(rows, "check_name string, observed bigint, status string")


def warehouse_integration_checks(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Run the full pipeline into a fresh warehouse, then check what it published.

    ``as_of`` is the time of the check; without it the load is checked right after it was made.
    """
    wh = new_warehouse(spark)
    run_pipeline(spark, data_dir, wh, f"{wh.location}/landing")
    if as_of is None and wh.exists(RAW, RAW_TABLE):
        as_of = session.newest_instant(wh.read(RAW, RAW_TABLE), "loaded_at")
    return integration_checks(wh, as_of or DEFAULT_AS_OF)


def latest_snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents of the newest landed snapshot."""
    return snapshots.latest_snapshot_scan(commit_docs(spark, data_dir))
