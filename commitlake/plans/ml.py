"""Training, evaluation and scoring jobs for the merge-commit classifier.

Two inputs matter. Jobs that inspect the method (matrix, split, scaling, forest, metrics) run over
every landed commit. Training for use, and what follows from it (run record, saved model, scores), runs
over the feature table: the newest snapshot's commits. A fit is passed from job to job explicitly; a
job called without one makes its own.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlake import session
from commitlake.operators import features, ml, transform
from commitlake.plans.commits import DEFAULT_AS_OF, commit_docs, raw_commits
from commitlake.sources import snapshots
from commitlake.sources.warehouse import RUNS, Warehouse

EXPERIMENT = "commit-analysis"

log = logging.getLogger(__name__)


@dataclass
class Fitted:
    names: list[str]
    split: DataFrame
    scaler: ml.Scaler
    model: PipelineModel
    train_rows: int
    test_rows: int


def fit(feature_rows: DataFrame) -> Fitted | None:
    """Split, scale and fit on feature rows; None when fewer than two label classes exist."""
    matrix = session.checkpoint(ml.feature_matrix(feature_rows))
    if matrix.select("label").distinct().limit(2).count() < 2:
        return None
    split = session.checkpoint(ml.stratified_split(matrix))
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    scaler = ml.fit_scaler(split)
    model = ml.fit_model(split, scaler)
    return Fitted(ml.present_features(feature_rows), split, scaler, model, counts.get("train", 0), counts.get("test", 0))


def fitted(spark: SparkSession, data_dir: str) -> Fitted | None:
    """The classifier fitted on the feature rows of every landed commit."""
    return fit(features.ml_features(raw_commits(spark, data_dir)))


def feature_table_rows(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The rows the feature table holds after a load: features of the newest snapshot's commits."""
    newest = snapshots.latest_snapshot_scan(commit_docs(spark, data_dir))
    return features.ml_features(transform.transform_commits(newest, as_of))


def _require(spark: SparkSession, data_dir: str, result: Fitted | None) -> Fitted:
    result = result or fitted(spark, data_dir)
    if result is None:
        raise ValueError("the feature rows hold fewer than two label classes; no model was trained")
    return result


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thirteen model features in fixed order with the merge label."""
    return ml.feature_matrix(features.ml_features(raw_commits(spark, data_dir)))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seeded 80/20 split with exact class proportions; nothing is trained."""
    return ml.stratified_split(session.checkpoint(feature_matrix(spark, data_dir)))


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both splits standardised with the training statistics; nothing is trained."""
    return ml.standard_scale(session.checkpoint(stratified_split(spark, data_dir)))


def train_forest(spark: SparkSession, data_dir: str, f: Fitted | None = None) -> DataFrame:
    """A description of the fitted forest."""
    f = _require(spark, data_dir, f)
    return spark.createDataFrame(
        [(len(ml.forest_stage(f.model).trees), ml.max_depth_reached(f.model), len(f.scaler.means), f.train_rows)],
        "num_trees int, max_depth_reached int, num_features int, train_rows bigint",
    )


def predictions(spark: SparkSession, data_dir: str, f: Fitted | None = None) -> DataFrame:
    f = _require(spark, data_dir, f)
    return ml.predict(f.model, f.split, ["commit_sha", "split", "label"])


def predict_merge(spark: SparkSession, data_dir: str, f: Fitted | None = None) -> DataFrame:
    """Probability and predicted class for every training and test row."""
    return predictions(spark, data_dir, f)


def accuracy(spark: SparkSession, data_dir: str, f: Fitted | None = None) -> DataFrame:
    """Training and test accuracy."""
    return ml.accuracy(predictions(spark, data_dir, f))


def weighted_metrics(spark: SparkSession, data_dir: str, f: Fitted | None = None) -> DataFrame:
    """Support-weighted test precision, recall and F1."""
    return ml.weighted_metrics(predictions(spark, data_dir, f).where(F.col("split") == "test"))


def feature_importance(spark: SparkSession, data_dir: str, f: Fitted | None = None) -> DataFrame:
    """The forest's feature importances, highest first."""
    f = _require(spark, data_dir, f)
    return ml.feature_importance(spark, f.model, f.names)


def save_model(model: PipelineModel, path: str, artifact_path: str | None = None) -> str:
    """Write the fitted pipeline (scaler stage and forest) to a new ``path``; then, best
    effort, a copy to ``artifact_path``. A failed copy is logged, never raised. Existing
    paths are never overwritten."""
    model.write().save(path)
    if artifact_path:
        try:
            model.write().save(artifact_path)
        except Exception as error:
            log.warning("copying the model to %s failed: %s", artifact_path, error)
    return path


def model_persist(
    spark: SparkSession, data_dir: str, path: str | None = None, artifact_path: str | None = None, f: Fitted | None = None
) -> DataFrame:
    """Save the trained scaler and forest, load them back, and compare their predictions for every commit row.

    Empty when the feature table has fewer than two label classes, as nothing is trained then.
    """
    f = f or fit(feature_table_rows(spark, data_dir))
    if f is None:
        return spark.createDataFrame([], "commit_sha string, label double, prediction int, reloaded_prediction int")
    path = save_model(f.model, path or f"{session.fresh_location(spark, 'model')}/pipeline", artifact_path)
    reloaded = PipelineModel.load(path)
    matrix = feature_matrix(spark, data_dir)
    first = (
        ml.predict(f.model, matrix, ["commit_sha", "label", "features"])
        .drop("probability")
        .withColumnRenamed("prediction", "fitted_prediction")
    )
    second = ml.predict(reloaded, first, ["commit_sha", "label", "fitted_prediction"])
    return second.select(
        "commit_sha",
        "label",
        F.col("fitted_prediction").alias("prediction"),
        F.col("prediction").alias("reloaded_prediction"),
    )


@dataclass
class TrainingRun:
    run_id: str
    metrics: dict[str, float]
    params: dict[str, str]
    train_rows: int
    test_rows: int


def evaluate(spark: SparkSession, f: Fitted) -> TrainingRun:
    preds = ml.predict(f.model, f.split, ["split", "label"]).cache()
    acc = {r["split"]: r["accuracy"] for r in ml.accuracy(preds).collect()}
    wm = ml.weighted_metrics(preds.where(F.col("split") == "test")).first()
    preds.unpersist()
    metrics = {
        "train_accuracy": float(acc.get("train") or 0.0),
        "test_accuracy": float(acc.get("test") or 0.0),
        "test_precision": float(wm["test_precision"]),
        "test_recall": float(wm["test_recall"]),
        "test_f1": float(wm["test_f1"]),
    }
    params = {
        "model_type": "RandomForestClassifier",
        "n_estimators": str(ml.NUM_TREES),
        "max_depth": str(ml.MAX_DEPTH),
        "random_state": str(ml.SEED),
        "n_features": str(len(f.names)),
        "train_size": str(f.train_rows),
        "test_size": str(f.test_rows),
    }
    return TrainingRun(uuid.uuid4().hex, metrics, params, f.train_rows, f.test_rows)


def record_run(
    warehouse: Warehouse,
    run: TrainingRun,
    experiment: str = EXPERIMENT,
    started: dt.datetime | None = None,
    ended: dt.datetime | None = None,
) -> DataFrame:
    """Append one FINISHED run with its parameters and metrics; earlier runs are untouched."""
    spark = warehouse.spark
    now = dt.datetime.now(dt.timezone.utc)
    warehouse.append(
        RUNS,
        "runs",
        spark.createDataFrame(
            [(run.run_id, experiment, started or now, ended or now, "FINISHED")],
            "run_uuid string, experiment string, start_time timestamp, end_time timestamp, status string",
        ),
    )
    warehouse.append(
        RUNS,
        "run_params",
        spark.createDataFrame([(run.run_id, k, v) for k, v in run.params.items()], "run_uuid string, key string, value string"),
    )
    warehouse.append(
        RUNS,
        "run_metrics",
        spark.createDataFrame(
            [(run.run_id, k, float(v), 0, now) for k, v in run.metrics.items()],
            "run_uuid string, key string, value double, step bigint, logged_at timestamp",
        ),
    )
    params = warehouse.read(RUNS, "run_params").where(F.col("run_uuid") == run.run_id).select(
        "run_uuid", F.lit("param").alias("kind"), "key", "value"
    )
    metrics = warehouse.read(RUNS, "run_metrics").where(F.col("run_uuid") == run.run_id).select(
        "run_uuid", F.lit("metric").alias("kind"), "key", F.col("value").cast("string").alias("value")
    )
    return params.unionByName(metrics).select("run_uuid", F.lit(experiment).alias("experiment"), "kind", "key", "value")


def tracking_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, session.fresh_location(spark, "tracking"), namespace=f"w{uuid.uuid4().hex[:8]}_")


def run_log(spark: SparkSession, data_dir: str, experiment: str = EXPERIMENT, f: Fitted | None = None) -> DataFrame:
    """Record a training run's seven parameters and five metrics in the run tables.

    Empty, and nothing is recorded, when the feature table has fewer than two label classes.
    """
    f = f or fit(feature_table_rows(spark, data_dir))
    if f is None:
        return spark.createDataFrame([], "run_uuid string, experiment string, kind string, key string, value string")
    return record_run(tracking_warehouse(spark), evaluate(spark, f), experiment)


TRAINING_RESULT = (
    "run_id string, train_rows bigint, test_rows bigint, train_accuracy double, test_accuracy double, "
    "test_precision double, test_recall double, test_f1 double"
)


def train_and_record(
    spark: SparkSession, feature_rows: DataFrame, warehouse: Warehouse, model_root: str, experiment: str = EXPERIMENT
) -> tuple[DataFrame, Fitted | None]:
    """Fit, evaluate, record the run, persist the model and publish importances."""
    f = fit(feature_rows)
    if f is None:
        return spark.createDataFrame([], TRAINING_RESULT), None
    started = dt.datetime.now(dt.timezone.utc)
    run = evaluate(spark, f)
    save_model(f.model, f"{model_root}/{run.run_id}", f"{model_root}/artifacts/{run.run_id}")
    record_run(warehouse, run, experiment, started=started)
    warehouse.replace(RUNS, "feature_importance", ml.feature_importance(spark, f.model, f.names).withColumn(
        "run_uuid", F.lit(run.run_id)
    ))
    m = run.metrics
    result = spark.createDataFrame(
        [(run.run_id, run.train_rows, run.test_rows, m["train_accuracy"], m["test_accuracy"],
          m["test_precision"], m["test_recall"], m["test_f1"])],
        TRAINING_RESULT,
    )
    return result, f


def merge_classifier_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate on the rows of the feature table, recording the run."""
    session.configure(spark)
    rows = feature_table_rows(spark, data_dir)
    return train_and_record(spark, rows, tracking_warehouse(spark), session.fresh_location(spark, "models"))[0]


def score(model: PipelineModel, feature_rows: DataFrame) -> DataFrame:
    """commit_sha, probability of a merge and the predicted class for every feature row."""
    matrix = ml.feature_matrix(feature_rows)
    return ml.predict(model, matrix, ["commit_sha"])


def score_new_commits(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Score the newest snapshot's commits with the saved classifier; empty if none was trained."""
    rows = feature_table_rows(spark, data_dir, as_of)
    f = fit(rows)
    if f is None:
        return spark.createDataFrame([], "commit_sha string, probability double, prediction int")
    path = save_model(f.model, f"{session.fresh_location(spark, 'model')}/pipeline")
    return score(PipelineModel.load(path), rows)
