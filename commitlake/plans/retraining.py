"""Retraining of the merge classifier, with the serving model chosen by a contest on recent commits."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlake import session
from commitlake.operators import features, history, ml
from commitlake.plans.history import commit_versions
from commitlake.plans.ml import save_model, tracking_warehouse
from commitlake.schemas import LABEL, MODEL_FEATURES
from commitlake.sources.warehouse import RUNS, Warehouse

SERVING_TABLE = "serving_models"
RECENT_DAYS = 30
MARGIN = 0.02
RESULT = "model string, train_rows bigint, test_rows bigint, test_accuracy double, test_f1 double, serving boolean"


def choose_serving(warehouse: Warehouse, serving: str, replaced: str | None) -> None:
    """Point scoring jobs to the model at path ``serving`` and remember the one it replaces."""
    row = [(serving, replaced, dt.datetime.now(dt.timezone.utc))]
    warehouse.append(RUNS, SERVING_TABLE, warehouse.spark.createDataFrame(row, "serving string, replaced string, chosen_at timestamp"))


def serving_paths(warehouse: Warehouse) -> tuple[str, str | None]:
    """The serving model's path and that of the one it replaced."""
    newest = warehouse.read(RUNS, SERVING_TABLE).agg(F.max_by(F.struct("serving", "replaced"), "chosen_at").alias("m")).first()["m"]
    return newest["serving"], newest["replaced"]


def serving_model(warehouse: Warehouse) -> PipelineModel:
    return PipelineModel.load(serving_paths(warehouse)[0])


def roll_back(warehouse: Warehouse) -> None:
    """Let the replaced model serve again."""
    serving, replaced = serving_paths(warehouse)
    if replaced is None:
        raise LookupError("no earlier model to return to")
    choose_serving(warehouse, replaced, serving)


def retrain(warehouse: Warehouse, feature_rows: DataFrame, model_root: str, recent_days: int = RECENT_DAYS, margin: float = MARGIN) -> DataFrame:
    """Let a model of the last ``recent_days`` of landings compete with one of everything before.

    ``feature_rows`` carry ``object_modified_at``. Both models predict the recent rows' test part, which
    neither was trained on. The new one serves if its F1 is better by more than ``margin``. Both are stored
    below ``model_root``, and the warehouse records which one serves. One row per model; empty, with nothing
    trained or changed, when recent or older rows lack one of the two classes.
    """
    spark = warehouse.spark
    # Computed once, as both models and the newest landing time need them.
    used = ["commit_sha", "object_modified_at", *ml.present_features(feature_rows, [*MODEL_FEATURES, LABEL])]
    feature_rows = session.checkpoint(feature_rows.select(*used))
    newest = session.newest_instant(feature_rows, "object_modified_at")
    if newest is None:
        return spark.createDataFrame([], RESULT)
    recent = F.col("object_modified_at") >= F.lit(newest - dt.timedelta(days=recent_days))
    matrices = {name: ml.feature_matrix(feature_rows.where(part)) for name, part in (("new", recent), ("current", ~recent))}
    if any(m.select("label").distinct().count() < 2 for m in matrices.values()):
        return spark.createDataFrame([], RESULT)
    splits = {
        "current": matrices["current"].withColumn("split", F.lit("train")),
        "new": session.checkpoint(ml.stratified_split(matrices["new"])),
    }
    test = splits["new"].where(F.col("split") == "test")
    results, paths = {}, {}
    for name, split in splits.items():
        model = ml.fit_model(split, ml.fit_scaler(split))
        paths[name] = save_model(model, f"{model_root}/{name}")
        predicted = session.checkpoint(ml.predict(model, test, ["label", "split"]))
        counts = ml.accuracy(predicted).first()
        results[name] = (split.where(F.col("split") == "train").count(), counts["rows"], counts["accuracy"], ml.weighted_metrics(predicted).first()["test_f1"])
    winner = "new" if results["new"][3] - results["current"][3] > margin else "current"
    choose_serving(warehouse, paths[winner], paths["current" if winner == "new" else "new"])
    return spark.createDataFrame([(name, *results[name], name == winner) for name in ("current", "new")], RESULT)


def classifier_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on the current version of every landed commit and choose the serving model."""
    current = session.checkpoint(history.newest_versions(commit_versions(spark, data_dir)))
    return retrain(tracking_warehouse(spark), features.ml_features(current), session.fresh_location(spark, "models"))
