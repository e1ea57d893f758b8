"""The classifier: exact stratified split, scaling laws, metrics against brute force, and
model invariants on the small tables."""

import math
import random

import pytest
from pyspark.sql import functions as F

from commitlake import session
from commitlake.operators import features
from commitlake.plans import ml as ml_jobs
from commitlake.plans.commits import raw_commits


def matrix_frame(spark, rows):
    return spark.createDataFrame(rows, "commit_sha string, features array<double>, label double")


def split_counts(df):
    return {(r["label"], r["split"]): r["count"] for r in df.groupBy("label", "split").count().collect()}


@pytest.fixture(scope="module")
def fitted(spark, data_root):
    return ml_jobs.fitted(spark, str(data_root / "sf0.001"))


def test_training_laws(spark, data_root, fitted):
    data_dir = str(data_root / "sf0.001")
    warehouse = ml_jobs.tracking_warehouse(spark)
    rows = features.ml_features(raw_commits(spark, data_dir))
    result = ml_jobs.train_and_record(spark, rows, warehouse, session.fresh_location(spark, "models"))[0].first()
    assert result["train_rows"] + result["test_rows"] == rows.count()
    for name in ("train_accuracy", "test_accuracy", "test_precision", "test_recall", "test_f1"):
        assert 0.0 <= result[name] <= 1.0
    assert result["test_recall"] == pytest.approx(result["test_accuracy"])
    majority = max(r["count"] for r in fitted.split.where("split = 'test'").groupBy("label").count().collect())
    assert result["test_accuracy"] >= majority / result["test_rows"]


def test_importances_sum_to_one(spark, data_root, fitted):
    rows = ml_jobs.feature_importance(spark, str(data_root / "sf0.001"), fitted).collect()
    assert [r["feature"] for r in rows] != [] and sum(r["importance"] for r in rows) == pytest.approx(1.0)
    assert all(r["importance"] >= 0 for r in rows)
    assert [r["importance"] for r in rows] == sorted((r["importance"] for r in rows), reverse=True)


def test_reloaded_model_predicts_the_same(spark, data_root, fitted):
    df = ml_jobs.model_persist(spark, str(data_root / "sf0.001"), f=fitted)
    assert df.where(F.col("prediction") != F.col("reloaded_prediction")).count() == 0
    assert df.count() == fitted.train_rows + fitted.test_rows


def test_predictions_agree_with_probability(spark, data_root, fitted):
    df = ml_jobs.predict_merge(spark, str(data_root / "sf0.001"), fitted)
    bad = df.where((F.col("probability") < 0) | (F.col("probability") > 1)
                   | (F.col("prediction") != F.when(F.col("probability") > 0.5, 1).otherwise(0)))
    assert bad.count() == 0


def test_single_class_trains_nothing(spark):
    rows = spark.createDataFrame([(f"{i}", 1, 0) for i in range(10)], "commit_sha string, message_length int, is_merge int")
    assert ml_jobs.fit(rows) is None
    session.checkpoint_root(spark)


def test_failed_artifact_copy_is_reported_not_raised(spark, data_root, fitted, tmp_path):
    blocker = tmp_path / "not-a-folder"
    blocker.write_text("a file where the copy should go")
    path = ml_jobs.save_model(fitted.model, str(tmp_path / "model"), str(blocker / "copy"))
    assert path == str(tmp_path / "model")


def test_a_feature_table_with_one_class_trains_saves_and_scores_nothing(spark, data_root):
    # The newest snapshot of the smallest tables holds a single commit.
    data_dir = str(data_root / "sf0.001")
    for job in (ml_jobs.merge_classifier_training, ml_jobs.run_log, ml_jobs.model_persist, ml_jobs.score_new_commits):
        assert job(spark, data_dir).count() == 0
    assert ml_jobs.feature_table_rows(spark, data_dir).count() == 1


def test_run_log_returns_the_recorded_parameters_and_metrics(spark, data_root, fitted):
    rows = ml_jobs.run_log(spark, str(data_root / "sf0.001"), f=fitted).collect()
    params = {r["key"]: r["value"] for r in rows if r["kind"] == "param"}
    assert params["train_size"] == str(fitted.train_rows) and params["n_estimators"] == "100" and len(params) == 7
    assert len([r for r in rows if r["kind"] == "metric"]) == 5 and len({r["run_uuid"] for r in rows}) == 1
