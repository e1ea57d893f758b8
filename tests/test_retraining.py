"""Which of two classifiers serves, on made-up feature rows."""

import datetime as dt

import pytest
from commitlake.plans import retraining
from commitlake.plans.ml import tracking_warehouse

NEW = dt.datetime(2024, 6, 30, tzinfo=dt.timezone.utc)
OLD = NEW - dt.timedelta(days=31)


def feature_rows(spark, old_rule, new_rule):
    """Rows whose label follows the message length: by one rule in older landings, by another in recent ones."""
    rows = [(f"{k}{at:%j}", at, 10 * (k % 10), int(rule(k % 10))) for at, rule in ((OLD, old_rule), (NEW, new_rule)) for k in range(100)]
    return spark.createDataFrame(rows, "commit_sha string, object_modified_at timestamp, message_length int, is_merge int")


def test_one_class_trains_and_changes_nothing(spark):
    wh = tracking_warehouse(spark)
    rows = feature_rows(spark, lambda k: True, lambda k: k < 5)
    assert retraining.retrain(wh, rows, "unused").count() == 0 and retraining.retrain(wh, rows.limit(0), "unused").count() == 0
    assert not wh.exists("tracking", retraining.SERVING_TABLE)
