"""The six stages on input that passes all of them, and on input that fails each one.

All commits, people and addresses are made up for the tests.
"""

import datetime as dt
import json
import tempfile

import pytest

from commitlake.plans import pipeline
from tests.builders import AS_OF, doc, docs_frame

DONE, FAILED, SKIPPED = "SUCCEEDED", "FAILED", "SKIPPED"


def commit(number, sha=None):
    person = {"name": f"Person {number % 7}", "email": f"p{number % 7}@work.example", "date": f"2024-06-{1 + number % 28:02d}T10:00:00Z"}
    message = f"Merge branch {number}" if number % 3 == 0 else f"Speed up step {number} of the import"
    return {"sha": sha or f"{number:040x}", "commit": {"author": person, "committer": person, "message": message, "comment_count": number % 2}, "parents": [{"sha": "e" * 40}]}


def run(spark, commits, start_at="ingest"):
    """Statuses in order, and the warehouse, of a run over one recorded response."""
    folder = tempfile.mkdtemp(prefix="full-run-")
    docs_frame(spark, [doc()]).write.parquet(f"{folder}/commit_docs.parquet")
    response = [(1, "org/repo", AS_OF, 200, json.dumps(commits))]
    spark.createDataFrame(response, "response_id long, repo string, requested_at timestamp, http_status int, body string").write.parquet(f"{folder}/api_responses.parquet")
    wh = pipeline.new_warehouse(spark, "full-run-test")
    rows = pipeline.run_pipeline(spark, folder, wh, f"{wh.location}/landing", start_at).collect()
    assert [(r["stage"], r["position"]) for r in rows] == list(zip(pipeline.STAGES, range(1, 7)))
    return [r["status"] for r in rows], wh


def test_clean_input_passes_all_stages_and_ages(spark):
    statuses, wh = run(spark, [commit(k) for k in range(60)])
    assert statuses == [DONE] * 6
    assert wh.read("raw", pipeline.RAW_TABLE).count() == wh.read("analytics", pipeline.FEATURE_TABLE).count() == 60
    for days, status in ((0, "PASSED"), (60, FAILED)):
        checks = {r["check_name"]: r["status"] for r in pipeline.integration_checks(wh, AS_OF + dt.timedelta(days=days)).collect()}
        assert checks["raw_freshness"] == status and checks["raw_duplicate_shas"] == checks["features_populated"] == checks["mart_populated"] == "PASSED"
    populated = [(r["table_name"], r["present"], r["row_count"], r["status"]) for r in pipeline.table_populated(wh).collect()]
    assert populated == [(t, True, 60, "PASSED") for t in ("raw.commits", "analytics.commit_metrics", "analytics.ml_features")]


@pytest.mark.parametrize(
    ("commits", "start_at"),
    [
        ([], "ingest"),
        ([], "transform_load"),
        ([commit(k) for k in range(9)], "validate"),
        ([commit(k) for k in range(20)] + [commit(3)], "models"),
        ([], "features"),
        ([], "train"),
    ],
)
def test_a_failed_stage_stops_the_run(spark, commits, start_at):
    """Without commits the run starts at a stage whose stored input is missing."""
    failing = pipeline.STAGES.index(start_at)
    statuses, _ = run(spark, commits, "ingest" if commits else start_at)
    assert statuses == [DONE if commits else SKIPPED] * failing + [FAILED] + [SKIPPED] * (5 - failing)
