"""API response parsing and log-line parsing on rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from commitlake.operators import logs
from commitlake.plans.api import NoCommitsFetched, ingest_responses
from commitlake.sources import api

T0 = dt.datetime(2024, 6, 1, 12, 0, tzinfo=dt.timezone.utc)


def responses(spark, rows):
    return spark.createDataFrame(rows, "response_id bigint, repo string, requested_at timestamp, http_status int, body string")


# Made-up API responses for the tests: one good page, one pretty-printed page with an extra
# field and a missing comment count, an empty page, a truncated page, an error object, HTML,
# a rate-limit body and a timeout.
GOOD = '[{"sha": "a1", "commit": {"author": {"name": "Ann", "email": "a@x.org", "date": "2024-01-01T00:00:00Z"}, "message": "m", "comment_count": 2}, "parents": [{"sha": "p"}]}]'
PRETTY = '[\n  {\n    "sha": "b1",\n    "node_id": "n",\n    "commit": {"message": "Merge x", "tree": {"sha": "t"}}\n  },\n  {"sha": "b2"}\n]  '
ROWS = [
    (1, "org/a", T0, 200, GOOD),
    (2, "org/b", T0, 200, PRETTY),
    (3, "org/c", T0, 200, "[]"),
    (4, "org/c", T0, 200, '[{"sha": "c1", "commit": {"mess'),
    (5, "org/d", T0, 200, '{"message": "Not Found"}'),
    (6, "org/d", T0, 500, "<html>oops</html>"),
    (7, "org/e", T0, 403, '{"message": "API rate limit exceeded"}'),
    (8, "org/e", T0, None, None),
    (9, "org/f", T0, 302, ""),
]


def test_fetch_outcomes_classify_every_request(spark):
    out = {r["repo"]: r.asDict() for r in api.api_fetch_outcomes(responses(spark, ROWS)).collect()}
    assert out["org/a"]["succeeded"] == 1 and out["org/a"]["commits"] == 1
    assert out["org/b"]["succeeded"] == 1 and out["org/b"]["commits"] == 2
    assert out["org/c"]["succeeded"] == 1 and out["org/c"]["unparseable"] == 1 and out["org/c"]["commits"] == 0
    assert out["org/d"]["unparseable"] == 1 and out["org/d"]["server_errors"] == 1
    assert out["org/e"]["rate_limited"] == 1 and out["org/e"]["timeouts"] == 1
    assert out["org/f"]["other_errors"] == 1
    causes = ("succeeded", "unparseable", "rate_limited", "not_found", "server_errors", "timeouts", "other_errors")
    assert all(sum(r[c] for c in causes) == r["requests"] for r in out.values())


def test_documents_keep_values_and_null_missing_parts(spark):
    docs = {r["sha"]: r for r in api.response_documents(responses(spark, ROWS), T0).collect()}
    assert set(docs) == {"a1", "b1", "b2"}
    assert docs["a1"]["commit"]["comment_count"] == 2 and docs["a1"]["parents"][0]["sha"] == "p"
    assert docs["b1"]["commit"]["author"] is None and docs["b1"]["commit"]["comment_count"] is None
    assert docs["b2"]["commit"] is None and docs["b2"]["parents"] is None
    assert docs["a1"]["ingestion_timestamp"] == "2024-06-01T12:00:00.000000"
    assert docs["a1"]["snapshot_object"] == "commits-multi/2024-06-01/12-00-00.json"


def test_ingest_fails_and_lands_nothing_without_commits(spark, tmp_path):
    failing = [r for r in ROWS if r[4] not in (GOOD, PRETTY)]
    with pytest.raises(NoCommitsFetched):
        ingest_responses(spark, responses(spark, failing), T0, str(tmp_path / "landing"))
    assert not (tmp_path / "landing").exists()


def lines(spark, rows):
    return spark.createDataFrame(
        [("/analytics-pipeline", "img", "c" * 64, "stdout", T0, line) for line in rows],
        "container_name string, image string, container_id string, stream string, arrived_at timestamp, line string",
    )


def test_log_parse_rules(spark):
    # Made-up log lines for the test.
    raw = [
        '{"level": "ERROR", "time": "2024-06-01T11:59:00.5+02:00", "message": "boom"}',
        '{"level": "info", "message": "no time"}',
        '{"level": "warn", "time": "2024-06-01 11:00:00", "message": "not rfc3339"}',
        '{"level": "info", "time": "2024-06-01T11:0',
        "",
        "   ",
        "2024-06-01 11:00:00,000 - ingestion - INFO - plain text",
        '{"time": "2024-06-01T10:00:00Z"}',
    ]
    parsed = (
        logs.log_parse(logs.log_relabel(lines(spark, raw)))
        .withColumn("event_time", F.date_format("event_time", "yyyy-MM-dd HH:mm:ss.SSSSSS"))
        .collect()
    )
    by_message = {r["message"]: r for r in parsed}
    boom = by_message["boom"]
    assert boom["level"] == "ERROR" and boom["event_time"] == "2024-06-01 09:59:00.500000"
    assert by_message["no time"]["event_time"] == "2024-06-01 12:00:00.000000"
    assert by_message["not rfc3339"]["event_time"] == "2024-06-01 12:00:00.000000"
    assert by_message[raw[3]]["level"] is None
    assert by_message[""]["level"] is None and by_message["   "]["message"] == "   "
    no_message = by_message[raw[7]]
    assert no_message["level"] is None and no_message["event_time"] == "2024-06-01 10:00:00.000000"
    assert {r["container_name"] for r in parsed} == {"analytics-pipeline"} and {r["job"] for r in parsed} == {"docker"}


def test_late_rule_is_per_row_and_inclusive(spark):
    base = dt.datetime(2024, 6, 20, tzinfo=dt.timezone.utc)
    entries = spark.createDataFrame(
        [(base - dt.timedelta(hours=h), base, f"h{h}") for h in (0, 167, 168, 169, -5)],
        "event_time timestamp, arrived_at timestamp, message string",
    )
    kept = {r["message"] for r in logs.log_reject_late(entries).collect()}
    assert kept == {"h0", "h167", "h168", "h-5"}


def test_relabel_keeps_platform_names_case_sensitively(spark):
    df = spark.createDataFrame(
        [(n, "i", "c", "stdout", T0, "x") for n in ("/analytics-pipeline", "/Analytics-Sidecar", "/redis-cache", "dbt-runner")],
        "container_name string, image string, container_id string, stream string, arrived_at timestamp, line string",
    )
    got = sorted((r["container_name"] is None, r["container_name"]) for r in logs.log_relabel(df).collect())
    assert got == [(False, "analytics-pipeline"), (True, None)]
    assert logs.log_relabel(df).where(F.col("container_name").isNull()).count() == 1
