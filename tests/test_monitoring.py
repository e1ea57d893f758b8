"""Monitoring jobs on hand-worked rows, the duplicate check's plan, and fetched commits on landing."""

import datetime as dt
import json
import math
import random
import tempfile

from commitlake.operators import history, lag, monitoring, quality
from commitlake.plans import api
from tests.builders import AS_OF, doc, docs_frame


def test_lag_percentiles_match_sorted_lags(spark):
    pick, day = random.Random(4), dt.datetime(2024, 5, 1, 12)
    lags = {"web": [pick.choice([0, 0, 250_000, pick.randrange(-2_000_000, 9_000_000)]) for _ in range(301)], None: [1_500_000], "db": [7, 7, 8]}
    rows = [(name, day, day + dt.timedelta(microseconds=x)) for name, values in lags.items() for x in values]
    got = lag.log_ingest_lag(spark.createDataFrame(rows, "container_name string, event_time timestamp, arrived_at timestamp")).collect()
    assert len(got) == len(lags)
    for row in got:
        values = sorted(lags[row["container_name"]])
        ranks = [math.ceil(len(values) * p / 100) for p in (50, 90, 99)]
        expected = [values[0], *(values[k - 1] for k in ranks), values[-1]]
        assert list(row)[2:] == [len(values), *(x / 1_000_000 for x in expected)]


def test_parents_that_never_landed(spark):
    late = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
    # Each builder row names the parent "ppp...".
    docs = docs_frame(spark, [doc(sha="A" * 40), doc(sha="a" * 40, modified=late), doc(sha="b" * 40, repo=None), doc(sha="c" * 40, parents=None)])
    got = {tuple(r)[:3]: r["last_named_at"] for r in history.missing_parent_commits(docs).collect()}
    assert set(got) == {("org/repo", "p" * 40, 1), (None, "p" * 40, 1)}
    assert got["org/repo", "p" * 40, 1] > got[None, "p" * 40, 1]
    assert history.missing_parent_commits(docs.union(docs_frame(spark, [doc(sha="P" * 40, parents=0)]))).isEmpty()


def test_merge_label_agreement_counts(spark):
    rows = [("a", 1, True), ("a", 1, False), ("a", 0, True), ("a", 0, True), ("a", 0, None), (None, 0, False)]
    got = monitoring.merge_label_agreement(spark.createDataFrame(rows, "source_repository string, is_merge int, is_actual_merge boolean"))
    assert set(map(tuple, got.collect())) == {("a", 1, 1, 2, 1, 0.5, 1 / 3), (None, 0, 0, 0, 1, None, None)}


def test_duplicate_check_shuffles_the_table_once(spark):
    path = tempfile.mkdtemp(prefix="keys-") + "/rows"
    spark.createDataFrame([("x",), ("x",), ("y",), (None,), (None,)], "commit_sha string").write.parquet(path)
    checked = quality.dq_duplicates(spark.read.parquet(path))
    assert checked.collect()[0].asDict() == {
        "duplicate_count": 2, "duplicate_percentage": 40.0, "total_rows": 5, "sample_duplicates": ["x"], "status": "WARNING",
    }
    assert "ReusedExchange" in checked._jdf.queryExecution().executedPlan().toString()


def test_fetched_commits_land_as_one_snapshot(spark):
    folder = tempfile.mkdtemp(prefix="fetch-")
    # Made-up API responses for the test: a page with one merge, an error body; the third is missing.
    page = [{"sha": "a" * 40, "parents": [{"sha": "b" * 40}, {"sha": "c" * 40}]}, {"sha": "d" * 40, "commit": {"message": "Fix"}}]
    for name, body in (("org__good", page), ("org__error", {"message": "rate limit"})):
        with open(f"{folder}/{name}.json", "w") as handle:
            json.dump(body, handle)
    repos = spark.createDataFrame([(f"org/{n}", None, True) for n in ("good", "error", "missing")], "repo_name string, per_page int, enabled boolean")
    landed, stats = api.fetch_and_land(spark, repos, AS_OF, f"{folder}/landing", transport="file", base_url=folder)
    assert {(r["sha"], r["source_repository"]) for r in landed.collect()} == {("a" * 40, "org/good"), ("d" * 40, "org/good")}
    assert {(r["repository"], r["commits"], r["merge_commits"]) for r in stats.collect()} == {("org/good", 2, 1), (None, 2, 1)}
