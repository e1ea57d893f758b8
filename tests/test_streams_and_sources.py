"""Streams against batch results (with a restart), the REST source, and the warehouse jobs."""

import json
import os
import shutil
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from commitlake.operators import logs, transform
from commitlake.plans import pipeline
from commitlake.schemas import LOG_ENTRY_COLUMNS
from commitlake.sources import rest
from commitlake.sources.tables import table_path
from commitlake.sources.warehouse import RAW, STAGING
from commitlake.streaming import logs as log_streams
from commitlake.streaming import snapshots as snapshot_streams
from tests.builders import AS_OF


def split_into_files(source: str, folder: str, parts: int) -> None:
    table = pq.read_table(source)
    step = max(1, table.num_rows // parts + 1)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), f"{folder}/part-{i:03d}.parquet")


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_log_stream_survives_a_restart_and_equals_batch(spark, data_dir):
    src = tempfile.mkdtemp(prefix="logs-in-")
    out = tempfile.mkdtemp(prefix="logs-out-")
    split_into_files(table_path(data_dir, "log_lines"), src, 4)
    first = log_streams.start_log_ingest(
        log_streams.read_log_stream(spark, src, max_files_per_trigger=1), f"{out}/store", f"{out}/cp"
    )
    first.awaitTermination()
    second = log_streams.start_log_ingest(
        log_streams.read_log_stream(spark, src, max_files_per_trigger=2), f"{out}/store", f"{out}/cp"
    )
    second.awaitTermination()
    stored = log_streams.read_log_store(spark, f"{out}/store")
    batch = logs.log_entries(spark.read.parquet(table_path(data_dir, "log_lines")))
    assert rows(stored) == rows(batch.select(*LOG_ENTRY_COLUMNS))


def test_level_count_stream_sums_partial_counts(spark, data_dir):
    src = tempfile.mkdtemp(prefix="counts-in-")
    out = tempfile.mkdtemp(prefix="counts-out-")
    split_into_files(table_path(data_dir, "log_lines"), src, 3)
    query = log_streams.start_level_counts(
        log_streams.read_log_stream(spark, src, max_files_per_trigger=1), f"{out}/counts", f"{out}/cp"
    )
    query.awaitTermination()
    streamed = log_streams.read_level_counts(spark, f"{out}/counts")
    batch = logs.log_level_counts(logs.log_entries(spark.read.parquet(table_path(data_dir, "log_lines"))))
    assert rows(streamed) == rows(batch)


def test_snapshot_stream_equals_batch_transform(spark, data_dir):
    src = tempfile.mkdtemp(prefix="docs-in-")
    out = tempfile.mkdtemp(prefix="docs-out-")
    split_into_files(table_path(data_dir, "commit_docs"), src, 3)
    schema = spark.read.parquet(src).schema
    for per_trigger in (1, 3):
        q = snapshot_streams.start_snapshot_history(
            snapshot_streams.read_snapshot_stream(spark, src, schema, max_files_per_trigger=per_trigger),
            AS_OF, f"{out}/history", f"{out}/cp",
        )
        q.awaitTermination()
    history = snapshot_streams.read_history(spark, f"{out}/history")
    batch = transform.transform_commits(spark.read.parquet(table_path(data_dir, "commit_docs")), AS_OF, keep=("snapshot_object",))
    assert rows(history) == rows(batch)


def test_rest_source_with_a_file_transport(spark):
    folder = tempfile.mkdtemp(prefix="rest-")
    # Made-up API responses for the test: one good page, one error body, one missing file.
    good = [
        {"sha": "a" * 40, "node_id": "x", "commit": {"author": {"name": "Ann", "email": "ann@example.com", "date": "2024-01-01T00:00:00Z"},
                                                     "message": "Merge pull request #1", "comment_count": 2},
         "parents": [{"sha": "b" * 40}, {"sha": "c" * 40}]},
        {"sha": "d" * 40, "commit": {"message": "Fix"}},
    ]
    with open(f"{folder}/org__good.json", "w") as handle:
        json.dump(good, handle)
    with open(f"{folder}/org__error.json", "w") as handle:
        json.dump({"message": "API rate limit exceeded"}, handle)
    repos = spark.createDataFrame(
        [("org/good", "org", None, True), ("org/error", "org", 10, True), ("org/missing", "org", 5, True), ("org/off", "org", 5, False)],
        "repo_name string, owner string, per_page int, enabled boolean",
    )
    df = rest.fetch_commits(spark, repos, AS_OF, transport="file", base_url=folder)
    got = {r["sha"]: r for r in df.collect()}
    assert set(got) == {"a" * 40, "d" * 40}
    assert len(got["a" * 40]["parents"]) == 2 and got["a" * 40]["commit"]["comment_count"] == 2
    assert got["d" * 40]["commit"]["author"] is None and got["d" * 40]["parents"] is None
    assert {r["source_repository"] for r in got.values()} == {"org/good"}


def test_rest_source_fails_when_nothing_is_fetched(spark):
    repos = spark.createDataFrame([("org/none", "org", None, True)], "repo_name string, owner string, per_page int, enabled boolean")
    try:
        rest.fetch_commits(spark, repos, AS_OF, transport="file", base_url=tempfile.mkdtemp(prefix="rest-"))
    except rest.NoCommitsFetched:
        return
    raise AssertionError("expected NoCommitsFetched")


def test_reload_replaces_rows_and_keeps_views(spark, data_dir):
    wh = pipeline.new_warehouse(spark, "test-warehouse")
    docs = spark.read.parquet(table_path(data_dir, "commit_docs"))
    first = pipeline.load_latest_snapshot(wh, docs, AS_OF)
    build = pipeline.build_models(wh)
    assert build.mart.count() >= wh.read(STAGING, pipeline.STAGING_VIEW).count()
    second = pipeline.load_latest_snapshot(wh, docs, AS_OF)
    assert first.rows_loaded == second.rows_loaded == wh.read(RAW, pipeline.RAW_TABLE).count()
    assert wh.read(STAGING, pipeline.STAGING_VIEW).count() <= second.rows_loaded


def test_full_run_stops_at_the_first_failed_stage(spark, data_dir):
    statuses = {r["stage"]: (r["position"], r["status"]) for r in pipeline.full_refresh_run(spark, data_dir).collect()}
    order = [statuses[s][1] for s in pipeline.STAGES]
    assert [statuses[s][0] for s in pipeline.STAGES] == [1, 2, 3, 4, 5, 6]
    if "FAILED" in order:
        cut = order.index("FAILED")
        assert all(s == "SUCCEEDED" for s in order[:cut]) and all(s == "SKIPPED" for s in order[cut + 1:])
    else:
        assert all(s == "SUCCEEDED" for s in order)


def test_log_search_by_exact_name_or_whole_name_regex(spark, data_dir):
    entries = logs.log_entries(spark.read.parquet(table_path(data_dir, "log_lines")))
    exact = logs.log_search(entries, container="analytics-pipeline", contains=None)
    regex = logs.log_search(entries, container=None, container_regex="analytics-pipe.*", contains=None)
    partial = logs.log_search(entries, container=None, container_regex="pipeline", contains=None)
    assert exact.count() == regex.count() > 0
    assert partial.count() == entries.where(F.col("container_name") == "pipeline").count()
    hits = logs.log_search(entries).collect()
    assert all("ERROR" in r["message"] and r["container_name"] == "analytics-pipeline" for r in hits)


def test_history_upsert_stream_with_restart_equals_one_pass(spark, data_dir):
    from commitlake.operators import history
    from commitlake.plans import history as history_jobs

    src = tempfile.mkdtemp(prefix="upsert-in-")
    out = tempfile.mkdtemp(prefix="upsert-out-")
    split_into_files(table_path(data_dir, "commit_docs"), src, 3)
    schema = spark.read.parquet(src).schema
    wh = pipeline.new_warehouse(spark, "upsert-stream-test")
    for per_trigger in (1, 2):
        q = snapshot_streams.start_history_upsert(
            snapshot_streams.read_snapshot_stream(spark, src, schema, max_files_per_trigger=per_trigger),
            AS_OF, wh, f"{out}/cp",
        )
        q.awaitTermination()
    stored = history_jobs.read_history(wh)
    one_pass = history.commit_history_upsert(history_jobs.commit_versions(spark, data_dir))
    assert rows(stored) == rows(one_pass)


def test_experiment_listing_counts_every_run(spark, data_dir):
    from commitlake.operators import tracking

    runs = spark.read.parquet(table_path(data_dir, "runs"))
    listed = tracking.experiments(runs).collect()
    assert sum(r["runs"] for r in listed) == runs.count()
    assert [r["latest_start"] for r in listed] == sorted((r["latest_start"] for r in listed), reverse=True)


def test_pipeline_resumes_from_a_stored_stage(spark, data_dir):
    wh = pipeline.new_warehouse(spark, "resume-test")
    landing = f"{wh.location}/landing"
    first = {r["stage"]: r["status"] for r in pipeline.run_pipeline(spark, data_dir, wh, landing).collect()}
    assert first["ingest"] == first["transform_load"] == "SUCCEEDED"
    resumed = {r["stage"]: r["status"] for r in pipeline.run_pipeline(spark, data_dir, wh, landing, start_at="models").collect()}
    assert [resumed[s] for s in pipeline.STAGES[:3]] == ["SKIPPED"] * 3
    assert resumed["models"] in ("SUCCEEDED", "FAILED")
    if resumed["models"] == "SUCCEEDED":
        assert resumed["features"] == "SUCCEEDED" and wh.exists("analytics", pipeline.FEATURE_TABLE)


def test_level_counts_compaction_keeps_totals(spark, data_dir):
    src = tempfile.mkdtemp(prefix="compact-in-")
    out = tempfile.mkdtemp(prefix="compact-out-")
    split_into_files(table_path(data_dir, "log_lines"), src, 4)
    first = tempfile.mkdtemp(prefix="compact-first-")
    for name in sorted(os.listdir(src))[:2]:
        shutil.copy(f"{src}/{name}", first)
    store = f"{out}/counts"
    log_streams.start_level_counts(
        log_streams.read_log_stream(spark, first, max_files_per_trigger=1), store, f"{out}/cp"
    ).awaitTermination()
    assert log_streams.compact_level_counts(spark, store) == 1
    for name in sorted(os.listdir(src))[2:]:
        shutil.copy(f"{src}/{name}", first)
    log_streams.start_level_counts(
        log_streams.read_log_stream(spark, first, max_files_per_trigger=1), store, f"{out}/cp"
    ).awaitTermination()
    batch = logs.log_level_counts(logs.log_entries(spark.read.parquet(table_path(data_dir, "log_lines"))))
    assert rows(log_streams.read_level_counts(spark, store)) == rows(batch)
    assert log_streams.compact_level_counts(spark, store) == 3
    assert rows(log_streams.read_level_counts(spark, store)) == rows(batch)
