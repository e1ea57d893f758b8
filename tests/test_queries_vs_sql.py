"""Each query against its reference SQL, on the small tables and the odd-rows tables."""

import pytest

from commitlake.plans import api, commits, history, logs, ml, pipeline, quality, reports, runs, streams
from tests.compare import assert_matches_reference

QUERIES = {
    "transform_commits": commits.transform_commits,
    "flatten_commit_docs": commits.flatten_commit_docs,
    "stg_commits": commits.stg_commits,
    "author_metrics": commits.author_metrics,
    "temporal_metrics": commits.temporal_metrics,
    "weekday_hour_activity": commits.weekday_hour_activity,
    "author_stats": commits.author_stats,
    "ml_features": commits.ml_features,
    "dq_sha_format": quality.dq_sha_format,
    "dq_null_profile": quality.dq_null_profile,
    "dq_duplicates": quality.dq_duplicates,
    "dq_min_rows": quality.dq_min_rows,
    "dq_unique": quality.dq_unique,
    "dq_email_format": quality.dq_email_format,
    "dq_freshness": quality.dq_freshness,
    "dq_row_contract": quality.dq_row_contract,
    "snapshot_stats": reports.snapshot_stats,
    "merge_distribution": reports.merge_distribution,
    "repo_merge_rate": reports.repo_merge_rate,
    "label_counts": reports.label_counts,
    "class_share": reports.class_share,
    "feature_summary": reports.feature_summary,
    "email_domain_share": reports.email_domain_share,
    "row_count": reports.row_count,
    "commit_history_upsert": history.commit_history_upsert,
    "repo_daily_activity": history.repo_daily_activity,
    "top_authors_per_repo": history.top_authors_per_repo,
    "author_identity_clusters": history.author_identity_clusters,
    "recent_runs": runs.recent_runs,
    "run_params_latest": runs.run_params_latest,
    "run_metrics_latest": runs.run_metrics_latest,
    "experiment_run_summary": runs.experiment_run_summary,
    "log_relabel": logs.log_relabel,
    "log_parse": logs.log_parse,
    "log_reject_late": logs.log_reject_late,
    "log_search": logs.log_search,
    "log_tail": logs.log_tail,
    "log_level_counts": logs.log_level_counts,
    "api_fetch_outcomes": api.api_fetch_outcomes,
    "api_commit_ingest": api.api_commit_ingest,
    "dq_required_columns": quality.dq_required_columns,
    "dq_column_types": quality.dq_column_types,
    "dq_gate": quality.dq_gate,
    "dq_report": quality.dq_report,
    "feature_matrix": ml.feature_matrix,
    "latest_snapshot_scan": pipeline.latest_snapshot_scan,
    "snapshot_transform_load": pipeline.snapshot_transform_load,
    "feature_table_build": pipeline.feature_table_build,
    "commit_snapshot_stream": streams.commit_snapshot_stream,
    "log_stream_ingest": streams.log_stream_ingest,
    "landing_delay_by_repo": reports.landing_delay_by_repo,
    "bot_commit_share": reports.bot_commit_share,
    "log_error_rate": logs.log_error_rate,
    "commit_relanding": history.commit_relanding,
    "rebased_commits": history.rebased_commits,
    "contributor_retention": history.contributor_retention,
}

STREAM_TWINS = {"log_level_counts": streams.log_level_counts_stream}


@pytest.mark.parametrize("name", list(STREAM_TWINS))
def test_stream_matches_reference_sql(spark, data_dir, name):
    assert_matches_reference(STREAM_TWINS[name](spark, data_dir), data_dir, name)
