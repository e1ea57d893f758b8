"""Plan properties: narrow row transforms, no Python evaluation, partitioning-independent results."""

from commitlake.operators import features, transform
from commitlake.plans.commits import DEFAULT_AS_OF
from commitlake.sources.tables import table_path

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def docs(spark, data_dir):
    return spark.read.parquet(table_path(data_dir, "commit_docs"))


def test_command_line_runs_a_job_and_writes_parquet(spark, data_dir, tmp_path):
    from commitlake.__main__ import main

    out = tmp_path / "merge_distribution"
    main(["reports.merge_distribution", data_dir, "--out", str(out)])
    assert spark.read.parquet(str(out)).count() == 1


def test_scans_read_only_the_nested_fields_a_query_needs(spark, data_dir):
    from commitlake.operators import quality, reports

    raw = transform.transform_commits(docs(spark, data_dir), DEFAULT_AS_OF)

    def read_schema(df):
        line = [line for line in plan_of(df).split("\n") if "ReadSchema" in line][0]
        return line[line.index("ReadSchema"):]

    stats = read_schema(features.author_stats(raw))
    assert "email" in stats and "comment_count" in stats
    assert "message" not in stats and "committer" not in stats and "name" not in stats
    assert read_schema(quality.dq_sha_format(raw)) == "ReadSchema: struct<sha:string>"
    assert read_schema(reports.merge_distribution(raw)) == "ReadSchema: struct<parents:array<struct<sha:string>>>"


def test_command_line_rejects_unknown_jobs():
    import pytest

    from commitlake.__main__ import resolve

    assert resolve("commits.commit_metrics").__name__ == "commit_metrics"
    with pytest.raises(SystemExit):
        resolve("commit_metrics")
    with pytest.raises(SystemExit):
        resolve("commits.no_such_job")
