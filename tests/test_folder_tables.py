"""Streams over tables stored as one file or as a folder of part files, and odd JSON values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from commitlake import session
from commitlake.functions.text import single_json
from commitlake.operators import features, reports, sketches
from commitlake.plans import commits, logs, streams

JOBS = {
    "log_lines": [(streams.log_stream_ingest, logs.log_reject_late), (streams.log_level_counts_stream, logs.log_level_counts)],
    "commit_docs": [(streams.commit_snapshot_stream, commits.transform_commits)],
}


@pytest.mark.parametrize("table", list(JOBS))
@pytest.mark.parametrize("parts", [1, 4])
def test_streams_read_every_part_file(spark, data_root, tmp_path, table, parts):
    spark.read.parquet(str(data_root / "sf0.001" / f"{table}.parquet")).repartition(parts).write.parquet(str(tmp_path / f"{table}.parquet"))
    for stream, batch in JOBS[table]:
        rows = stream(spark, str(tmp_path)).count()
        assert rows == batch(spark, str(tmp_path)).count() > 0


def test_streams_over_an_empty_table_return_no_rows(spark, data_root, tmp_path):
    spark.read.parquet(str(data_root / "sf0.001" / "log_lines.parquet")).limit(0).write.parquet(str(tmp_path / "log_lines.parquet"))
    assert streams.log_stream_ingest(spark, str(tmp_path)).count() == 0
    assert streams.log_level_counts_stream(spark, str(tmp_path)).count() == 0


def test_only_one_whole_json_value_counts(spark):
    session.configure(spark)
    texts = ['{"a": 1}', '{"a": 1} {"a": 2}', '{"a": 1, "a": 2}', '{"a": ', "[1] [2]", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(F.to_json(single_json(F.col("t"))))
    assert [r[0] for r in rows.collect()] == ['{"a":1}', None, '{"a":2}', None, None, None, None]


def test_weekend_follows_the_date_and_not_the_numbering_of_the_input(spark):
    friday = dt.datetime(2024, 3, 8, 12, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(friday, 5)], "author_date timestamp, day_of_week int")
    assert features.time_features(df).first()["is_weekend"] == 0


def test_a_repository_without_emails_has_no_authors_but_a_row(spark):
    raw = spark.createDataFrame([("o/a", " "), ("o/a", None), ("o/b", "x@y.example")], "source_repository string, author_email string")
    assert {tuple(r) for r in sketches.approx_distinct_authors(raw).collect()} == {("o/a", 0), ("o/b", 1)}


def test_percentages_are_rounded_on_the_exact_fraction(spark):
    # 100 * 1234999999 / 20000000000 is just below 6.175.
    df = spark.createDataFrame([(1234999999, 20000000000), (1, 0)], "part long, whole long")
    assert [r[0] for r in df.select(reports.rounded_percent(F.col("part"), F.col("whole"), 2)).collect()] == [6.17, None]
