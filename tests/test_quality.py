"""Quality checks on rows built here, including their edge cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from commitlake.operators import quality, transform
from tests.builders import AS_OF, doc, docs_frame


def keys_frame(spark, keys):
    return spark.createDataFrame([(k,) for k in keys], "commit_sha string")


def test_null_profile_threshold_is_strict(spark):
    def raw_with_bad_dates(bad):
        rows = [doc(sha=f"{i:040x}", date="not-a-date" if i < bad else "2024-01-01T10:00:00Z") for i in range(100)]
        return transform.transform_commits(docs_frame(spark, rows), AS_OF)

    def status(df):
        return {r["column_name"]: r["status"] for r in quality.dq_null_profile(df).collect()}["author_date"]

    assert status(raw_with_bad_dates(5)) == "PASSED"
    assert status(raw_with_bad_dates(6)) == "FAILED"


def test_duplicates_treat_nulls_as_equal_and_only_warn(spark):
    row = quality.dq_duplicates(keys_frame(spark, ["a", "a", "a", None, None, "b"])).first()
    assert (row["duplicate_count"], row["duplicate_percentage"], row["status"]) == (3, 50.0, "WARNING")
    assert row["sample_duplicates"] == ["a"]


def test_duplicates_missing_key_fails(spark):
    row = quality.dq_duplicates(spark.createDataFrame([("x",)], "other string")).first()
    assert row["status"] == "FAILED" and row["duplicate_count"] is None


def test_samples_are_the_five_smallest_repeated_keys(spark):
    keys = [k for k in "gfedcba" for _ in range(2)] + ["z"]
    assert quality.dq_duplicates(keys_frame(spark, keys)).first()["sample_duplicates"] == list("abcde")


def test_unique_rules(spark):
    df = keys_frame(spark, ["a", "a", "a", None, None, "b"])
    assert [tuple(r) for r in quality.dq_unique(df).collect()] == [("a", 3)]
    assert sorted(quality.dq_unique(df, count_null=True).collect(), key=lambda r: str(r[0])) == sorted(
        [("a", 3), (None, 2)], key=lambda r: str(r[0])
    )


@pytest.mark.parametrize("n,status", [(0, "FAILED"), (9, "FAILED"), (10, "PASSED")])
def test_min_rows(spark, n, status):
    assert quality.dq_min_rows(keys_frame(spark, [str(i) for i in range(n)])).first()["status"] == status


def test_report_counts_a_warning_as_not_passed(spark):
    results = spark.createDataFrame([("a", "PASSED"), ("b", "PASSED"), ("c", "PASSED"), ("d", "WARNING")], "check string, status string")
    row = quality.dq_report(results).first()
    assert (row["total_checks"], row["passed"], row["warnings"], row["success_rate"]) == (4, 3, 1, 75.0)
    empty = quality.dq_report(spark.createDataFrame([], "check string, status string")).first()
    assert empty["success_rate"] == 0.0


@pytest.mark.parametrize("hours,status", [(47, "PASSED"), (48, "FAILED")])
def test_freshness_allows_one_whole_day(spark, hours, status):
    raw = transform.transform_commits(docs_frame(spark, [doc()]), AS_OF)
    row = quality.dq_freshness(raw, AS_OF + dt.timedelta(hours=hours)).first()
    assert row["status"] == status


def test_freshness_of_empty_table_passes(spark):
    raw = transform.transform_commits(docs_frame(spark, []), AS_OF)
    row = quality.dq_freshness(raw, AS_OF).first()
    assert (row["newest_loaded_at"], row["age_days"], row["status"]) == (None, None, "PASSED")


def test_email_format(spark):
    emails = ["ci[bot]@example.com", "ok@example.com", "", None, "no-at", "a@b.c"]
    df = spark.createDataFrame([(e,) for e in emails], "author_email string")
    row = quality.dq_email_format(df).first()
    assert (row["invalid_count"], row["total_rows"], row["status"]) == (4, 6, "PASSED")


def test_sha_format_rejects_upper_case_short_and_null(spark):
    df = keys_frame(spark, ["a" * 40, "A" * 40, "abc1234", None, "a" * 40 + "\n"])
    assert quality.dq_sha_format(df).first()["invalid_count"] == 4


def test_required_columns_and_types(spark):
    raw = transform.transform_commits(docs_frame(spark, [doc()]), AS_OF)
    assert quality.dq_required_columns(raw).first()["missing_columns"] == []
    missing = quality.dq_required_columns(raw.drop("comment_count", "author_name")).first()
    assert missing["missing_columns"] == ["author_name", "comment_count"] and missing["status"] == "FAILED"
    wrong = raw.withColumn("author_date", F.col("author_date").cast("string"))
    assert quality.dq_column_types(wrong).first()["problems"] == ["author_date"]


def test_row_contract(spark):
    address = "ines@kolar.example"
    rows = [doc(email=address), doc(sha="abc", email=address, message=None, comments=-1), doc(email="  ", date="bad")]
    raw = transform.transform_commits(docs_frame(spark, rows), AS_OF)
    out = {(r["commit_sha"], r["author_email"]): r for r in quality.dq_row_contract(raw).collect()}
    assert out[("a" * 40, address)]["valid"]
    assert out[("abc", address)]["violations"] == ["commit_sha", "commit_message", "comment_count"]
    assert out[("a" * 40, "")]["violations"] == ["author_email", "author_date", "committer_email", "committer_date"]


def test_gate_raises_after_reporting(spark):
    rows = [doc(sha=f"{i:040x}") for i in range(12)] + [doc(sha="bad")]
    raw = transform.transform_commits(docs_frame(spark, rows), AS_OF)
    with pytest.raises(quality.QualityGateFailed) as failure:
        quality.run_quality_gate(raw)
    statuses = {r["check"]: r["status"] for r in failure.value.result.results.collect()}
    assert statuses == {
        "schema_validation": "FAILED",
        "null_validation": "PASSED",
        "duplicate_detection": "PASSED",
        "row_count_validation": "PASSED",
    }
    verdict = quality.dq_gate(raw, fail_on_error=False).collect()
    assert [r["passed"] for r in verdict] == [False, True, True, True]


def test_gate_passes_clean_data_with_a_warning(spark):
    rows = [doc(sha=f"{i:040x}") for i in range(12)] + [doc(sha=f"{0:040x}")]
    raw = transform.transform_commits(docs_frame(spark, rows), AS_OF)
    result = quality.run_quality_gate(raw)
    assert result.passed
    assert result.report.first()["warnings"] == 1


def test_gate_with_missing_required_column_skips_sha_and_type_checks(spark):
    rows = [doc(sha=f"{i:040x}") for i in range(12)]
    raw = transform.transform_commits(docs_frame(spark, rows), AS_OF).drop("committer_date")
    result = quality.run_quality_gate(raw, fail_on_error=False)
    statuses = {r["check"]: (r["status"], r["message"]) for r in result.results.collect()}
    assert statuses["schema_validation"][0] == "FAILED" and "committer_date" in statuses["schema_validation"][1]
    assert not result.passed


def test_contract_split_writes_accepted_and_quarantined_rows(spark):
    from commitlake.plans import pipeline

    rows = [doc(), doc(sha="abc", message=None), doc(sha="b" * 40)]
    raw = transform.transform_commits(docs_frame(spark, rows), AS_OF)
    wh = pipeline.new_warehouse(spark, "contract-test")
    quality.split_by_contract(wh, quality.dq_row_contract(raw))
    assert quality.accepted_rows(wh).count() == 2
    bad = quality.quarantined_rows(wh).collect()
    assert [(r["commit_sha"], r["violations"]) for r in bad] == [("abc", ["commit_sha", "commit_message"])]
