"""Hand-worked rows for the cleaning, staging, mart and feature rules."""

import pytest
from pyspark.sql import functions as F

from commitlake.functions.patterns import WHITESPACE
from commitlake.functions.text import word_count
from commitlake.operators import features, transform
from tests.builders import AS_OF, doc, docs_frame


def raw_of(spark, rows):
    return transform.transform_commits(docs_frame(spark, rows), AS_OF)


def test_missing_parents_count_as_zero(spark):
    raw = raw_of(spark, [doc(sha="1" * 40, parents=None), doc(sha="2" * 40, parents=0)])
    assert [r["num_parents"] for r in raw.collect()] == [0, 0]


def test_message_whitespace_is_stripped_and_words_counted(spark):
    row = features.ml_features(raw_of(spark, [doc(message="\ta b\n")])).first()
    assert (row["commit_message"], row["message_length"], row["message_word_count"]) == ("a b", 3, 2)


@pytest.mark.parametrize(
    "message,pr,issue", [("Improve docs", 1, 0), ("Fix #12", 0, 1), ("Fix #x", 0, 0), ("see pull request", 1, 0)]
)
def test_reference_flags(spark, message, pr, issue):
    row = features.ml_features(raw_of(spark, [doc(message=message)])).first()
    assert (row["has_pr_ref"], row["has_issue_ref"]) == (pr, issue)


@pytest.mark.parametrize(
    "email,domain,company",
    [("a@pythonxorg.test", "pythonxorg.test", 1), ("a@GitHub.com", "GitHub.com", 0), ("nobody", None, 0), ("a@", None, 0)],
)
def test_email_domain_and_company_flag(spark, email, domain, company):
    row = features.ml_features(raw_of(spark, [doc(email=email)])).first()
    assert (row["author_domain"], row["is_company_email"]) == (domain, company)


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2024-01-07T17:59:59Z", "2024-01-07 17:59:59"),
        ("2024-01-07T17:59:59+02:00", "2024-01-07 15:59:59"),
        ("2024-01-07", None),
        ("not-a-date", None),
        ("", None),
        ("2024-02-30T00:00:00Z", None),
    ],
)
def test_date_parsing(spark, text, expected):
    row = raw_of(spark, [doc(date=text)]).select(F.date_format("author_date", "yyyy-MM-dd HH:mm:ss").alias("d")).first()
    assert row["d"] == expected


def test_transform_never_drops_rows_and_keeps_repeats(spark):
    rows = [doc(), doc(), doc(sha=None), doc(name=None, email=None, date=None, message=None, comments=None)]
    raw = raw_of(spark, rows)
    assert raw.count() == 4
    blank = raw.where(F.col("commit_sha").isNotNull() & (F.col("author_name") == "")).first()
    assert blank["comment_count"] == 0 and blank["author_date"] is None


def test_transform_is_one_narrow_stage(spark):
    raw = raw_of(spark, [doc()])
    plan = raw._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_words_are_split_at_every_kind_of_white_space(spark):
    texts = ["", " ", "a", "fix  the\tbug\r\n\nnow ", "caf\u00e9 au lait", "a\x00b c", *[f"{end}a{space}{space}b c{end}" for space in WHITESPACE for end in ("", "\u00fc", space)]]
    rows = spark.createDataFrame([(t,) for t in [*texts, None]], "t string").select("t", word_count(F.col("t")).alias("n")).collect()
    assert [r["n"] for r in rows] == [len(t.split()) for t in texts] + [None]


def test_common_texts_are_not_searched_for_rare_white_space(spark):
    assert str(word_count(F.col("t"))).count("replace(") == 3
