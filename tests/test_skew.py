"""A key holding a third of all rows: the mart join must split it across tasks and stay exact."""

import pytest
from pyspark.sql import functions as F

from commitlake import session
from commitlake.operators import features


def staged_rows_with_a_hot_email(spark, n):
    # Made-up staged commits: every third row has the empty email, the rest spread over 500.
    day = F.lit(1704067200) + F.col("id")
    return spark.range(n).select(
        F.sha1(F.col("id").cast("string")).alias("commit_sha"),
        F.when(F.col("id") % 7 == 0, F.lit("Other")).otherwise(F.lit("Name")).alias("author_name"),
        F.when(F.col("id") % 3 == 0, F.lit("")).otherwise(
            F.concat(F.lit("u"), (F.col("id") % 500).cast("string"), F.lit("@example.org"))
        ).alias("author_email"),
        F.timestamp_seconds(day).alias("author_date"),
        F.lit("C").alias("committer_name"),
        F.lit("c@example.org").alias("committer_email"),
        F.timestamp_seconds(day).alias("committer_date"),
        F.lit("message").alias("commit_message"),
        (F.col("id") % 4).alias("comment_count"),
        (F.col("id") % 5 == 0).alias("is_merge_commit"),
        F.lit(7).alias("message_length"),
        F.to_date(F.timestamp_seconds(day)).alias("commit_date"),
        F.hour(F.timestamp_seconds(day)).alias("commit_hour"),
        (F.dayofweek(F.timestamp_seconds(day)) - 1).alias("day_of_week"),
        F.timestamp_seconds(F.lit(1719878400)).alias("loaded_at"),
        F.lit("github_api").alias("source"),
    )


@pytest.fixture
def no_broadcast(spark):
    session.configure(spark)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in previous.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def largest_share(joined):
    """The share of all joined rows that the fullest partition holds."""
    sizes = [r["n"] for r in joined.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n")).collect()]
    return max(sizes) / sum(sizes)


def test_a_hot_author_spreads_in_the_model_features(spark, no_broadcast):
    raw = staged_rows_with_a_hot_email(spark, 30000)
    rows = features.ml_features(raw)
    assert rows.count() == 30000 and rows.where("author_email = ''").agg(F.max("author_commit_count")).first()[0] == 10000
    assert largest_share(rows) < 0.3


def test_model_features_are_spread_without_hashing_texts(spark, no_broadcast):
    plan = features.ml_features(staged_rows_with_a_hot_email(spark, 10))._jdf.queryExecution().optimizedPlan().toString()
    spread = [part.split(")")[0] for part in plan.split("xxhash64(")[1:]]
    assert spread and not any("commit_message" in s or "message" in s for s in spread)


def test_words_end_at_every_kind_of_white_space(spark):
    from commitlake.functions.patterns import WHITESPACE
    from commitlake.functions.text import word_count

    texts = [f"a{space}b{space}{space}c" for space in WHITESPACE] + [f"{WHITESPACE}x{WHITESPACE}y", WHITESPACE, "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "k int, t string").orderBy("k")
    assert [r[0] for r in rows.select(word_count(F.col("t"))).collect()] == [3] * len(WHITESPACE) + [2, 0, 0, None]
