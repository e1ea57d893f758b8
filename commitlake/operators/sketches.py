"""Approximate per-repository and per-author summaries for dashboards at scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake import session
from commitlake.functions.text import author_key


def approx_distinct_authors(raw: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per repository, a HyperLogLog estimate of distinct authors ('' excluded).

    Each task keeps one fixed-size DataSketches HLL sketch per repository (2**14 buckets, about
    0.8% standard error, exact while a repository has few authors), so the shuffle carries
    sketches, not authors. The estimate is deterministic for the same input, and the sketches
    could be stored and merged for rollups over days or repositories.
    """
    return (
        raw.select("source_repository", F.nullif(author_key(F.col("author_email")), F.lit("")).alias("author"))
        .groupBy("source_repository")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("author", lg_config_k)).alias("authors_estimate"))
    )


def approx_message_length_quantiles(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per repository: exact row count and approximate p50, p90, p99 of message length.

    Reads the rows staging keeps (sha and author date present). The quantile sketch has a
    rank error of about 1/accuracy of the rows.
    """
    kept = raw.where(F.col("commit_sha").isNotNull() & F.col("author_date").isNotNull())
    q = F.percentile_approx("message_length", [0.5, 0.9, 0.99], accuracy)
    return (
        kept.groupBy("source_repository")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
        .select(
            "source_repository",
            "rows",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p90"),
            F.col("q")[2].cast("int").alias("p99"),
        )
    )


def approx_top_authors(raw: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Authors holding at least ``min_share`` of all rows, with their row counts.

    Counts come from a partially aggregated group-by (exact, so within any error bound),
    checkpointed once; the total row count is the sum of those counts, so the rows are read
    only once.
    """
    per_author = session.checkpoint(
        raw.groupBy(author_key(F.col("author_email")).alias("author")).agg(F.count(F.lit(1)).alias("rows_estimate"))
    )
    total = per_author.agg(F.sum("rows_estimate")).first()[0] or 0
    return per_author.where(F.col("rows_estimate") >= F.lit(min_share * total))
