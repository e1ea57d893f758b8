"""Class balance, per-repository and per-snapshot summaries, and table listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commitlake import session
from commitlake.functions.patterns import COMPANY_DOMAIN
from commitlake.functions.text import flag
from commitlake.schemas import MODEL_FEATURES


def rounded_percent(part: F.Column, whole: F.Column, decimals: int) -> F.Column:
    """100 * part / whole rounded half away from zero, computed exactly in integers.

    Both inputs are non-negative counts, so the decimal rounding is done on the exact
    fraction instead of on a binary double that may sit just below the half.
    """
    scale = 10**decimals
    numerator = part.cast("long") * F.lit(200 * scale) + whole.cast("long")
    halves = F.call_function("div", numerator, F.when(whole > 0, whole.cast("long") * 2))
    return halves.cast("double") / F.lit(float(scale))


def snapshot_stats(docs: DataFrame) -> DataFrame:
    """Per landed snapshot: commits, true merges and regular commits, per repository and in total.

    Rows with repository NULL are the snapshot totals; a NULL source repository is shown as
    'unknown'. ``repositories`` counts the snapshot's distinct repositories on every row.
    """
    parents = F.when(F.col("parents").isNull(), F.lit(0)).otherwise(F.size("parents"))
    grouped = (
        docs.select(
            "snapshot_object",
            F.coalesce(F.col("source_repository"), F.lit("unknown")).alias("repository"),
            (parents > 1).alias("is_merge"),
        )
        .rollup("snapshot_object", "repository")
        .agg(
            F.count(F.lit(1)).alias("commits"),
            F.count_if("is_merge").alias("merge_commits"),
            F.grouping_id().alias("level"),
        )
        .where(F.col("level") < 3)
    )
    per_snapshot = Window.partitionBy("snapshot_object")
    return grouped.select(
        "snapshot_object",
        "repository",
        "commits",
        "merge_commits",
        (F.col("commits") - F.col("merge_commits")).alias("regular_commits"),
        (F.col("merge_commits") * F.lit(100.0) / F.col("commits")).alias("merge_pct"),
        F.count_if(F.col("level") == 0).over(per_snapshot).alias("repositories"),
    )


def merge_distribution(raw: DataFrame) -> DataFrame:
    """One row: total, true-merge and regular counts with their shares in percent."""
    counts = raw.agg(
        F.count(F.lit(1)).alias("total_commits"),
        F.count_if("is_actual_merge").alias("merge_commits"),
    )
    return counts.select(
        "total_commits",
        "merge_commits",
        (F.col("total_commits") - F.col("merge_commits")).alias("regular_commits"),
        (F.try_divide(F.col("merge_commits").cast("double"), F.col("total_commits")) * F.lit(100.0)).alias(
            "merge_pct"
        ),
        (
            F.try_divide((F.col("total_commits") - F.col("merge_commits")).cast("double"), F.col("total_commits"))
            * F.lit(100.0)
        ).alias("regular_pct"),
    )


def repo_merge_rate(raw: DataFrame) -> DataFrame:
    """Per repository: commits, true merges and the merge rate (1 decimal), most commits first."""
    return (
        raw.groupBy("source_repository")
        .agg(F.count(F.lit(1)).alias("commits"), F.count_if("is_actual_merge").alias("merges"))
        .select(
            "source_repository",
            "commits",
            "merges",
            rounded_percent(F.col("merges"), F.col("commits"), 1).alias("merge_rate_pct"),
        )
        .orderBy(F.col("commits").desc(), F.col("source_repository").asc_nulls_first())
    )


def label_counts(features: DataFrame, label: str = "is_merge") -> DataFrame:
    """Rows per label value; training needs two."""
    return features.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))


def class_share(features: DataFrame, label: str = "is_merge") -> DataFrame:
    """Rows per label value and their share of all rows (2 decimals, halves away from zero).

    The total is a window over the grouped rows, one per label value, so it stays tiny.
    """
    grouped = features.groupBy(label).agg(F.count(F.lit(1)).alias("commits"))
    total = F.sum("commits").over(Window.partitionBy())
    return grouped.select(label, "commits", rounded_percent(F.col("commits"), total, 2).alias("pct"))


def feature_summary(features: DataFrame, columns: list[str] = MODEL_FEATURES) -> DataFrame:
    """One row: the row count and the mean of each model feature over its non-NULL values."""
    return features.agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.avg(F.col(c).cast("double")).alias(f"avg_{c}") for c in columns],
    )


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for each named table, in the given order."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def table_preview(df: DataFrame, n: int = 5) -> DataFrame:
    """``n`` rows of a table, in no particular order."""
    return df.limit(n)


def email_domain_share(features: DataFrame) -> DataFrame:
    """Per author domain: commits, distinct emails, share of all commits, company flag.

    Distinct emails come from a first aggregate per (domain, email), so a dominant domain is
    pre-aggregated in every task. The per-domain rows are checkpointed once and the grand
    total is their sum, so the feature rows are read only once.
    """
    per_email = features.groupBy("author_domain", "author_email").agg(F.count(F.lit(1)).alias("n"))
    per_domain = session.checkpoint(
        per_email.groupBy("author_domain").agg(F.sum("n").alias("commits"), F.count("author_email").alias("emails"))
    )
    total = per_domain.agg(F.sum("commits")).first()[0] or 0
    return per_domain.select(
        "author_domain",
        F.col("commits").cast("long").alias("commits"),
        "emails",
        (F.col("commits") * F.lit(100.0) / F.lit(total)).alias("share_pct"),
        flag(F.col("author_domain").rlike(COMPANY_DOMAIN)).alias("is_company_email"),
    )
