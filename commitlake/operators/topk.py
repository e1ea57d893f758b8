"""Exact top-k per group that never sorts a whole group in one task.

A window ranked over a hot group (one repository holding a third of all rows) would sort that
group in a single task. Instead each group is first split into ``splits`` sub-groups by a hash
of the row key; the top k of every sub-group are taken with a window over that smaller
partition, and the final ranking runs over at most ``splits * k`` candidates per group. The
global top k is always among the sub-group winners, so the result is exact. Spark also adds
a partial per-task limit (``WindowGroupLimit``) below each window's shuffle, so at most k rows
per (sub-)group leave any task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    k: int,
    split_key: list[str],
    rank_col: str = "rank",
    splits: int = 64,
) -> DataFrame:
    """Rows ranked 1..k (no ties, no gaps) within each group by ``order``."""
    split = F.pmod(F.xxhash64(*split_key), F.lit(splits))
    local = Window.partitionBy(*group_cols, split).orderBy(*order)
    candidates = df.withColumn("_split", split).withColumn("_local", F.row_number().over(local)).where(
        F.col("_local") <= k
    )
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return (
        candidates.withColumn(rank_col, F.row_number().over(final))
        .where(F.col(rank_col) <= k)
        .drop("_split", "_local")
    )
