"""Joins of many rows with one small row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALTS = 32


def salted_join(rows: DataFrame, per_key: DataFrame, keys: list[str], salts: int = SALTS, spread_by: list[str] | None = None) -> DataFrame:
    """Left join with the rows of one key spread over ``salts`` partitions.

    ``per_key`` is an aggregate by the same keys. Left as it is, its partitioning would be reused for the
    join, and adaptive execution can't split a hot key then. Each of its rows is repeated per salt, and
    the many rows draw theirs from their own content, so a rerun of a task draws the same. ``spread_by`` names
    the columns to draw from, all by default: leave out those that are long or costly to compute.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(*(spread_by or rows.columns)), F.lit(salts)).cast("int"))
    repeated = per_key.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted.join(repeated, [*keys, "_salt"], "left").drop("_salt")
