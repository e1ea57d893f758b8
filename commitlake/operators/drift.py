"""How far the model features of one day's commits depart from all data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commitlake.schemas import MODEL_FEATURES


def feature_drift_daily(features: DataFrame, columns: list[str] = MODEL_FEATURES) -> DataFrame:
    """Per landing day and feature: rows, their mean, the mean over all days, and the drift.

    Drift is the two-sample Kolmogorov-Smirnov statistic between the day's values and those of all
    days: the greatest distance between the two cumulative shares. NULL counts as 0.

    Rows are counted per value before anything is ordered, so the windows run over distinct values.
    Between two values of a day only the overall share grows; it is enough to compare the shares at
    each of the day's values and just below it.
    """
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias("value")) for c in columns]))
    rows = features.select(F.to_date("object_modified_at").alias("day"), values.alias("v"))
    counts = rows.groupBy("v.feature", "v.value", "day").agg(F.count(F.lit(1)).alias("n"))

    of_feature, of_day = Window.partitionBy("feature"), Window.partitionBy("feature", "day")
    overall = counts.groupBy("feature", "value").agg(F.sum("n").alias("all_n")).select(
        "feature",
        "value",
        "all_n",
        F.sum("all_n").over(of_feature.orderBy("value")).alias("all_upto"),
        F.sum("all_n").over(of_feature).alias("all_rows"),
        (F.sum(F.col("value") * F.col("all_n")).over(of_feature) / F.sum("all_n").over(of_feature)).alias("overall_mean"),
    )
    daily = counts.withColumns({"upto": F.sum("n").over(of_day.orderBy("value")), "rows": F.sum("n").over(of_day)})
    here = F.abs(F.col("upto") / F.col("rows") - F.col("all_upto") / F.col("all_rows"))
    below = F.abs((F.col("upto") - F.col("n")) / F.col("rows") - (F.col("all_upto") - F.col("all_n")) / F.col("all_rows"))
    return daily.join(overall, ["feature", "value"]).groupBy("day", "feature").agg(
        F.sum("n").alias("rows"),
        (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("mean_value"),
        F.first("overall_mean").alias("overall_mean"),
        F.max(F.greatest(here, below)).alias("drift"),
    )
