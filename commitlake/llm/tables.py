"""Reading corpus tables and keeping intermediate ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlake import session
from commitlake.sources.tables import table_path

NULL_ID = -(1 << 63)


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return session.configure(spark).read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, label: str, codec: str = "zstd") -> DataFrame:
    """``df`` written under the shared checkpoint folder and read back.

    Later steps then read files that outlive lost executors and never repeat Python work.
    """
    spark = df.sparkSession
    path = session.fresh_location(spark, label) + "/data"
    df.write.option("compression", codec).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def id_order(doc_id: Column) -> Column:
    """The document id as a long that is never null; a null id comes before all others."""
    return F.coalesce(doc_id.cast("long"), F.lit(NULL_ID))


def keyed(documents: DataFrame) -> DataFrame:
    """``doc_key``, ``text_key`` and ``text``: what results of a document are joined back on.

    Rows that repeat an id with another text stay apart through the text's hash; rows that
    repeat both get the same result.
    """
    return documents.select(
        "doc_id",
        id_order(F.col("doc_id")).alias("doc_key"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
