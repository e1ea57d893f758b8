"""Flattening and cleaning of landed commit documents into raw commit rows.

``transform_commits`` chains small named steps (flatten, select and rename, parent flags,
timestamp coercion, count filling, text cleaning, message attributes, calendar parts, load
metadata). Catalyst collapses the chain into a single projection over the scan: no shuffle, no
row dropped, one whole-stage-codegen span. Fields missing from the input schema arrive as
NULL, so a batch whose documents lack ``parents`` or ``comment_count`` still loads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commitlake.functions.text import clean_text as clean_text_column
from commitlake.functions.text import contains_merge
from commitlake.functions.timeparse import parse_iso_instant
from commitlake.schemas import RAW_COMMIT_COLUMNS

SOURCE_NAME = "github_api"

# Flattened document field -> raw commit column.
COLUMN_MAPPING = {
    "sha": "commit_sha",
    "commit.author.name": "author_name",
    "commit.author.email": "author_email",
    "commit.author.date": "author_date",
    "commit.committer.name": "committer_name",
    "commit.committer.email": "committer_email",
    "commit.committer.date": "committer_date",
    "commit.message": "commit_message",
    "commit.comment_count": "comment_count",
    "source_repository": "source_repository",
    "ingestion_timestamp": "ingestion_timestamp",
    "parents": "parents",
}

# Types of the renamed columns, used to add any the documents lack.
FLAT_TYPES = {
    "commit_sha": T.StringType(),
    "author_name": T.StringType(),
    "author_email": T.StringType(),
    "author_date": T.StringType(),
    "committer_name": T.StringType(),
    "committer_email": T.StringType(),
    "committer_date": T.StringType(),
    "commit_message": T.StringType(),
    "comment_count": T.LongType(),
    "source_repository": T.StringType(),
    "ingestion_timestamp": T.StringType(),
    "parents": T.ArrayType(T.StructType([T.StructField("sha", T.StringType())])),
}

TEXT_COLUMNS = ("author_name", "author_email", "committer_name", "committer_email", "commit_message")
DATE_COLUMNS = ("author_date", "committer_date")
COUNT_COLUMNS = ("comment_count",)


def field(df: DataFrame, path: str, data_type: T.DataType) -> Column:
    """The nested field at ``path`` (dotted), or a typed NULL when the schema lacks it."""
    schema: T.DataType = df.schema
    for part in path.split("."):
        if not isinstance(schema, T.StructType) or part not in schema.fieldNames():
            return F.lit(None).cast(data_type)
        schema = schema[part].dataType
    return F.col(path).cast(data_type)


def leaf_paths(schema: T.StructType, prefix: str = "") -> list[tuple[str, T.DataType]]:
    """Dotted paths of every non-struct field; arrays stay whole."""
    paths = []
    for f in schema.fields:
        path = f"{prefix}{f.name}"
        if isinstance(f.dataType, T.StructType):
            paths += leaf_paths(f.dataType, path + ".")
        else:
            paths.append((path, f.dataType))
    return paths


def flatten_json(docs: DataFrame) -> DataFrame:
    """Nested objects expanded to one column per leaf, named by its dotted path."""
    return docs.select(*[F.col(p).alias(p) for p, _ in leaf_paths(docs.schema)])


def select_rename(flat: DataFrame, mapping: dict[str, str] = COLUMN_MAPPING) -> DataFrame:
    """Keep and rename the mapped columns; a source column absent from the input is skipped."""
    return flat.select(*[F.col(f"`{src}`").alias(dst) for src, dst in mapping.items() if src in flat.columns])


def ensure_columns(df: DataFrame, columns: dict[str, T.DataType]) -> DataFrame:
    """Typed NULL columns for any expected column the input lacks."""
    missing = {c: F.lit(None).cast(t) for c, t in columns.items() if c not in df.columns}
    return df.withColumns(missing) if missing else df


def parent_merge_flag(df: DataFrame) -> DataFrame:
    """``num_parents`` (0 when the list is NULL) and ``is_actual_merge`` (more than one)."""
    num = F.when(F.col("parents").isNull(), F.lit(0)).otherwise(F.size("parents"))
    return df.withColumn("num_parents", num).withColumn("is_actual_merge", F.col("num_parents") > 1)


def coerce_timestamps(df: DataFrame, columns: tuple[str, ...] = DATE_COLUMNS) -> DataFrame:
    """ISO-8601 date texts as UTC instants; unparseable text becomes NULL."""
    return df.withColumns({c: parse_iso_instant(F.col(c).cast("string")) for c in columns})


def fill_counts(df: DataFrame, columns: tuple[str, ...] = COUNT_COLUMNS) -> DataFrame:
    """NULL counts become 0 (as BIGINT)."""
    return df.withColumns({c: F.coalesce(F.col(c).cast("long"), F.lit(0).cast("long")) for c in columns})


def clean_text(df: DataFrame, columns: tuple[str, ...] = TEXT_COLUMNS) -> DataFrame:
    """NULL texts become ''; surrounding white space is stripped; case is kept."""
    return df.withColumns({c: clean_text_column(F.col(c).cast("string")) for c in columns})


def message_attributes(df: DataFrame) -> DataFrame:
    """``message_length`` in code points and ``is_merge_commit`` ('merge' in any case)."""
    return df.withColumns(
        {
            "message_length": F.length("commit_message"),
            "is_merge_commit": contains_merge(F.col("commit_message")),
        }
    )


def calendar_parts(df: DataFrame) -> DataFrame:
    """``commit_date``, ``commit_hour`` and ``day_of_week`` (Monday = 0) of the author date."""
    return df.withColumns(
        {
            "commit_date": F.to_date("author_date"),
            "commit_hour": F.hour("author_date"),
            "day_of_week": F.weekday("author_date"),
        }
    )


def load_metadata(df: DataFrame, as_of: dt.datetime, source: str = SOURCE_NAME) -> DataFrame:
    """One ``loaded_at`` for the whole batch and the ``source`` label."""
    return df.withColumns({"loaded_at": F.lit(as_of).cast("timestamp"), "source": F.lit(source)})


def flatten_commit_docs(docs: DataFrame) -> DataFrame:
    """Nested documents as named columns with raw values, plus the parent flags."""
    flat = ensure_columns(select_rename(flatten_json(docs)), FLAT_TYPES)
    return parent_merge_flag(flat).select(*RAW_COMMIT_COLUMNS[:11], "num_parents", "is_actual_merge")


def transform_commits(
    docs: DataFrame,
    as_of: dt.datetime,
    source: str = SOURCE_NAME,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """The 20-column raw commit table: one cleaned row per document, never dropping a row.

    ``keep`` carries extra document columns (for example ``snapshot_object``) through.
    """
    mapping = {**COLUMN_MAPPING, **{c: f"__keep_{c}" for c in keep}}
    steps = flatten_json(docs).transform(lambda df: select_rename(df, mapping))
    raw = (
        ensure_columns(steps, FLAT_TYPES)
        .transform(parent_merge_flag)
        .transform(coerce_timestamps)
        .transform(fill_counts)
        .transform(clean_text)
        .transform(message_attributes)
        .transform(calendar_parts)
        .transform(lambda df: load_metadata(df, as_of, source))
    )
    return raw.select(*RAW_COMMIT_COLUMNS, *[F.col(f"__keep_{c}").alias(c) for c in keep])
