"""Schemas of the commit documents and of the tables built from them."""

from __future__ import annotations

from pyspark.sql import types as T

PERSON = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("date", T.StringType()),
    ]
)

COMMIT = T.StructType(
    [
        T.StructField("author", PERSON),
        T.StructField("committer", PERSON),
        T.StructField("message", T.StringType()),
        T.StructField("comment_count", T.LongType()),
    ]
)

PARENTS = T.ArrayType(T.StructType([T.StructField("sha", T.StringType())]))

# One commit document as the REST API returns it, narrowed to the fields the jobs read.
COMMIT_DOCUMENT = T.StructType(
    [
        T.StructField("sha", T.StringType()),
        T.StructField("commit", COMMIT),
        T.StructField("parents", PARENTS),
    ]
)

# A landed document: the API fields plus the landing stamps.
LANDED_DOCUMENT = T.StructType(
    COMMIT_DOCUMENT.fields
    + [
        T.StructField("source_repository", T.StringType()),
        T.StructField("ingestion_timestamp", T.StringType()),
        T.StructField("snapshot_object", T.StringType()),
    ]
)

RAW_COMMIT_COLUMNS = [
    "commit_sha",
    "author_name",
    "author_email",
    "author_date",
    "committer_name",
    "committer_email",
    "committer_date",
    "commit_message",
    "comment_count",
    "source_repository",
    "ingestion_timestamp",
    "num_parents",
    "is_actual_merge",
    "message_length",
    "is_merge_commit",
    "commit_date",
    "commit_hour",
    "day_of_week",
    "loaded_at",
    "source",
]

STAGING_COLUMNS = [
    "commit_sha",
    "author_name",
    "author_email",
    "author_date",
    "committer_name",
    "committer_email",
    "committer_date",
    "commit_message",
    "comment_count",
    "is_merge_commit",
    "message_length",
    "commit_date",
    "commit_hour",
    "day_of_week",
    "loaded_at",
    "source",
]

AUTHOR_METRIC_COLUMNS = [
    "author_total_commits",
    "author_merge_commits",
    "author_avg_message_length",
    "author_first_commit",
    "author_last_commit",
    "author_active_days",
]

MART_COLUMNS = STAGING_COLUMNS + AUTHOR_METRIC_COLUMNS + [
    "time_category",
    "day_category",
    "message_category",
    "engagement_score",
]

FEATURE_COLUMNS = [
    "message_word_count",
    "has_issue_ref",
    "has_pr_ref",
    "is_merge",
    "hour_of_day",
    "is_weekend",
    "is_business_hours",
    "author_domain",
    "is_company_email",
    "has_comments",
    "author_commit_count",
    "author_avg_comments",
]

# The classifier's inputs, in the order the feature vector uses.
MODEL_FEATURES = [
    "message_length",
    "message_word_count",
    "has_issue_ref",
    "has_pr_ref",
    "hour_of_day",
    "day_of_week",
    "is_weekend",
    "is_business_hours",
    "is_company_email",
    "has_comments",
    "comment_count",
    "author_commit_count",
    "author_avg_comments",
]

LABEL = "is_merge"

LOG_LINE = T.StructType(
    [
        T.StructField("container_name", T.StringType()),
        T.StructField("image", T.StringType()),
        T.StructField("container_id", T.StringType()),
        T.StructField("stream", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

LOG_ENTRY_COLUMNS = [
    "container_name",
    "image",
    "container_id",
    "stream",
    "job",
    "level",
    "event_time",
    "arrived_at",
    "message",
]
