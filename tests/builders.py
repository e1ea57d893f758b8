"""Small commit documents built inside the tests (all names, emails and messages are made up)."""

from __future__ import annotations

import datetime as dt

DOC_SCHEMA = (
    "sha string, commit struct<author: struct<name: string, email: string, date: string>, "
    "committer: struct<name: string, email: string, date: string>, message: string, comment_count: bigint>, "
    "parents array<struct<sha: string>>, source_repository string, ingestion_timestamp string, "
    "snapshot_object string, object_modified_at timestamp"
)

AS_OF = dt.datetime(2024, 7, 2, tzinfo=dt.timezone.utc)


def doc(
    sha="a" * 40,
    name="Ines Kolar",
    email="ines@kolar.example",
    date="2024-03-06T21:40:00Z",
    message="Sort the index once",
    comments=3,
    parents=1,
    repo="org/repo",
    snapshot="commits-multi/2024-01-02/00-00-00.json",
    modified=dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc),
    ingested="2024-01-02T00:00:00.000000",
    committer=None,
):
    person = (name, email, date)
    parent_list = None if parents is None else [("p" * 40,)] * parents
    return (
        sha,
        (person, committer or person, message, comments),
        parent_list,
        repo,
        ingested,
        snapshot,
        modified,
    )


def docs_frame(spark, rows):
    return spark.createDataFrame(rows, DOC_SCHEMA)
