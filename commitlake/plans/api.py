"""Jobs over recorded REST API responses."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlake import session
from commitlake.operators import reports
from commitlake.plans.commits import DEFAULT_AS_OF
from commitlake.schemas import LANDED_DOCUMENT
from commitlake.sources import api, rest, snapshots
from commitlake.sources.tables import read_table


log = logging.getLogger(__name__)


class NoCommitsFetched(RuntimeError):
    """A fetch round produced no commit at all; nothing is landed."""


def api_fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repository, requests by outcome and commits returned."""
    session.configure(spark)
    return api.api_fetch_outcomes(read_table(spark, data_dir, "api_responses"))


def ingest_responses(
    spark: SparkSession, responses: DataFrame, as_of: dt.datetime, landing_root: str
) -> tuple[DataFrame, DataFrame]:
    """Land one round of responses as a new snapshot; return the landed documents and stats.

    Fails, landing nothing, when no response yields a commit.
    """
    documents = api.response_documents(responses, as_of)
    if documents.isEmpty():
        raise NoCommitsFetched("no commits in any response")
    return land_documents(spark, documents, landing_root)


def land_documents(spark: SparkSession, documents: DataFrame, landing_root: str) -> tuple[DataFrame, DataFrame]:
    """Land stamped documents as a new snapshot; return them as landed, and their counts, which are
    logged in total and per repository."""
    path = snapshots.raw_snapshot_sink(documents, landing_root)
    landed = snapshots.read_snapshot(spark, path, LANDED_DOCUMENT)
    stats = reports.snapshot_stats(landed)
    for row in stats.collect():
        log.info("landed %s, %s: %d commits, %d merges, %d regular", row["snapshot_object"],
                 row["repository"] or "all repositories", row["commits"], row["merge_commits"], row["regular_commits"])
    return landed, stats


def fetch_and_land(
    spark: SparkSession, repositories: DataFrame, as_of: dt.datetime, landing_root: str, **options: str
) -> tuple[DataFrame, DataFrame]:
    """Fetch the newest commits of every enabled repository and land them as one new snapshot.

    One request is sent per repository; a failed one is logged and doesn't stop the others. Fails,
    landing nothing, when no repository returned a commit. ``options`` go to the REST source.
    """
    fetched = rest.fetch_commits(spark, repositories, as_of, **options)
    return land_documents(spark, api.ingest_stamp(fetched, F.col("source_repository"), as_of), landing_root)


def api_commit_ingest(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, landing_root: str | None = None
) -> DataFrame:
    """Turn all recorded responses into stamped documents landed as a new snapshot."""
    session.configure(spark)
    root = landing_root or session.fresh_location(spark, "landing")
    landed, _ = ingest_responses(spark, read_table(spark, data_dir, "api_responses"), as_of, root)
    return landed
