"""Rounds of fetching: the newest commits of every configured repository, landed as one snapshot.

The newest commit fetched of each repository is stored, so that the next round, or one after a stop, lands
only newer ones. It is stored after landing: a round that stops in between is fetched again in whole, and
the history takes repeated versions of a commit as one.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlake import session
from commitlake.plans.api import NoCommitsFetched, land_documents
from commitlake.plans.commits import DEFAULT_AS_OF
from commitlake.plans.pipeline import new_warehouse
from commitlake.sources import api
from commitlake.sources.tables import read_table
from commitlake.sources.warehouse import RAW, Warehouse

log = logging.getLogger(__name__)

HEADS_TABLE = "fetched_heads"


def fetched_heads(warehouse: Warehouse) -> DataFrame:
    """``repo_name`` and ``known_sha``: the newest commit fetched so far of each repository."""
    if not warehouse.exists(RAW, HEADS_TABLE):
        return warehouse.spark.createDataFrame([], "repo_name string, known_sha string")
    return warehouse.read(RAW, HEADS_TABLE).groupBy("repo_name").agg(F.max_by("known_sha", "fetched_at").alias("known_sha"))


def answered(repositories: DataFrame, responses: DataFrame) -> DataFrame:
    """One request per enabled repository, answered by its newest recorded response.

    Adds ``cause`` to repository and response: null if a JSON array came, else why the request failed.
    """
    newest = responses.groupBy("repo").agg(F.max_by(F.struct("http_status", "body"), F.struct("requested_at", "response_id")).alias("r"), F.lit(True).alias("sent"))
    requests = repositories.where("enabled").select("repo_name", F.col("repo_name").alias("repo")).join(newest, "repo", "left")
    rows = requests.select("repo_name", "repo", "sent", F.col("r.http_status").alias("http_status"), F.col("r.body").alias("body"))
    usable = api.succeeded(F.col("http_status"), api.body_document(F.col("body")), F.col("body"))
    cause = (
        F.when(usable, F.lit(None))
        .when(F.col("sent").isNull(), "no response recorded")
        .when(F.col("http_status").isNull(), "timeout")
        .when(F.col("http_status") != 200, F.concat(F.lit("HTTP status "), F.col("http_status").cast("string")))
        .otherwise("the response is no JSON array")
    )
    return rows.withColumn("cause", cause).drop("sent")


def fetch_round(warehouse: Warehouse, repositories: DataFrame, responses: DataFrame, as_of: dt.datetime, landing_root: str) -> DataFrame:
    """Land what is new in every enabled repository as one snapshot, and report per repository.

    ``outcome`` is 'fetched' if the request brought a JSON array, even an empty one, else 'failed', which is
    logged with its cause and doesn't stop the others. ``commits`` counts the repository's documents in the
    snapshot, ``merge_commits`` those with several parents. Raises ``NoCommitsFetched``, landing and storing
    nothing, if there is no new commit at all.
    """
    spark = warehouse.spark
    fetched = session.checkpoint(answered(repositories, responses).join(fetched_heads(warehouse), "repo_name", "left"))
    for row in fetched.where(F.col("cause").isNotNull()).select("repo_name", "cause").collect():
        log.warning("fetching %s failed: %s", row["repo_name"], row["cause"])
    documents = session.checkpoint(api.response_documents(fetched, as_of, known_sha="known_sha"))
    if documents.isEmpty():
        raise NoCommitsFetched("no repository returned a new commit")
    landed, _ = land_documents(spark, documents, landing_root)
    head = F.try_variant_get(api.body_document(F.col("body")), "$[0].sha", "string")
    heads = fetched.where(F.col("cause").isNull()).select("repo_name", head.alias("known_sha"), F.lit(as_of).cast("timestamp").alias("fetched_at"))
    warehouse.append(RAW, HEADS_TABLE, heads.where(F.col("known_sha").isNotNull()))
    counts = landed.groupBy(F.col("source_repository").alias("repo_name")).agg(
        F.count(F.lit(1)).alias("commits"), F.count_if(F.size("parents") > 1).alias("merge_commits")
    )
    commits, merges = F.coalesce("commits", F.lit(0)), F.coalesce("merge_commits", F.lit(0))
    return fetched.join(counts, "repo_name", "left").select(
        "repo_name",
        F.when(F.col("cause").isNull(), "fetched").otherwise("failed").alias("outcome"),
        commits.cast("long").alias("commits"),
        merges.cast("long").alias("merge_commits"),
        (commits - merges).cast("long").alias("regular_commits"),
    )


def commit_fetch_landing(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Run a first round of fetching over the recorded responses and report what it landed."""
    wh = new_warehouse(spark, "fetching")
    return fetch_round(wh, read_table(spark, data_dir, "repositories"), read_table(spark, data_dir, "api_responses"), as_of, f"{wh.location}/landing")
