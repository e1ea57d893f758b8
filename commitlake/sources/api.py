"""REST API responses: parsing bodies into commit documents and summarising fetch outcomes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitlake.functions.text import single_json
from commitlake.schemas import COMMIT_DOCUMENT

CURRENT_PREFIX = "commits-multi/"
LEGACY_PREFIX = "commits/"


def body_document(body: Column) -> Column:
    """The body parsed strictly as JSON (VARIANT), NULL when it is not valid JSON."""
    return single_json(body)


def is_json_array(doc: Column, body: Column) -> Column:
    """The body is exactly one JSON array (nothing but white space after its closing bracket)."""
    return F.coalesce(
        doc.isNotNull() & body.rlike(r"^[ \t\r\n]*\[") & body.rlike(r"\][ \t\r\n]*\z"), F.lit(False)
    )


def succeeded(status: Column, doc: Column, body: Column) -> Column:
    """A usable response: HTTP 200 and a body that is a JSON array."""
    return F.coalesce(status == 200, F.lit(False)) & is_json_array(doc, body)


def ingestion_stamp(as_of: dt.datetime) -> str:
    return as_of.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%f")


def snapshot_object_name(as_of: dt.datetime, prefix: str = CURRENT_PREFIX) -> str:
    return as_of.astimezone(dt.timezone.utc).strftime(f"{prefix}%Y-%m-%d/%H-%M-%S.json")


def ingest_stamp(documents: DataFrame, repo: Column, as_of: dt.datetime) -> DataFrame:
    """Stamp documents with their repository, the landing time and the snapshot they land in."""
    return documents.withColumns(
        {
            "source_repository": repo,
            "ingestion_timestamp": F.lit(ingestion_stamp(as_of)),
            "snapshot_object": F.lit(snapshot_object_name(as_of)),
        }
    )


def response_documents(responses: DataFrame, as_of: dt.datetime, known_sha: str | None = None) -> DataFrame:
    """One stamped commit document per array element of every usable response.

    Responses list the newest commit first. Where the column named by ``known_sha`` holds a commit of the
    list, that one and all behind it were fetched before and are left out.

    Elements are read against the explicit document schema: extra fields are dropped, missing
    fields and objects become NULL, values are kept as sent.
    """
    doc = body_document(F.col("body"))
    known = F.col(known_sha) if known_sha else F.lit(None).cast("string")
    usable = responses.select("repo", "http_status", "body", doc.alias("doc"), known.alias("known")).where(
        succeeded(F.col("http_status"), F.col("doc"), F.col("body"))
    )
    items = F.try_variant_get(F.col("doc"), "$", "array<variant>")
    if known_sha:
        at = F.array_position(F.transform(items, lambda e: F.try_variant_get(e, "$.sha", "string")), F.col("known"))
        items = F.when(at > 0, F.slice(items, F.lit(1), F.greatest(at - 1, F.lit(0)).cast("int"))).otherwise(items)
    elements = usable.select("repo", F.explode(items).alias("e"))
    parsed = elements.select("repo", F.from_json(F.to_json("e"), COMMIT_DOCUMENT).alias("d"))
    documents = parsed.select("repo", "d.sha", "d.commit", "d.parents")
    return ingest_stamp(documents, F.col("repo"), as_of).drop("repo")


def api_fetch_outcomes(responses: DataFrame) -> DataFrame:
    """Per repository: requests, outcomes by cause (they sum to requests), commits returned."""
    doc = body_document(F.col("body"))
    status = F.col("http_status")
    ok = succeeded(status, F.col("doc"), F.col("body"))
    n_items = F.when(ok, F.size(F.try_variant_get(F.col("doc"), "$", "array<variant>"))).otherwise(0)
    return (
        responses.select("repo", "http_status", "body", doc.alias("doc"))
        .groupBy("repo")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(ok).alias("succeeded"),
            F.count_if((status == 200) & ~ok).alias("unparseable"),
            F.count_if(status == 403).alias("rate_limited"),
            F.count_if(status == 404).alias("not_found"),
            F.count_if(status.between(500, 599)).alias("server_errors"),
            F.count_if(status.isNull()).alias("timeouts"),
            F.count_if(~status.isin(200, 403, 404) & ~status.between(500, 599)).alias("other_errors"),
            F.coalesce(F.sum(n_items), F.lit(0)).cast("long").alias("commits"),
        )
    )
