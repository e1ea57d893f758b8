"""Erasing people's data from the stored commit documents after a deletion request."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlake.operators import erasure
from commitlake.plans.commits import commit_docs
from commitlake.plans.pipeline import new_warehouse
from commitlake.sources.warehouse import RAW, Warehouse

log = logging.getLogger(__name__)

DOCUMENTS_TABLE = "commit_docs"


def store_documents(warehouse: Warehouse, docs: DataFrame) -> None:
    """Store landed documents by the day on which they landed, replacing those of the same days."""
    warehouse.replace_partitions(RAW, DOCUMENTS_TABLE, docs.withColumn("landed_on", F.to_date("object_modified_at")), "landed_on")


def erase_stored(warehouse: Warehouse, domain: str) -> DataFrame:
    """Replace the stored documents that hold personal data of ``domain``'s people by erased ones.

    Only days with such documents are written anew; readers of the table see no other version afterwards.
    Logs and returns how many documents and snapshots changed (one row).
    """
    docs = warehouse.read(RAW, DOCUMENTS_TABLE)
    concerned = erasure.changed_documents(docs, domain).groupBy("landed_on", "snapshot_object").count().collect()
    days = sorted({row["landed_on"] for row in concerned})
    if days:
        affected = docs.where(F.col("landed_on").isin(days))
        warehouse.replace_partitions(RAW, DOCUMENTS_TABLE, erasure.erase_contributors(affected, domain), "landed_on")
    counts = (sum(row["count"] for row in concerned), len({row["snapshot_object"] for row in concerned}))
    log.info("erased %s: %d documents in %d snapshots changed", domain, *counts)
    return warehouse.spark.createDataFrame([counts], "documents bigint, snapshots bigint")


def contributor_erasure(spark: SparkSession, data_dir: str, domain: str = "kelpnet.example") -> DataFrame:
    """Store all landed documents, erase the personal data of ``domain``'s people there, and read them back.

    The table takes the place of the landed files; deleting those is left to whoever owns them.
    """
    docs, wh = commit_docs(spark, data_dir), new_warehouse(spark, "erasure")
    store_documents(wh, docs)
    erase_stored(wh, domain)
    return wh.read(RAW, DOCUMENTS_TABLE).select(*docs.columns)
