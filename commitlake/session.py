"""Session settings and shared storage locations.

Jobs run inside a session the caller owns. ``configure`` pins what the results depend on
(UTC session time zone) and the adaptive-execution settings the plans rely on for skewed
keys; it never tears anything down.

Durable intermediate output (tables, snapshots, stream checkpoints, models) goes under the
folder the cluster names in ``spark.checkpoint.dir``. Only when that is unset do we choose
one ourselves: a fresh temporary folder in local mode, else a folder under the SQL warehouse
directory, which a cluster keeps on shared storage.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Results are defined in UTC. Adaptive execution coalesces small shuffle partitions and splits
# skewed join partitions: a hot author key (the '' email every missing address becomes, or a
# bot account) can hold a third of all rows, so a join partition counts as skewed at 4x the
# median and 64 MB, and the split is applied even when it needs an extra shuffle.
_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Log lines and API responses may repeat a key within a JSON object.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job assumes (idempotent)."""
    for key, value in _SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for durable intermediate output.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory); sets one only
    when neither is configured.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="commitlake-")
    else:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_commitlake_checkpoints"
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def fresh_location(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"


def checkpoint(df):
    """Materialise ``df`` into the shared checkpoint folder and cut its lineage.

    The plan is persisted first so the checkpoint write reads the cached rows instead of
    recomputing the whole plan a second time; the cache is released afterwards.
    """
    checkpoint_root(df.sparkSession)
    df = df.persist()
    materialised = df.checkpoint(eager=True)
    df.unpersist()
    return materialised


def newest_instant(df, column: str):
    """The greatest value of a timestamp column as an aware UTC datetime (None when empty).

    Read as epoch microseconds so the result does not depend on the local time zone of the
    Python process.
    """
    import datetime as dt

    from pyspark.sql import functions as F

    micros = df.agg(F.max(F.unix_micros(F.col(column)))).first()[0]
    if micros is None:
        return None
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)
