"""Warehouse tables in the Spark catalog: raw, staging and analytics layers.

Tables are written with ``saveAsTable`` into databases whose files live under one location.
A full refresh is ``mode("overwrite")``: afterwards the table holds exactly the new rows, and
views defined over it by name keep working. A ``namespace`` prefix lets several independent
warehouses share one catalog (for example, one per test or per backfill).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

RAW = "raw"
STAGING = "analytics_staging"
ANALYTICS = "analytics"
MART_SCHEMA = "analytics_analytics"
RUNS = "tracking"


@dataclass
class Warehouse:
    spark: SparkSession
    location: str
    namespace: str = ""

    def database(self, layer: str) -> str:
        return f"{self.namespace}{layer}"

    def table(self, layer: str, name: str) -> str:
        return f"`{self.database(layer)}`.`{name}`"

    def ensure(self, layer: str) -> None:
        db = self.database(layer)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{self.location}/{db}.db'")

    def exists(self, layer: str, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database(layer)}.{name}")

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.table(self.table(layer, name))

    def replace(self, layer: str, name: str, df: DataFrame) -> int:
        """Full refresh of a table (schema included); returns the row count read back."""
        self.ensure(layer)
        df.write.mode("overwrite").option("overwriteSchema", "true").saveAsTable(self.table(layer, name))
        return self.read(layer, name).count()

    def replace_partitions(self, layer: str, name: str, df: DataFrame, partition: str, dealt: bool = False) -> None:
        """Replace the partitions that ``df`` has rows for, and create the table if it is missing.

        All other partitions keep their files. ``df`` may read the table itself: new files are written
        beside the old ones and take their place at the end. It is dealt out by ``partition`` first, so
        that each partition gets one file, unless the caller has ``dealt`` it that way.
        """
        self.ensure(layer)
        rows = df if dealt else df.repartition(partition)
        if not self.exists(layer, name):
            rows.write.partitionBy(partition).saveAsTable(self.table(layer, name))
            return
        columns = self.read(layer, name).columns
        setting = "spark.sql.sources.partitionOverwriteMode"
        before = self.spark.conf.get(setting)
        self.spark.conf.set(setting, "dynamic")
        try:
            rows.select(*columns).write.insertInto(self.table(layer, name), overwrite=True)
        finally:
            self.spark.conf.set(setting, before)

    def append(self, layer: str, name: str, df: DataFrame) -> None:
        self.ensure(layer)
        df.write.mode("append").saveAsTable(self.table(layer, name))

    def publish_view(self, layer: str, name: str, select_sql: str) -> None:
        """A persistent view over tables referenced by name, re-resolved on every read."""
        self.ensure(layer)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.table(layer, name)} AS {select_sql}")

    def read_first(self, candidates: list[tuple[str, str]]) -> tuple[str, DataFrame]:
        """The first existing table of the candidates; only a missing table moves on."""
        for layer, name in candidates:
            if self.exists(layer, name):
                return f"{layer}.{name}", self.read(layer, name)
        raise LookupError(f"none of the tables {candidates} exists")


def truncate_load(warehouse: Warehouse, layer: str, name: str, df: DataFrame) -> int:
    """Full refresh of a table: afterwards it holds exactly ``df``'s rows; returns the count
    read back. Views over the table by name keep working."""
    return warehouse.replace(layer, name, df)


def table_scan(warehouse: Warehouse, layer: str, name: str) -> DataFrame:
    """A whole warehouse table."""
    return warehouse.read(layer, name)


def fallback_scan(warehouse: Warehouse, candidates: list[tuple[str, str]]) -> tuple[str, DataFrame]:
    """The first candidate table that exists; only a missing table moves on to the next."""
    return warehouse.read_first(candidates)
