"""commitlake: commit analytics on Spark.

Lands commit documents from a code-hosting REST API as dated snapshots, flattens and
cleans them into a raw commit table, checks their quality, builds a staging view and an
author-enriched mart, derives model features, trains a merge-commit classifier with
``pyspark.ml`` and processes container logs with Structured Streaming.

Every operator is a ``DataFrame -> DataFrame`` function (``commitlake.operators``,
``commitlake.sources``, ``commitlake.streaming``); the jobs in ``commitlake.plans`` read
the input tables from a directory and chain them.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
