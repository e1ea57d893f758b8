"""Container log processing: relabel, parse, reject stale lines, search, tail and count.

Every operator is stateless per row (or a plain aggregate), so the same functions run on a
batch DataFrame and on a streaming one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.functions.patterns import PLATFORM_CONTAINER_KEYWORDS
from commitlake.functions.text import single_json
from commitlake.functions.timeparse import parse_rfc3339
from commitlake.schemas import LOG_ENTRY_COLUMNS

LATE_LIMIT = dt.timedelta(hours=168)
MAX_TAIL_LINES = 5000


def log_relabel(lines: DataFrame, keywords: tuple[str, ...] = PLATFORM_CONTAINER_KEYWORDS) -> DataFrame:
    """Keep the platform's containers and label each line with name, image, id, stream, job."""
    name = F.col("container_name")
    keep = None
    for word in keywords:
        cond = name.contains(word)
        keep = cond if keep is None else keep | cond
    return lines.where(keep).select(
        F.when(name.startswith("/"), F.substring(name, 2, 1 << 30)).alias("container_name"),
        "image",
        "container_id",
        "stream",
        F.lit("docker").alias("job"),
        "arrived_at",
        "line",
    )


def log_parse(relabeled: DataFrame) -> DataFrame:
    """Level, event time and message from JSON-object lines; other lines pass through.

    A line counts as JSON only if it parses strictly as a JSON object. Its ``time`` becomes
    the event time when it is RFC 3339 text; otherwise (and for every other line) the arrival
    time is used.
    """
    doc = single_json(F.col("line"))
    # Valid JSON that opens with '{' and closes with '}' (nothing after it) is one object.
    is_object = F.coalesce(
        doc.isNotNull() & F.col("line").rlike(r"^[ \t\r\n]*\{") & F.col("line").rlike(r"\}[ \t\r\n]*\z"),
        F.lit(False),
    )
    level = F.try_variant_get(doc, "$.level", "string")
    message = F.try_variant_get(doc, "$.message", "string")
    event = parse_rfc3339(F.try_variant_get(doc, "$.time", "string"))
    return relabeled.select(
        "container_name",
        "image",
        "container_id",
        "stream",
        "job",
        F.when(is_object, level).alias("level"),
        F.coalesce(F.when(is_object, event), F.col("arrived_at")).alias("event_time"),
        "arrived_at",
        F.coalesce(F.when(is_object, message), F.col("line")).alias("message"),
    )


def log_reject_late(entries: DataFrame, limit: dt.timedelta = LATE_LIMIT) -> DataFrame:
    """Drop entries whose event time is more than ``limit`` before their arrival.

    A per-row filter on arrival time, not a watermark: it does not depend on which events
    were seen before.
    """
    seconds = int(limit.total_seconds())
    return entries.where(F.col("event_time") >= F.col("arrived_at") - F.make_dt_interval(secs=F.lit(seconds)))


def log_entries(lines: DataFrame) -> DataFrame:
    """Stored log entries: relabel, parse and reject stale lines."""
    return log_reject_late(log_parse(log_relabel(lines))).select(*LOG_ENTRY_COLUMNS)


def log_search(
    entries: DataFrame,
    container: str | None = "analytics-pipeline",
    contains: str | None = "ERROR",
    container_regex: str | None = None,
) -> DataFrame:
    """Entries of one container (exact name, or a regex over the whole name) whose message
    contains the text, case-sensitively."""
    name = F.col("container_name")
    if container_regex is not None:
        selected = entries.where(name.rlike(f"^(?:{container_regex})\\z"))
    else:
        selected = entries.where(name == container)
    if contains is not None:
        selected = selected.where(F.col("message").contains(contains))
    return selected


def log_tail(
    entries: DataFrame,
    end: dt.datetime,
    container: str = "analytics-postgres",
    limit: int = 1000,
    window: dt.timedelta = dt.timedelta(hours=1),
) -> DataFrame:
    """One container's entries from the hour before ``end``, newest first, at most ``limit``."""
    n = min(limit, MAX_TAIL_LINES)
    return (
        entries.where(
            (F.col("container_name") == container)
            & F.col("event_time").between(F.lit(end - window).cast("timestamp"), F.lit(end).cast("timestamp"))
        )
        .orderBy(
            F.col("event_time").desc(), F.col("arrived_at").desc(), F.col("message").asc(), F.col("container_id").asc()
        )
        .limit(n)
    )


def log_level_counts(entries: DataFrame) -> DataFrame:
    """Entries per container, level and UTC hour of event time; NULL level is its own group."""
    return entries.groupBy(
        "container_name", "level", F.date_trunc("hour", "event_time").alias("hour")
    ).agg(F.count(F.lit(1)).alias("lines"))
