"""Parsing of the commit dates the API returns as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from commitlake.functions.patterns import ISO_INSTANT, ISO_INSTANT_FORMAT, RFC3339


def parse_iso_instant(c: Column) -> Column:
    """'yyyy-MM-ddTHH:mm:ss' plus 'Z' or an offset, as the UTC instant; anything else NULL.

    The shape check comes first so that partial texts such as a bare date are never read
    leniently; ``try_to_timestamp`` then rejects impossible dates such as 30 February.
    """
    return F.when(c.rlike(ISO_INSTANT), F.try_to_timestamp(c, F.lit(ISO_INSTANT_FORMAT)))


def parse_rfc3339(c: Column) -> Column:
    """An RFC 3339 timestamp (optional fraction, 'Z' or offset) as a UTC instant, else NULL."""
    normalized = F.upper(c)
    with_fraction = F.try_to_timestamp(normalized, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"))
    padded = F.regexp_replace(normalized, r"^([^.]+:\d{2})(\.\d{1,6})?\d*([Z+-].*)$", "$1$2$3")
    return F.when(
        c.rlike(RFC3339),
        F.coalesce(
            F.try_to_timestamp(padded, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSSSS][.SSSS][.SSS][.SS][.S]XXX")),
            with_fraction,
        ),
    )
