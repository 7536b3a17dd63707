"""Routing keys to segments: equal keys always land in the same segment."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_hash(key: Column) -> Column:
    """A stable non-negative 32-bit hash of a key: the first 8 hex digits of its MD5.

    MD5 is the same in every engine and every run, so a key's segment never depends on
    where or when it is computed.
    """
    return F.conv(F.substring(F.md5(F.coalesce(key, F.lit(""))), 1, 8), 16, 10).cast("long")


def segment_for(key: Column, segments: int) -> Column:
    """Segment in ``[0, segments)`` for a routing key."""
    if segments < 1:
        raise ValueError("segments must be at least 1")
    return F.pmod(key_hash(key), F.lit(segments)).cast("int")
