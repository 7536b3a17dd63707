"""Intake jobs: posted bodies split into line events, redaction and appends to a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.routing import segment_for
from eventlens.functions.text import utf8_bytes
from eventlens.operators import intake as ops
from eventlens.session import use_utc, work_path
from eventlens.sources.event_tables import append_events, number_from_tails
from eventlens.sources.tables import read_table


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "posts")


def split_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per line of each posted body."""
    return ops.split_posts(_posts(spark, data_dir)).select("post_id", "position", "line")


def sanitize_post_bodies(spark: SparkSession, data_dir: str, rules=ops.DEFAULT_REDACTIONS,
                         max_bytes: int = 1024) -> DataFrame:
    """Posted bodies redacted by the rules, then capped at ``max_bytes`` bytes."""
    out = ops.sanitize_bodies(_posts(spark, data_dir), rules, max_bytes)
    return out.select("post_id", "body_out", "truncated", "n_bytes")


def post_line_events(posts: DataFrame, routing_key: str, segments: int = 1) -> DataFrame:
    """Lines of posted bodies as events: payload, routing key, segment and time, not yet numbered."""
    lines = ops.split_posts(posts)
    return lines.select(
        "post_id", "position", "received_at",
        segment_for(F.lit(routing_key), segments).alias("segment"),
        F.lit(routing_key).alias("routing_key"),
        F.col("received_at").alias("ts"),
        utf8_bytes(F.col("line")).alias("payload"))


def append_post_events(spark: SparkSession, data_dir: str, stream: str = "intake",
                       routing_key: str = "intake", segments: int = 1,
                       table_path: str | None = None) -> DataFrame:
    """Whole intake job: append each line of each body, in order, as an event of a stream.

    Order is ``(received_at, post_id, position)``; offsets continue from each segment's
    tail when the stream table already exists.  Numbering is bucketed by hour of arrival.
    """
    path = table_path or work_path(spark, f"stream-{stream}")
    events = post_line_events(_posts(spark, data_dir), routing_key, segments)
    numbered = number_from_tails(spark, events, path, order_by=["received_at", "post_id", "position"],
                                 buckets=[F.date_trunc("hour", F.col("received_at"))])
    return append_events(numbered.withColumn("stream", F.lit(stream)), path).select("post_id", "position", "segment", "offset", "routing_key", "payload")


# Reference statement of the lines of each body.
SPLIT_POSTS_SQL = """
WITH b AS (
  SELECT post_id, received_at, string_split(rtrim(body, chr(10)), chr(10)) AS parts
  FROM posts WHERE body IS NOT NULL AND (body = '' OR rtrim(body, chr(10)) <> ''))
SELECT post_id, (i - 1)::INT AS position, parts[i] AS line
FROM b, LATERAL range(1, len(parts) + 1) t(i)
"""

APPEND_POST_EVENTS_SQL = f"""
WITH l AS (
  SELECT b.post_id, (i - 1)::INT AS position, b.received_at, b.parts[i] AS line
  FROM (SELECT post_id, received_at, string_split(rtrim(body, chr(10)), chr(10)) AS parts
        FROM posts WHERE body IS NOT NULL AND (body = '' OR rtrim(body, chr(10)) <> '')) b,
       LATERAL range(1, len(b.parts) + 1) t(i))
SELECT post_id, position, 0 AS segment,
       (row_number() OVER (ORDER BY received_at, post_id, position) - 1)::BIGINT AS "offset",
       'intake' AS routing_key, encode(line) AS payload
FROM l
"""
