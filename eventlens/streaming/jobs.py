"""Streaming jobs: each takes a streaming DataFrame, a table path and a checkpoint folder.

Every job is checkpointed, so a stop and restart resumes where it left off; sinks are
the exactly-once ``foreachBatch`` functions of ``eventlens.streaming.sinks``.  The jobs
run until the input available now is processed (``trigger(availableNow=True)``); the
same definitions run continuously with any other trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.routing import segment_for
from eventlens.functions.text import utf8_bytes, utf8_text
from eventlens.operators import audit as audit_ops
from eventlens.operators import backup as backup_ops
from eventlens.operators import events as event_ops
from eventlens.operators import intake as intake_ops
from eventlens.operators import logs as log_ops
from eventlens.operators import network as net_ops
from eventlens.operators.events import OFFSET_BUCKET, observe_counts
from eventlens.streaming.sinks import IdempotentBatchWriter, NumberedBatchAppender, run_available

ID_BUCKET = 1 << 16


def ingest_lines(lines: DataFrame, table: str, checkpoint: str, routing_key: str, segments: int = 1,
                 order_col: str = "line_id", text_col: str = "line") -> None:
    """Every arriving line becomes one event under ``routing_key``, offsets dense per segment.

    Offsets follow ``order_col`` within a batch and continue across batches and restarts.
    """
    def prepare(batch: DataFrame) -> DataFrame:
        return batch.select(order_col, segment_for(F.lit(routing_key), segments).alias("segment"),
                            F.lit(routing_key).alias("routing_key"), utf8_bytes(F.col(text_col)).alias("payload"))
    sink = NumberedBatchAppender(table, order_by=[order_col], counter_by=["segment"],
                                 buckets=[F.floor(F.col(order_col) / F.lit(ID_BUCKET))], prepare=prepare)
    run_available(lines, sink, checkpoint)


def ingest_text_lines(lines: DataFrame, table: str, checkpoint: str, routing_key: str, segments: int = 1) -> None:
    """Lines of landed text files (``sources.lines.stream_lines``) appended as events, in file order.

    Within a micro-batch, lines are ordered by file path, then split offset, then read
    order inside the split (a batch is a plain DataFrame, so its read order can be
    numbered there); offsets are dense per segment and continue across batches and
    restarts.  A replayed batch reads the same files into the same splits, so it numbers
    its lines exactly as before.
    """
    def prepare(batch: DataFrame) -> DataFrame:
        return batch.select("source", "file_path", "file_block", F.monotonically_increasing_id().alias("_read"),
                            segment_for(F.lit(routing_key), segments).alias("segment"),
                            F.lit(routing_key).alias("routing_key"), utf8_bytes(F.col("line")).alias("payload"))
    sink = NumberedBatchAppender(table, order_by=["file_path", "file_block", "_read"], counter_by=["segment"],
                                 buckets=[F.col("file_path"), F.col("file_block")], prepare=prepare,
                                 finish=lambda numbered: numbered.drop("file_block", "_read"))
    run_available(lines, sink, checkpoint)


def filter_events(events: DataFrame, table: str, checkpoint: str,
                  marker: str = audit_ops.NON_EVENT_MARKER) -> StreamingQuery:
    """Events whose payload does not hold ``marker`` (exact case) copied into a table exactly once.

    This is the audit event filter on a stream: NonEvent records are dropped anywhere
    in the payload text, the rest pass unchanged.
    """
    text = events.withColumn("_text", utf8_text(F.col("payload")))
    kept = audit_ops.drop_non_events(text, col="_text", marker=marker).drop("_text")
    return run_available(kept, IdempotentBatchWriter(table), checkpoint)


def copy_events(events: DataFrame, table: str, checkpoint: str, counters: str = "copied_events") -> StreamingQuery:
    """Copy a stream of events into a table exactly once, whatever the stops and replays.

    Each micro-batch's progress reports the events and payload bytes it copied under
    ``counters``; the finished query is returned so callers can read them.
    """
    return run_available(observe_counts(events, counters), IdempotentBatchWriter(table), checkpoint)


def event_time_counts(events: DataFrame, path: str, checkpoint: str, window: str = "1 minute",
                      delay: str = "1 hour") -> StreamingQuery:
    """Count generated events per scope and window of their own event time, however late they arrive.

    The watermark trails event time by ``delay`` and is reported with each micro-batch's progress.  It closes nothing:
    a micro-batch counts its own events and stores these partial counts once, and the partial counts of a window,
    whenever they came, add up to its count (``sum_counts``).  So no state is kept and no event is too late.
    """
    timed = event_ops.parse_envelopes(events).filter("event_time is not null").withWatermark("event_time", delay)

    def count(batch: DataFrame) -> DataFrame:
        return (batch.groupBy("scope", F.window("event_time", window)["start"].alias("window_start"))
                .agg(F.count(F.lit(1)).alias("n")))
    return run_available(timed.select("scope", "event_time"), IdempotentBatchWriter(path, count), checkpoint)


def sum_counts(partial: DataFrame) -> DataFrame:
    """Counts per scope and window from the partial counts of all micro-batches."""
    return partial.groupBy("scope", "window_start").agg(F.sum("n").alias("n"))


def backup_continuously(events: DataFrame, path: str, checkpoint: str, run_id: str) -> None:
    """Archive each arriving event as one object; sequences continue densely across restarts."""
    def finish(numbered: DataFrame) -> DataFrame:
        return numbered.select(
            backup_ops.object_key(F.col("scope"), F.col("stream"), F.lit(run_id), F.col("sequence"))
            .alias("object_key"), F.lit(run_id).alias("run_id"), "scope", "stream", "sequence",
            "segment", "offset", "routing_key", "ts", "payload")
    sink = NumberedBatchAppender(
        path, order_by=["segment", "offset"], counter_by=[],
        buckets=[F.col("segment"), F.floor(F.col("offset") / F.lit(OFFSET_BUCKET))],
        name="sequence", start=1, finish=finish)
    run_available(events, sink, checkpoint)


def intake_posts(posts: DataFrame, table: str, checkpoint: str, routing_key: str, segments: int = 1) -> None:
    """Posted bodies split into line events and appended once each, in arrival order."""
    def prepare(batch: DataFrame) -> DataFrame:
        lines = intake_ops.split_posts(batch)
        return lines.select("post_id", "position", "received_at",
                            segment_for(F.lit(routing_key), segments).alias("segment"),
                            F.lit(routing_key).alias("routing_key"), F.col("received_at").alias("ts"),
                            utf8_bytes(F.col("line")).alias("payload"))
    sink = NumberedBatchAppender(table, order_by=["received_at", "post_id", "position"], counter_by=["segment"],
                                 buckets=[F.date_trunc("hour", F.col("received_at"))], prepare=prepare)
    run_available(posts, sink, checkpoint)


def audit_histogram(lines: DataFrame, table: str, checkpoint: str, as_of) -> None:
    """Keep the audit hour histogram current, one version per micro-batch (``sinks.newest_version``).

    The state store carries counts across restarts.
    """
    ages = audit_ops.audit_ages(audit_ops.drop_non_events(lines), as_of)
    hist = audit_ops.age_histogram(ages)
    run_available(hist, IdempotentBatchWriter(table), checkpoint, output_mode="complete")


def host_counts(lines: DataFrame, hosts: DataFrame, table: str, checkpoint: str) -> None:
    """Keep connection counts per remote host current, one version per micro-batch, as socket snapshots arrive."""
    resolved = net_ops.resolve_hosts(net_ops.all_connections(lines), hosts)
    run_available(net_ops.host_counts(resolved), IdempotentBatchWriter(table), checkpoint, output_mode="complete")


def late_sessions(lines: DataFrame, path: str, checkpoint: str, lateness: str = "4 seconds",
                  gap: str = "1 millisecond") -> None:
    """Log sessions on a stream that accept lines up to ``lateness`` late and drop later ones.

    The watermark trails the latest stamp seen by ``lateness``; a session is written once,
    when the watermark passes its end.  A line within ``lateness`` of the latest stamp
    always counts.  A later one is dropped once the watermark it falls behind applies to
    arriving lines, which is from the micro-batch after the one that set it (Spark reports
    such lines as rows dropped by the watermark).  Re-sent lines count once.
    """
    stamped = (log_ops.stamp_lines(lines).filter(F.col("own_ts").isNotNull())
               .withWatermark("own_ts", lateness)
               .dropDuplicatesWithinWatermark(["source", "line_no"]))
    sessions = log_ops.log_sessions(stamped, gap)
    run_available(sessions, IdempotentBatchWriter(path), checkpoint)
