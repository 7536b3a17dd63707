"""Streaming jobs over the stored tables, each run until its input is processed.

Each function reads its table as a stream, runs the checkpointed job into a new table
below the session's checkpoint folder (or the given one), and returns the table as
read back.  Running it again with the same paths resumes from the checkpoint.  For a
table kept as a folder of many files, ``max_files_per_trigger`` bounds each
micro-batch, so a backlog is worked off in steps of known size instead of one batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eventlens.operators.events import select_stream
from eventlens.plans import audit, backup, events, intake, logs, network
from eventlens.plans.audit import DEFAULT_AS_OF
from eventlens.plans.backup import DEFAULT_RUN_ID
from eventlens.session import use_utc, work_path
from eventlens.sources.tables import read_table, stream_table
from eventlens.streaming import jobs
from eventlens.streaming import records as records_stream
from eventlens.streaming.sinks import IdempotentBatchWriter, newest_version, run_available


def _root(spark: SparkSession, name: str, root: str | None) -> str:
    use_utc(spark)
    return root or work_path(spark, name)


# Stored events; tables are read back with the schema they are written with, as a stream without rows leaves no files.
EVENTS = "scope string, stream string, segment int, offset long, routing_key string, ts timestamp, payload binary"


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    names = [column.split()[0] for column in schema.split(", ")]
    return spark.read.schema(f"{schema}, batch_id long").parquet(path).select(*names)


def audit_ingest_lines(spark: SparkSession, data_dir: str, routing_key: str = "audit",
                       root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving audit lines appended as events under one routing key, exactly once."""
    base = _root(spark, "audit-ingest", root)
    lines = stream_table(spark, data_dir, "audit_lines", max_files_per_trigger)
    jobs.ingest_lines(lines, f"{base}/table", f"{base}/checkpoint", routing_key)
    return _stored(spark, f"{base}/table", "segment int, offset long, routing_key string, payload binary")


def audit_stream_histogram(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                           root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The audit hour histogram kept current over a stream of audit lines."""
    base = _root(spark, "audit-histogram", root)
    lines = stream_table(spark, data_dir, "audit_lines", max_files_per_trigger)
    jobs.audit_histogram(lines, f"{base}/table", f"{base}/checkpoint", as_of)
    return newest_version(spark.read.schema("hours_before long, n long, batch_id long").parquet(f"{base}/table"))


def exactly_once_event_sink(spark: SparkSession, data_dir: str, root: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """The stored events streamed into a second table exactly once."""
    base = _root(spark, "event-sink", root)
    events = stream_table(spark, data_dir, "stream_events", max_files_per_trigger)
    jobs.copy_events(events, f"{base}/table", f"{base}/checkpoint")
    return _stored(spark, f"{base}/table", EVENTS)


def stream_audit_events(spark: SparkSession, data_dir: str, scope: str | None = None, root: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """The audit stream's events without NonEvent records, filtered on a stream into a table exactly once."""
    base = _root(spark, "audit-events", root)
    events = select_stream(stream_table(spark, data_dir, "stream_events", max_files_per_trigger), scope, "audit")
    jobs.filter_events(events, f"{base}/table", f"{base}/checkpoint")
    return _stored(spark, f"{base}/table", EVENTS)


def event_time_counts(spark: SparkSession, data_dir: str, window: str = "1 minute", root: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Generated events per scope and window of their own event time, late ones included."""
    base = _root(spark, "event-time-counts", root)
    events = select_stream(stream_table(spark, data_dir, "stream_events", max_files_per_trigger), None, "generated")
    jobs.event_time_counts(events, f"{base}/partial", f"{base}/checkpoint", window)
    partial = "scope string, window_start timestamp, n long, batch_id long"
    return jobs.sum_counts(spark.read.schema(partial).parquet(f"{base}/partial"))


def resume_backup(spark: SparkSession, data_dir: str, scope: str = "prod", stream: str = "logs",
                  run_id: str = DEFAULT_RUN_ID, root: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream backed up continuously; sequences carry on across restarts."""
    base = _root(spark, "backup-stream", root)
    events = select_stream(stream_table(spark, data_dir, "stream_events", max_files_per_trigger), scope, stream)
    jobs.backup_continuously(events, f"{base}/objects", f"{base}/checkpoint", run_id)
    return _stored(spark, f"{base}/objects", "object_key string, sequence long, segment int, offset long, "
                                              "routing_key string, ts timestamp, payload binary")


def stream_post_intake(spark: SparkSession, data_dir: str, routing_key: str = "intake", segments: int = 1,
                       root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Posted bodies streamed into line events, appended once each."""
    base = _root(spark, "post-intake", root)
    posts = stream_table(spark, data_dir, "posts", max_files_per_trigger)
    jobs.intake_posts(posts, f"{base}/table", f"{base}/checkpoint", routing_key, segments)
    return _stored(spark, f"{base}/table", "post_id long, position int, segment int, offset long, routing_key string, "
                                            "payload binary")


def stream_host_counts(spark: SparkSession, data_dir: str, root: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Connection counts per host kept current over a stream of socket snapshots."""
    base = _root(spark, "host-counts", root)
    lines = stream_table(spark, data_dir, "socket_lines", max_files_per_trigger)
    jobs.host_counts(lines, read_table(spark, data_dir, "host_names"), f"{base}/table", f"{base}/checkpoint")
    return newest_version(spark.read.schema("host string, n long, batch_id long").parquet(f"{base}/table"))


def stream_log_records(spark: SparkSession, data_dir: str, lateness: str = "1 hour", lateness_ms: int = 3_600_000,
                       root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Log records assembled on a stream of log lines; records still open at the end are closed.

    The stream emits each record once, when it is complete; after the input is drained,
    the records left open are assembled from the stored lines and written beside them.
    So are all records of a source with lines that came too late for the emitted ones,
    which are then left out.
    """
    base = _root(spark, "log-records-stream", root)
    lines = stream_table(spark, data_dir, "log_lines", max_files_per_trigger)
    records = records_stream.stream_log_records(lines, lateness, lateness_ms)
    run_available(records, IdempotentBatchWriter(f"{base}/emitted"), f"{base}/checkpoint")
    # Read with the stream's own schema: a stream that has emitted nothing yet (all of
    # its records still open) leaves a folder without data files.
    stored = T.StructType(records.schema.fields + [T.StructField("batch_id", T.LongType())])
    emitted = spark.read.schema(stored).parquet(f"{base}/emitted")
    stored_lines = read_table(spark, data_dir, "log_lines")
    revised = work_path(spark, "revised-log-sources")
    records_stream.revised_sources(stored_lines, emitted).write.parquet(revised)
    emitted = emitted.join(spark.read.parquet(revised), "source", "left_anti")
    records_stream.close_open_records(stored_lines, emitted) \
        .write.mode("overwrite").parquet(f"{base}/closed")
    final = emitted.drop("batch_id").unionByName(spark.read.parquet(f"{base}/closed"))
    return final.select("source", "first_line_no", "ts", "level", "lines", "n_lines", "exception_class",
                        "is_exception")


def late_log_sessions(spark: SparkSession, data_dir: str, lateness: str = "4 seconds",
                      root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming log sessions accepting lines up to ``lateness`` late."""
    base = _root(spark, "late-sessions", root)
    lines = stream_table(spark, data_dir, "log_lines", max_files_per_trigger)
    jobs.late_sessions(lines, f"{base}/table", f"{base}/checkpoint", lateness)
    return _stored(spark, f"{base}/table", "source string, session_start timestamp, session_end timestamp, n_lines long, "
                                            "first_line_no long")


# Reference statements: after all input is processed, a stream job's table equals these.
AUDIT_INGEST_LINES_SQL = """
SELECT 0 AS segment, (row_number() OVER (ORDER BY line_id) - 1)::BIGINT AS "offset",
       'audit' AS routing_key, encode(line) AS payload
FROM audit_lines
"""

EXACTLY_ONCE_EVENT_SINK_SQL = """
SELECT scope, stream, segment, "offset", routing_key, ts, payload FROM stream_events
"""

STREAM_AUDIT_EVENTS_SQL = """
SELECT scope, stream, segment, "offset", routing_key, ts, payload FROM stream_events
WHERE stream = 'audit' AND CAST(payload AS VARCHAR) NOT LIKE '%NonEvent%'
"""

AUDIT_STREAM_HISTOGRAM_SQL = "SELECT hours_before, n FROM (" + audit.AUDIT_HOUR_HISTOGRAM_SQL + ")"

RESUME_BACKUP_SQL = "SELECT object_key, sequence, segment, \"offset\", routing_key, ts, payload FROM (" \
    + backup.BACKUP_STREAM_SQL + ")"

STREAM_POST_INTAKE_SQL = intake.APPEND_POST_EVENTS_SQL

STREAM_HOST_COUNTS_SQL = network.HOST_COUNTS_SQL

# Records as runs of adjacent lines sharing a carried stamp.
STREAM_LOG_RECORDS_SQL = logs.LOG_RECORDS_SQL.replace(
    "GROUP BY source, ts)", "GROUP BY source, run)").replace(
    "SELECT source, ts, min(line_no) AS first_line_no,", "SELECT source, run, any_value(ts) AS ts, min(line_no) AS first_line_no,").replace(
    "  FROM c), g AS (", "  FROM r), g AS (").replace(
    "WITH c AS (", "WITH c0 AS (").replace(
    "), w AS (", "), c AS (SELECT * FROM c0), r AS (SELECT *, sum(CASE WHEN ts IS NOT DISTINCT FROM prev THEN 0 ELSE 1 END) "
    "OVER (PARTITION BY source ORDER BY line_no) AS run FROM (SELECT *, lag(ts) OVER (PARTITION BY source ORDER BY line_no) "
    "AS prev, row_number() OVER (PARTITION BY source ORDER BY line_no) AS rn FROM c)), w AS (", 1)

EVENT_TIME_COUNTS_SQL = f"""
SELECT scope, make_timestamptz(epoch_us(event_time) // 60000000 * 60000000) AS window_start, count(*)::BIGINT AS n
FROM ({events.PARSE_ENVELOPES_SQL}) WHERE event_time IS NOT NULL GROUP BY ALL
"""
