"""Audit jobs: hour histograms, ages, filters and the quarantine of unusable lines."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.times import epoch_millis
from eventlens.operators import audit as ops
from eventlens.operators.events import OFFSET_BUCKET, OFFSET_GROUP, select_stream
from eventlens.session import use_utc, work_path
from eventlens.sources.event_tables import append_events, number_from_tails
from eventlens.sources.tables import read_table

# The reference moment the jobs measure ages from unless told otherwise.
DEFAULT_AS_OF = "2024-04-01T00:00:00Z"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "audit_lines")


def audit_hour_histogram(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                         quarantine_path: str | None = None, histogram_path: str | None = None) -> DataFrame:
    """Whole audit job: records per whole hour before ``as_of``, numbered by hour.

    NonEvent lines are dropped first; the remaining unusable lines are written to the
    quarantine table (a new folder below the checkpoint root unless a path is given)
    with their reason, and the histogram counts every other line, duplicates included.
    Each line is read and parsed once: the narrow parsed rows (ids, reason, request
    time) are kept on executor disks for the two outputs and released afterwards; a
    lost executor's share is recomputed from the lines.  The small histogram is stored
    beside the quarantine and returned as read back.
    """
    kept = ops.drop_non_events(_lines(spark, data_dir))
    target = quarantine_path or work_path(spark, "audit-quarantine")
    hist_target = histogram_path or work_path(spark, "audit-histogram")
    parsed = (ops.parse_audit(kept).select("line_id", "file", "line_no", "reason", "request_ms")
              .persist(StorageLevel.DISK_ONLY))
    try:
        ops.quarantined_of_parsed(parsed, keep=("line_id", "file", "line_no")).write.mode("overwrite").parquet(target)
        hist = ops.sorted_histogram(ops.age_histogram(ops.ages_of_parsed(parsed, as_of, keep=())))
        hist.write.mode("overwrite").parquet(hist_target)
    finally:
        parsed.unpersist()
    return spark.read.parquet(hist_target).select("hours_before", "n", "position")


def audit_user_hours(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Records per user and whole hour before ``as_of``: the hour histogram split by user.

    NonEvent lines are dropped and unusable ones left out, as in the hour histogram, so
    the counts of one hour over all users add up to that hour's histogram count.
    """
    kept = ops.drop_non_events(_lines(spark, data_dir))
    return ops.user_hour_histogram(ops.audit_ages(kept, as_of)).select("username", "hours_before", "n")


def audit_ages(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """User name and signed whole hours before ``as_of`` of every usable line (NonEvent kept)."""
    return ops.audit_ages(_lines(spark, data_dir), as_of).drop("request_time")


def audit_recent(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, hours: int = 24) -> DataFrame:
    """Usable lines less than ``hours`` whole hours old at ``as_of``, plus future ones."""
    return ops.recent_audit(audit_ages(spark, data_dir, as_of), hours)


def audit_drop_non_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit lines without the NonEvent marker, columns unchanged."""
    return ops.drop_non_events(_lines(spark, data_dir)).select("line_id", "file", "line_no", "line")


def audit_running_histogram(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each kept line's bucket and that bucket's running count, in request-time order."""
    kept = ops.drop_non_events(_lines(spark, data_dir))
    return ops.running_histogram(ops.audit_ages(kept, as_of)).select("line_id", "hours_before", "running_n")


def audit_histogram_lexical(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The hour histogram numbered in the text order of its bucket labels."""
    kept = ops.drop_non_events(_lines(spark, data_dir))
    return ops.sorted_histogram(ops.age_histogram(ops.audit_ages(kept, as_of)), lexical=True)


def audit_forward_summaries(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, target: str = "audit-summaries",
                            segments: int = 1, target_path: str | None = None) -> DataFrame:
    """Reduce each audit event of the stream table to user and age and append it to a second stream.

    The summary ``{"username": ..., "before": ...}`` is keyed by user name (the empty
    key for a missing user); offsets in the target follow the source order.
    """
    use_utc(spark)
    path = target_path or work_path(spark, f"stream-{target}")
    events = select_stream(read_table(spark, data_dir, "stream_events"), None, "audit")
    summaries = ops.summarize_events(events, as_of, segments)
    numbered = number_from_tails(
        spark, summaries, path, order_by=["src_scope", "src_segment", "src_offset"],
        buckets=[F.col("src_scope"), F.col("src_segment"), F.floor(F.col("src_offset") / F.lit(OFFSET_BUCKET))],
        coarse=[F.col("src_scope"), F.col("src_segment"), F.floor(F.col("src_offset") / F.lit(OFFSET_GROUP))])
    return append_events(numbered.withColumn("stream", F.lit(target)), path).select(
        F.col("src_scope").alias("scope"), F.col("src_segment").alias("segment"),
        F.col("src_offset").alias("offset"), "routing_key", "username", "hours_before", "summary")


def audit_requests(spark: SparkSession, data_dir: str, set_aside_path: str | None = None) -> DataFrame:
    """Whole audit clean-up job: one row per request, saying who did what to which object, with what result.

    Lines that are no records are written to a table of their own.  Lines are parsed once; the narrow
    parsed rows stay on executor disks for both outputs, and the result is stored and returned as read back.
    """
    kept = ops.drop_non_events(_lines(spark, data_dir))
    aside = set_aside_path or work_path(spark, "audit-set-aside")
    target = work_path(spark, "audit-requests")
    parsed = ops.parse_requests(kept.select("line_id", "file", "line_no", "line")).drop("line").persist(StorageLevel.DISK_ONLY)
    try:
        parsed.filter("audit_id is null").select("line_id", "file", "line_no").write.parquet(aside)
        ops.merge_requests(parsed).write.parquet(target)
    finally:
        parsed.unpersist()
    return spark.read.parquet(target)


def audit_access_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole access review: verbs that each user was allowed and refused per namespace and resource, to trim permissions."""
    return ops.access_review(ops.merge_requests(ops.parse_requests(ops.drop_non_events(_lines(spark, data_dir)))))


def audit_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-NonEvent lines that cannot be used for age analysis, with their reason."""
    return ops.quarantined(ops.drop_non_events(_lines(spark, data_dir)))


_AS_OF_MS = epoch_millis(DEFAULT_AS_OF)



def audit_parsed_sql(source: str) -> str:
    """DuckDB statement of parsed audit lines (``line_id``, ``line``) of a source relation."""
    return AUDIT_PARSED_TEMPLATE.replace("__SOURCE__", source)


# DuckDB statement of the usable audit lines and their ages, shared by the checks below.
AUDIT_PARSED_TEMPLATE = f"""
WITH src AS (
  SELECT *, coalesce(json_valid(line), false) AS ok_json FROM __SOURCE__
), typed AS (
  SELECT *,
         ok_json AND json_type(CASE WHEN ok_json THEN line ELSE '0' END) = 'OBJECT' AS is_obj,
         CASE WHEN ok_json THEN json_extract_string(line, '$.requestReceivedTimestamp') END AS t,
         CASE WHEN ok_json THEN json_extract_string(line, '$.user.username') END AS username
  FROM src
), parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(t, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?Z')
              THEN try_cast(replace(t, 'Z', '') AS TIMESTAMP) END AS ts_
  FROM typed
)
SELECT *, ts_ AS ts,
       CASE WHEN NOT is_obj THEN 'not_json' WHEN t IS NULL THEN 'no_time'
            WHEN ts_ IS NULL THEN 'bad_time' END AS reason,
       CASE WHEN is_obj AND ts_ IS NOT NULL
            THEN (epoch_ms(ts_) - {_AS_OF_MS}) // 3600000 END AS hours_before
FROM parsed
"""
AUDIT_PARSED_SQL = audit_parsed_sql("audit_lines")

# Reference statement: hour histogram of kept lines, numbered by hour.
AUDIT_HOUR_HISTOGRAM_SQL = f"""
WITH p AS ({AUDIT_PARSED_SQL})
SELECT hours_before, count(*)::BIGINT AS n, row_number() OVER (ORDER BY hours_before)::INT AS position
FROM p WHERE line NOT LIKE '%NonEvent%' AND reason IS NULL GROUP BY hours_before
"""

AUDIT_USER_HOURS_SQL = f"""
WITH p AS ({AUDIT_PARSED_SQL})
SELECT username, hours_before::BIGINT AS hours_before, count(*)::BIGINT AS n
FROM p WHERE line NOT LIKE '%NonEvent%' AND reason IS NULL GROUP BY username, hours_before
"""

AUDIT_AGES_SQL = f"""
WITH p AS ({AUDIT_PARSED_SQL})
SELECT line_id, username, hours_before::BIGINT AS hours_before FROM p WHERE reason IS NULL
"""

AUDIT_RECENT_SQL = f"""
WITH p AS ({AUDIT_PARSED_SQL})
SELECT line_id, username, hours_before::BIGINT AS hours_before FROM p
WHERE reason IS NULL AND hours_before > -24
"""

AUDIT_DROP_NON_EVENTS_SQL = """
SELECT line_id, file, line_no, line FROM audit_lines WHERE line NOT LIKE '%NonEvent%'
"""

AUDIT_RUNNING_HISTOGRAM_SQL = f"""
WITH p AS ({AUDIT_PARSED_SQL})
SELECT line_id, hours_before::BIGINT AS hours_before,
       row_number() OVER (PARTITION BY hours_before ORDER BY ts, line_id)::BIGINT AS running_n
FROM p WHERE line NOT LIKE '%NonEvent%' AND reason IS NULL
"""

AUDIT_HISTOGRAM_LEXICAL_SQL = f"""
WITH p AS ({AUDIT_PARSED_SQL}), h AS (
  SELECT CAST(hours_before AS VARCHAR) AS label, count(*)::BIGINT AS n
  FROM p WHERE line NOT LIKE '%NonEvent%' AND reason IS NULL GROUP BY hours_before)
SELECT label, n, row_number() OVER (ORDER BY label COLLATE "C")::INT AS position FROM h
"""

AUDIT_QUARANTINE_SQL = f"""
WITH p AS ({AUDIT_PARSED_SQL})
SELECT line_id, reason FROM p WHERE line NOT LIKE '%NonEvent%' AND reason IS NOT NULL
"""

AUDIT_FORWARD_SUMMARIES_SQL = f"""
WITH p AS ({audit_parsed_sql("(SELECT scope AS src_scope, segment AS src_segment, \"offset\" AS src_offset, "
                               "decode(payload) AS line FROM stream_events WHERE stream = 'audit')")})
SELECT src_scope AS scope, src_segment AS segment, src_offset AS "offset", coalesce(username, '') AS routing_key,
       username, hours_before::BIGINT AS hours_before,
       json_object('username', username, 'before', hours_before::VARCHAR)::VARCHAR AS summary
FROM p WHERE reason IS NULL
"""

def _typed(path: str, kind: str = "VARCHAR") -> str:
    value = f"json_extract_string(line, '{path}')" if kind == "VARCHAR" else f"json_extract(line, '{path}')::INT"
    return f"CASE WHEN json_type(line, '{path}') {'= ' + repr(kind) if kind == 'VARCHAR' else 'IN ' + kind} THEN {value} END"


def _moment(path: str) -> str:
    text = _typed(path)
    return f"CASE WHEN regexp_matches({text}, '^\\d{{4}}-\\d\\d-\\d\\dT\\d\\d:\\d\\d:\\d\\d(\\.\\d{{1,6}})?Z$') THEN try_cast({text} AS TIMESTAMPTZ) END"


AUDIT_REQUESTS_SQL = f"""
WITH k AS (SELECT line_id, line FROM audit_lines WHERE line NOT LIKE '%NonEvent%' AND json_valid(line)),
r AS (SELECT line_id, {_typed('$.auditID')} AS audit_id, {_typed('$.stage')} AS stage,
             {_typed('$.user.username')} AS username, {_typed('$.verb')} AS verb,
             {_typed('$.objectRef.resource')} AS resource, {_typed('$.objectRef.namespace')} AS namespace,
             {_typed('$.objectRef.name')} AS name, {_typed('$.responseStatus.code', "('UBIGINT', 'BIGINT')")} AS code,
             {_moment('$.requestReceivedTimestamp')} AS received_at, {_moment('$.stageTimestamp')} AS finished_at
      FROM k WHERE json_type(line) = 'OBJECT')
SELECT audit_id, stage, username, verb, resource, namespace, name, code, received_at, finished_at,
       count(*) OVER (PARTITION BY audit_id)::BIGINT AS n_lines
FROM r WHERE audit_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY audit_id ORDER BY coalesce(stage = 'ResponseComplete', false) DESC,
                           finished_at DESC NULLS LAST, line_id DESC) = 1
"""

AUDIT_ACCESS_REVIEW_SQL = f"""
SELECT username, namespace, resource,
       coalesce(list_sort(list(DISTINCT verb) FILTER (code <> 403)), []) AS allowed_verbs,
       coalesce(list_sort(list(DISTINCT verb) FILTER (code = 403)), []) AS refused_verbs,
       count(*) FILTER (code <> 403)::BIGINT AS n_allowed, count(*) FILTER (code = 403)::BIGINT AS n_refused,
       max(received_at) FILTER (code <> 403) AS last_allowed
FROM ({AUDIT_REQUESTS_SQL})
WHERE username IS NOT NULL AND verb IS NOT NULL AND resource IS NOT NULL AND code IS NOT NULL
GROUP BY username, namespace, resource
"""
