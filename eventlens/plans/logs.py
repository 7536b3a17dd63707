"""Log jobs: stamps, carried stamps, records, exception counts, sessions and HTTP traces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import logs as ops
from eventlens.session import use_utc, work_path
from eventlens.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "log_lines")


def log_stamp_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log line with the first log-style stamp in its text (re-sent lines each kept)."""
    return ops.stamp_lines(_lines(spark, data_dir), name="ts").select("line_id", "source", "line_no", "ts")


def log_carry_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct line with its own stamp and the stamp carried from the nearest earlier line."""
    stamped = ops.stamp_lines(_lines(spark, data_dir))
    return ops.carry_timestamps(stamped, distinct=True).select("source", "line_no", "own_ts", "ts")


def log_records(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Whole log job: assemble records and write them to a table, returned as read back."""
    target = output_path or work_path(spark, "log-records")
    ops.log_records(_lines(spark, data_dir)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def exception_counts_hourly(spark: SparkSession, data_dir: str, bucket: str = "1 hour") -> DataFrame:
    """Exception records per clock hour and exception class."""
    return ops.exception_counts(ops.log_records(_lines(spark, data_dir)), bucket)


def exception_class_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exception records per day and class with the change from the day before."""
    return ops.exception_trend(ops.log_records(_lines(spark, data_dir)))


def log_sessions(spark: SparkSession, data_dir: str, gap: str = "1 millisecond") -> DataFrame:
    """Sessions of own-stamped lines per source and stamp."""
    # Only own-stamped lines join sessions: keep those before re-sent copies are dropped,
    # so the de-duplicating shuffle carries stamped lines alone.
    stamped = ops.stamp_lines(_lines(spark, data_dir)).filter(F.col("own_ts").isNotNull())
    return ops.log_sessions(ops.distinct_lines(stamped), gap)


def http_request_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged HTTP requests with method, address, status and elapsed time of their response."""
    return ops.pair_requests(_lines(spark, data_dir), distinct=True)



def http_latency_by_endpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request counts and response-time quantiles per HTTP method and host of the logged client."""
    return ops.request_latency(ops.pair_requests(_lines(spark, data_dir), distinct=True))

_STAMP = r"(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3})"

def exception_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole triage job: which faults recur, how widely and since when."""
    return ops.exception_groups(ops.log_records(_lines(spark, data_dir)))


def log_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole log overview: what is logged, how often, by how many sources and since when."""
    return ops.log_patterns(_lines(spark, data_dir))


# DuckDB statement of distinct lines with their own and carried stamps.
CARRIED_LINES_SQL = rf"""
WITH d AS (SELECT DISTINCT ON (source, line_no) source, line_no, line FROM log_lines ORDER BY source, line_no),
s AS (SELECT source, line_no, line,
             try_strptime(regexp_extract(line, '{_STAMP}', 1), '%Y-%m-%d %H:%M:%S,%g') AS own_ts
      FROM d)
SELECT source, line_no, line, own_ts,
       last_value(own_ts IGNORE NULLS) OVER (PARTITION BY source ORDER BY line_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ts
FROM s
"""

LOG_STAMP_LINES_SQL = rf"""
SELECT line_id, source, line_no,
       try_strptime(regexp_extract(line, '{_STAMP}', 1), '%Y-%m-%d %H:%M:%S,%g') AS ts
FROM log_lines
"""

LOG_CARRY_TIMESTAMPS_SQL = f"""
SELECT source, line_no, own_ts, ts FROM ({CARRIED_LINES_SQL})
"""

# Reference statement of the records, one per source and carried stamp.
LOG_RECORDS_SQL = rf"""
WITH c AS ({CARRIED_LINES_SQL}), w AS (
  SELECT *,
    CASE WHEN own_ts IS NOT NULL THEN
      nullif(regexp_extract(line, '^.*?{_STAMP}(?:[ \t]+(\S+))?', 2), '') END AS lvl_word,
    list_filter(regexp_extract_all(line, '[\p{{L}}\p{{Nd}}._$]+'),
                lambda x: regexp_matches(x, '(Exception|Error)$'))[1] AS exc,
    regexp_matches(line, '^[ \t]*at ') AS frame
  FROM c), g AS (
  SELECT source, ts, min(line_no) AS first_line_no,
         arg_min(lvl_word, line_no) FILTER (WHERE own_ts IS NOT NULL) AS w,
         list(line ORDER BY line_no) AS lines,
         count(*)::INT AS n_lines,
         arg_min(exc, line_no) FILTER (WHERE exc IS NOT NULL) AS exception_class,
         bool_or(frame) AS any_frame
  FROM w GROUP BY source, ts)
SELECT source, first_line_no, ts,
       CASE WHEN w IN ('TRACE','DEBUG','INFO','WARN','ERROR','FATAL') THEN w END AS level,
       lines, n_lines, exception_class,
       coalesce(w IN ('ERROR','FATAL'), false) OR any_frame AS is_exception
FROM g
"""

EXCEPTION_COUNTS_HOURLY_SQL = f"""
SELECT date_trunc('hour', ts) AS window_start, exception_class, count(*)::BIGINT AS n
FROM ({LOG_RECORDS_SQL}) WHERE is_exception AND ts IS NOT NULL
GROUP BY ALL
"""

EXCEPTION_CLASS_TREND_SQL = f"""
WITH c AS (
  SELECT CAST(ts AS DATE) AS day, exception_class, count(*)::BIGINT AS n
  FROM ({LOG_RECORDS_SQL}) WHERE is_exception AND ts IS NOT NULL GROUP BY ALL)
SELECT a.day, a.exception_class, a.n, coalesce(b.n, 0)::BIGINT AS previous_n,
       (a.n - coalesce(b.n, 0))::BIGINT AS change
FROM c a LEFT JOIN c b ON b.exception_class IS NOT DISTINCT FROM a.exception_class AND b.day = a.day - 1
"""

LOG_SESSIONS_SQL = f"""
SELECT source, own_ts AS session_start, own_ts + INTERVAL 1 MILLISECOND AS session_end,
       count(*)::BIGINT AS n_lines, min(line_no) AS first_line_no
FROM ({CARRIED_LINES_SQL}) WHERE own_ts IS NOT NULL GROUP BY source, own_ts
"""

HTTP_REQUEST_PAIRS_SQL = rf"""
WITH c AS ({CARRIED_LINES_SQL}),
req AS (
  SELECT source, line_no,
         regexp_extract(line, '(?:^|[ \t])(\d+) > (\S+) (\S+)\r?$', 1) AS rid,
         regexp_extract(line, '(?:^|[ \t])(\d+) > (\S+) (\S+)\r?$', 2) AS method,
         regexp_extract(line, '(?:^|[ \t])(\d+) > (\S+) (\S+)\r?$', 3) AS uri,
         own_ts AS requested_at
  FROM c WHERE regexp_extract(line, '(?:^|[ \t])(\d+) > (\S+) (\S+)\r?$', 1) <> ''),
nxt AS (SELECT *, lead(line_no) OVER (PARTITION BY source, rid ORDER BY line_no) AS next_req FROM req),
resp AS (
  SELECT source, line_no,
         regexp_extract(line, '(?:^|[ \t])(\d+) < (\d+)  took (\d+) ms', 1) AS rid,
         CAST(regexp_extract(line, '(?:^|[ \t])(\d+) < (\d+)  took (\d+) ms', 2) AS INT) AS status,
         CAST(regexp_extract(line, '(?:^|[ \t])(\d+) < (\d+)  took (\d+) ms', 3) AS BIGINT) AS took_ms
  FROM c WHERE regexp_extract(line, '(?:^|[ \t])(\d+) < (\d+)  took (\d+) ms', 1) <> ''),
ans AS (
  SELECT n.source, n.line_no, arg_min(r.status, r.line_no) AS status, arg_min(r.took_ms, r.line_no) AS took_ms
  FROM nxt n JOIN resp r ON r.source = n.source AND r.rid = n.rid AND r.line_no > n.line_no
       AND (n.next_req IS NULL OR r.line_no < n.next_req)
  GROUP BY n.source, n.line_no)
SELECT n.source, n.line_no, CAST(n.rid AS BIGINT) AS request_id, n.method, n.uri, n.requested_at,
       a.status, a.took_ms
FROM nxt n LEFT JOIN ans a ON a.source = n.source AND a.line_no = n.line_no
"""

EXCEPTION_GROUPS_SQL = rf"""
WITH t AS (SELECT source, ts, exception_class,
                  list_transform(list_filter(lines, lambda l: regexp_matches(l, '^[ \t]*at ')),
                                 lambda l: regexp_replace(regexp_extract(l, '^[ \t]*at ([^(]*)', 1), '^\s+|\s+$', '', 'g')) AS trace
           FROM ({LOG_RECORDS_SQL}))
SELECT exception_class, trace, count(*)::BIGINT AS n, count(DISTINCT source)::BIGINT AS n_sources,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM t WHERE len(trace) > 0 GROUP BY exception_class, trace
"""

LOG_PATTERNS_SQL = rf"""
WITH d AS (SELECT source, arg_min(line, line_id) AS line FROM log_lines GROUP BY source, line_no),
e AS (SELECT source, try_strptime(substr(line, 1, 23), '%Y-%m-%d %H:%M:%S,%g') AS ts,
             trim(regexp_replace(regexp_replace(substr(line, 24), '[0-9]+', '#', 'g'), '[ \t\r]+', ' ', 'g'), ' ') AS pattern
      FROM d WHERE regexp_matches(line, '^{_STAMP}'))
SELECT pattern, count(*)::BIGINT AS n, count(DISTINCT source)::BIGINT AS n_sources, min(ts) AS first_ts, max(ts) AS last_ts
FROM e GROUP BY pattern
"""
