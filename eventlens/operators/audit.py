"""Audit analytics: API-server audit JSON to user and age, hour histograms and filters.

An audit line is usable when it is a complete JSON object whose
``requestReceivedTimestamp`` is an ISO-8601 UTC time ending in ``Z``.  Its age is the
signed number of whole hours from a reference moment ``as_of`` to that time,
truncated toward zero, so the past is negative and bucket 0 spans two hours.
Unusable lines are kept aside with a reason instead of being dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.functions.routing import segment_for
from eventlens.functions.sequence import number_rows
from eventlens.functions.text import one_json_object, utf8_bytes, utf8_text
from eventlens.functions.times import (epoch_millis, millis_of, parse_iso_utc,
                                       whole_hours_between)

NON_EVENT_MARKER = "NonEvent"

# Only the fields the jobs use are typed; anything else in the object is ignored.  The
# user object is kept as raw JSON text so that an odd user value never makes a whole
# record unreadable.
AUDIT_ENVELOPE = T.StructType([
    T.StructField("user", T.StringType()),
    T.StructField("requestReceivedTimestamp", T.StringType()),
])

REASON_NOT_JSON = "not_json"
REASON_NO_TIME = "no_time"
REASON_BAD_TIME = "bad_time"


def drop_non_events(df: DataFrame, col: str = "line", marker: str = NON_EVENT_MARKER) -> DataFrame:
    """Drop rows whose text holds ``marker`` anywhere (exact, case-sensitive); nulls go too."""
    return df.filter(F.coalesce(~F.col(col).contains(marker), F.lit(False)))


def parse_audit(df: DataFrame, col: str = "line") -> DataFrame:
    """Add ``username``, ``request_time``, ``request_ms`` and ``reason`` from an audit line.

    ``reason`` is null for a usable line, else ``not_json`` (not a complete JSON object),
    ``no_time`` (no or null ``requestReceivedTimestamp``) or ``bad_time`` (present but
    not ISO-8601 UTC with 0 to 6 fraction digits), the first that applies.
    """
    doc = one_json_object(F.col(col), AUDIT_ENVELOPE)
    # The parsed object comes out of a one-element generator: filters on it (usable or
    # not) then stay above the parse instead of being pushed below it with a second
    # copy of the JSON parse.
    staged = df.select("*", F.explode(F.array(doc)).alias("_audit"))
    text = F.col("_audit.requestReceivedTimestamp")
    parsed = parse_iso_utc(text)
    not_json = F.col("_audit").isNull()
    reason = (F.when(not_json, F.lit(REASON_NOT_JSON))
              .when(text.isNull(), F.lit(REASON_NO_TIME))
              .when(parsed.isNull(), F.lit(REASON_BAD_TIME)))
    return (staged
            .withColumn("reason", reason)
            .withColumn("username", F.when(F.col("reason").isNull(),
                                           F.get_json_object(F.col("_audit.user"), "$.username")))
            .withColumn("request_time", F.when(F.col("reason").isNull(), parsed))
            .withColumn("request_ms", millis_of(F.col("request_time")))
            .drop("_audit"))


def audit_ages(df: DataFrame, as_of, col: str = "line", keep: tuple = ("line_id",)) -> DataFrame:
    """User name and signed whole hours before ``as_of`` for each usable audit line."""
    return ages_of_parsed(parse_audit(df, col), as_of, keep)


def ages_of_parsed(parsed: DataFrame, as_of, keep: tuple = ("line_id",)) -> DataFrame:
    """``audit_ages`` of lines already run through ``parse_audit``; ``keep`` may be empty."""
    usable = parsed.filter(F.col("reason").isNull())
    extra = [c for c in ("username", "request_time") if c in parsed.columns]
    return usable.select(*keep, *extra,
                         whole_hours_between(F.col("request_ms"), epoch_millis(as_of)).alias("hours_before"))


def quarantined(df: DataFrame, col: str = "line", keep: tuple = ("line_id",)) -> DataFrame:
    """Audit lines that cannot be used for age analysis, with the reason for each."""
    return quarantined_of_parsed(parse_audit(df, col), keep)


def quarantined_of_parsed(parsed: DataFrame, keep: tuple = ("line_id",)) -> DataFrame:
    """``quarantined`` of lines already run through ``parse_audit``."""
    return parsed.filter(F.col("reason").isNotNull()).select(*keep, "reason")


def recent_audit(ages: DataFrame, hours: int = 24) -> DataFrame:
    """Records less than ``hours`` whole hours old, plus every record stamped in the future."""
    return ages.filter(F.col("hours_before") > F.lit(-int(hours)))


def age_histogram(ages: DataFrame) -> DataFrame:
    """Count of records per ``hours_before`` bucket; partial counts combine before the shuffle."""
    return ages.groupBy("hours_before").agg(F.count(F.lit(1)).alias("n"))


def user_hour_histogram(ages: DataFrame) -> DataFrame:
    """Count of records per user name and ``hours_before`` bucket (a missing user is null).

    Partial counts combine on each task before the shuffle, so a user who writes a
    large share of all records (the API server itself) does not make one heavy task.
    """
    return ages.groupBy("username", "hours_before").agg(F.count(F.lit(1)).alias("n"))


def sorted_histogram(hist: DataFrame, lexical: bool = False) -> DataFrame:
    """Number the buckets from 1 in numeric order, or in text order of their labels.

    The histogram holds one row per distinct bucket, so this window runs over an
    already aggregated, small table.
    """
    if lexical:
        labelled = hist.withColumn("label", F.col("hours_before").cast("string"))
        w = Window.orderBy("label")
        return labelled.select("label", "n", F.row_number().over(w).alias("position"))
    w = Window.orderBy("hours_before")
    return hist.select("hours_before", "n", F.row_number().over(w).alias("position"))


def running_histogram(ages: DataFrame, order_by=("request_time", "line_id"),
                      bucket_ms: int = 60_000) -> DataFrame:
    """After each record, in time order, its bucket and that bucket's count so far.

    Only the changed bucket is reported per record.  Each hour bucket is numbered in
    minute-sized slices, so no task sorts a whole busy hour.
    """
    slice_col = F.floor(millis_of(F.col("request_time")) / F.lit(bucket_ms))
    return number_rows(ages, order_by=list(order_by), partition_by=["hours_before"],
                       buckets=[slice_col], name="running_n")


def summarize_events(events: DataFrame, as_of, segments: int = 1) -> DataFrame:
    """Audit events of an event table reduced to user and age, as events for a second stream.

    Payloads are decoded as UTF-8 and parsed like audit lines; unusable ones are skipped
    and NonEvent ones kept.  The new routing key is the user name (empty when absent) and
    the payload is the JSON summary ``{"username": ..., "before": ...}`` of two strings.
    """
    lines = events.select(F.col("scope").alias("src_scope"), F.col("segment").alias("src_segment"),
                          F.col("offset").alias("src_offset"), "ts", utf8_text(F.col("payload")).alias("line"))
    ages = audit_ages(lines, as_of, keep=("src_scope", "src_segment", "src_offset", "ts"))
    key = F.coalesce(F.col("username"), F.lit(""))
    summary = F.to_json(F.struct(F.col("username"), F.col("hours_before").cast("string").alias("before")),
                        {"ignoreNullFields": "false"})
    return ages.select("src_scope", "src_segment", "src_offset", "ts", key.alias("routing_key"),
                       segment_for(key, segments).alias("segment"), "username", "hours_before",
                       summary.alias("summary"), utf8_bytes(summary).alias("payload"))


FINAL_STAGE = "ResponseComplete"


def parse_requests(lines: DataFrame, col: str = "line") -> DataFrame:
    """``line_id`` and the fields of an audit record that tell who did what; ``audit_id`` is null if it is no record.

    A record is a JSON object with a text ``auditID``.  A field that is absent or of another type is null.
    """
    names = ("auditID", "stage", "user", "verb", "objectRef", "responseStatus", "requestReceivedTimestamp", "stageTimestamp")
    doc = one_json_object(F.col(col), T.StructType([T.StructField(name, T.VariantType()) for name in names]))

    def field(name: str, path: str = "$", kind: str = "string", stored: str = "STRING") -> Column:
        value = F.try_variant_get(F.col(f"_doc.{name}"), path, "variant")
        return F.when(F.schema_of_variant(value) == stored, F.try_variant_get(value, "$", kind))

    return lines.select("*", F.explode(F.array(doc)).alias("_doc")).select(
        *lines.columns, field("auditID").alias("audit_id"), field("stage").alias("stage"),
        field("user", "$.username").alias("username"), field("verb").alias("verb"),
        *[field("objectRef", f"$.{name}").alias(name) for name in ("resource", "namespace", "name")],
        field("responseStatus", "$.code", "int", "BIGINT").alias("code"),
        parse_iso_utc(field("requestReceivedTimestamp")).alias("received_at"),
        parse_iso_utc(field("stageTimestamp")).alias("finished_at"))


def merge_requests(parsed: DataFrame) -> DataFrame:
    """One row per request from its records: the final stage decides, then the latest time, then the last line."""
    values = ["stage", "username", "verb", "resource", "namespace", "name", "code", "received_at", "finished_at"]
    final = F.coalesce(F.col("stage") == FINAL_STAGE, F.lit(False))
    best = F.max_by(F.struct(*values), F.struct(final, "finished_at", "line_id"))  # null times order first
    return (parsed.filter("audit_id is not null").groupBy("audit_id")
            .agg(best.alias("_best"), F.count(F.lit(1)).alias("n_lines")).select("audit_id", "_best.*", "n_lines"))


FORBIDDEN = 403


def access_review(requests: DataFrame) -> DataFrame:
    """What each user did, and was refused, per namespace and kind of object.

    ``requests`` has one row per request, as ``merge_requests`` gives it.  Requests that lack a user, verb, resource or
    code are left out; objects outside any namespace (null) are a group of their own.  Only code 403 is a refusal.
    """
    allowed = F.col("code") != FORBIDDEN
    return (requests.dropna(subset=["username", "verb", "resource", "code"]).groupBy("username", "namespace", "resource").agg(
        F.array_sort(F.collect_set(F.when(allowed, F.col("verb")))).alias("allowed_verbs"),
        F.array_sort(F.collect_set(F.when(~allowed, F.col("verb")))).alias("refused_verbs"),
        F.count_if(allowed).alias("n_allowed"), F.count_if(~allowed).alias("n_refused"),
        F.max(F.when(allowed, F.col("received_at"))).alias("last_allowed")))
