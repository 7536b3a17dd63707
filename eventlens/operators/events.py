"""Event tables: routing, reading, replaying between cuts, bounds, counts and numbering.

An event table has the columns ``scope, stream, segment, offset, routing_key, ts,
payload`` - the same shape as a message-queue source - so operators do not care where
events are kept.  ``(scope, stream, segment, offset)`` identifies an event.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.functions.routing import segment_for
from eventlens.functions.sequence import number_rows
from eventlens.functions.text import utf8_text

# Offsets are byte positions; this many bytes of offset form one numbering bucket, and
# this many form one group of buckets, so a huge segment's bucket sums run in parallel too.
OFFSET_BUCKET = 1 << 20
OFFSET_GROUP = 1 << 30
# Fixed per-event header size in bytes: an event occupies its payload plus this header.
EVENT_HEADER_BYTES = 8

KEY_CHOICES = ("routing_key", "payload", "ts", "constant")

ENVELOPE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("data", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("_corrupt_record", T.StringType()),
])


def select_stream(events: DataFrame, scope: str | None, stream: str) -> DataFrame:
    """Events of one named stream (optionally of one scope); filters push into the scan."""
    cond = F.col("stream") == F.lit(stream)
    if scope is not None:
        cond = cond & (F.col("scope") == F.lit(scope))
    return events.filter(cond)


def key_column(choice: str = "routing_key", constant: str = "") -> Column:
    """The routing key chosen for an event, as text."""
    if choice == "routing_key":
        return F.col("routing_key")
    if choice == "payload":
        return utf8_text(F.col("payload"))
    if choice == "ts":
        return F.date_format(F.col("ts"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    if choice == "constant":
        return F.lit(constant)
    raise ValueError(f"key choice must be one of {KEY_CHOICES}")


def route_events(events: DataFrame, key: str = "routing_key", segments: int = 1,
                 constant: str = "") -> DataFrame:
    """Add ``new_key`` and ``new_segment``: equal keys always share a segment."""
    return (events.withColumn("new_key", key_column(key, constant))
            .withColumn("new_segment", segment_for(F.col("new_key"), segments)))


def number_in_segments(events: DataFrame, name: str = "position", start: int = 1,
                       partition_by: Sequence[str] = ("segment",)) -> DataFrame:
    """Dense numbers of events per segment in offset order, bucketed by offset range."""
    return number_rows(events, order_by=["offset"], partition_by=list(partition_by),
                       buckets=[F.floor(F.col("offset") / F.lit(OFFSET_BUCKET))],
                       coarse=[F.floor(F.col("offset") / F.lit(OFFSET_GROUP))],
                       name=name, start=start)


def number_events(events: DataFrame, partition_by: Sequence[str] = ("scope", "stream"),
                  order_by: Sequence[str] = ("segment", "offset"), start: int = 1,
                  name: str = "seq") -> DataFrame:
    """Dense sequence numbers in read order within each partition.

    With the default read order the rows are bucketed by segment and offset range, so a
    hot segment is numbered by many tasks; any other order is numbered per partition.
    """
    buckets, coarse = [], []
    if list(order_by) == ["segment", "offset"]:
        buckets = [F.col("segment"), F.floor(F.col("offset") / F.lit(OFFSET_BUCKET))]
        coarse = [F.col("segment"), F.floor(F.col("offset") / F.lit(OFFSET_GROUP))]
    return number_rows(events, order_by=list(order_by), partition_by=list(partition_by),
                       buckets=buckets, coarse=coarse, name=name, start=start)


def _cut_map(cut: Mapping[int, int] | None) -> Column | None:
    if not cut:
        return None
    pairs = []
    for seg, off in sorted(cut.items()):
        pairs += [F.lit(int(seg)), F.lit(int(off)).cast("long")]
    return F.create_map(*pairs)


def read_between(events: DataFrame, from_cut: Mapping[int, int] | None = None,
                 to_cut: Mapping[int, int] | None = None) -> DataFrame:
    """Events with ``from_cut[segment] <= offset < to_cut[segment]``.

    A segment missing from a cut is unbounded on that side.  The cuts are literal maps,
    so this is a plain filter with no join.
    """
    cond = F.lit(True)
    lo, hi = _cut_map(from_cut), _cut_map(to_cut)
    if lo is not None:
        bound = F.try_element_at(lo, F.col("segment"))
        cond = cond & (bound.isNull() | (F.col("offset") >= bound))
    if hi is not None:
        bound = F.try_element_at(hi, F.col("segment"))
        cond = cond & (bound.isNull() | (F.col("offset") < bound))
    return events.filter(cond)


def stream_bounds(events: DataFrame) -> DataFrame:
    """Head, tail (one past the last event's bytes) and event count per segment."""
    end = F.col("offset") + F.octet_length("payload") + F.lit(EVENT_HEADER_BYTES)
    return (events.groupBy("scope", "stream", "segment")
            .agg(F.min("offset").alias("head"),
                 F.max(F.struct(F.col("offset"), end.alias("end")))["end"].cast("long").alias("tail"),
                 F.count(F.lit(1)).alias("n_events")))


def event_counts(events: DataFrame) -> DataFrame:
    """Events, payload bytes, empty payloads and the largest payload per stream."""
    size = F.octet_length("payload")
    return (events.groupBy("scope", "stream")
            .agg(F.count(F.lit(1)).alias("n_events"),
                 F.coalesce(F.sum(size), F.lit(0)).cast("long").alias("n_bytes"),
                 F.sum((size == 0).cast("long")).alias("n_empty"),
                 F.max(size).cast("long").alias("max_bytes")))


def observe_counts(events: DataFrame, name="event_counters") -> DataFrame:
    """The same events, reporting their count and payload bytes as named metrics on the side.

    Nothing is aggregated into the result and no extra job runs: the counters are
    collected while the events are processed anyway.  On a stream each micro-batch's
    progress carries them (``progress.observedMetrics[name]``); on a batch, pass a
    ``pyspark.sql.Observation`` as ``name`` and read it after an action.
    """
    size = F.octet_length("payload")
    return events.observe(name, F.count(F.lit(1)).alias("n_events"),
                          F.coalesce(F.sum(size), F.lit(0)).cast("long").alias("n_bytes"))


def event_time_lag(events: DataFrame, range_bytes: int = OFFSET_BUCKET) -> DataFrame:
    """How far event times run behind, per stream: the evidence for a watermark delay.

    An event is behind when an earlier event of its segment (by offset) carries a later
    time; its lag is that latest earlier time minus its own.  Per ``(scope, stream)``:
    ``n_events``, ``n_behind`` and ``max_lag_seconds`` (0 when none is behind), the
    smallest watermark delay that would have kept every event.  Copies of an event
    (same position) count once.

    The running maximum is taken inside offset ranges (``range_bytes`` long) of each
    segment, and each range starts from the maximum of the ranges before it (a small
    table of range maxima), so a hot segment is spread over many tasks; copies sort next
    to each other there.
    """
    seg = ["scope", "stream", "segment"]
    staged = events.select(*seg, "offset", F.col("ts").cast("timestamp").alias("ts"),
                           F.floor(F.col("offset") / F.lit(range_bytes)).alias("_range"))
    in_range = Window.partitionBy(*seg, "_range").orderBy("offset")
    again = F.coalesce(F.lag("offset").over(in_range) == F.col("offset"), F.lit(False))
    staged = (staged.withColumn("_again", again).filter(~F.col("_again"))
              .withColumn("_before", F.max("ts").over(in_range.rowsBetween(Window.unboundedPreceding, -1))))
    range_max = staged.groupBy(*seg, "_range").agg(F.max("ts").alias("_top"))
    earlier = Window.partitionBy(*seg).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carry = range_max.select(*[F.col(c).alias(f"_c_{c}") for c in seg + ["_range"]],
                             F.max("_top").over(earlier).alias("_prior"))
    cond = [staged[c] == carry[f"_c_{c}"] for c in seg + ["_range"]]
    joined = staged.join(carry, cond, "left")
    prior = F.greatest(F.col("_before"), F.col("_prior"))
    behind = F.coalesce(prior > F.col("ts"), F.lit(False))
    lag_s = (F.unix_micros(prior) - F.unix_micros("ts")) / F.lit(1e6)
    return joined.groupBy("scope", "stream").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(behind, True)).alias("n_behind"),
        F.coalesce(F.max(F.when(behind, lag_s)), F.lit(0.0)).alias("max_lag_seconds"))


def parse_envelopes(events: DataFrame) -> DataFrame:
    """Decode generated envelopes ``{id, key, data, timestamp}``; event time from epoch ms.

    An empty or unparsable payload gives nulls in all four fields.
    """
    doc = F.from_json(utf8_text(F.col("payload")), ENVELOPE,
                      {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"})
    staged = events.withColumn("_env", doc)
    bad = F.col("_env").isNull() | F.col("_env._corrupt_record").isNotNull()

    def field(name: str) -> Column:
        return F.when(~bad, F.col(f"_env.{name}"))

    return staged.select(
        "scope", "segment", "offset",
        field("id").alias("id"), field("key").alias("key"),
        F.char_length(field("data")).alias("data_len"),
        F.timestamp_millis(field("timestamp")).alias("event_time"))


def rekey_events(events: DataFrame, key: str = "routing_key", segments: int = 1, constant: str = "") -> DataFrame:
    """Events of one stream with the key and segment they have in a target stream, and their source position."""
    return route_events(events, key, segments, constant).select(
        F.col("segment").alias("src_segment"), F.col("offset").alias("src_offset"),
        F.col("new_segment").alias("segment"), F.col("new_key").alias("routing_key"), "ts", "payload")


def forward_events(events: DataFrame, key: str = "routing_key", segments: int = 1,
                   constant: str = "") -> DataFrame:
    """Events of one stream re-keyed for a target stream, with target segment and offset.

    Offsets count each target segment's events from 0 in source ``(segment, offset)``
    order; payload and ts are unchanged.  Numbering is bucketed by source position.
    """
    return number_rows(rekey_events(events, key, segments, constant), order_by=["src_segment", "src_offset"], partition_by=["segment"],
                       buckets=[F.col("src_segment"), F.floor(F.col("src_offset") / F.lit(OFFSET_BUCKET))],
                       coarse=[F.col("src_segment"), F.floor(F.col("src_offset") / F.lit(OFFSET_GROUP))],
                       name="offset", start=0)


# Characters of generated payloads.
PAYLOAD_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"


def generate_events(ids: DataFrame, id_col: str = "id", sizes: Sequence[int] = (100,), seed: int = 0,
                    ts_col: str | None = None) -> DataFrame:
    """Synthetic events for load tests: a unique key and a payload of a chosen size per id.

    Works on any DataFrame with a distinct ``id_col`` - ``spark.range(n)`` for a table of
    events, or the ``value`` of the ``rate`` source for a paced stream.  Everything is a
    seeded hash of ``(seed, id)``, so a rerun (or a retried task) gives the same events:
    the key is an MD5 in UUID layout, the size is drawn uniformly from ``sizes`` and the
    payload holds that many letters and digits.  ``ts_col`` (for example the rate
    source's ``timestamp``) becomes the event time; without it the time is null.
    """
    if not sizes or any(int(s) < 0 for s in sizes):
        raise ValueError("sizes must hold one or more non-negative sizes")
    ident = F.col(id_col).cast("string")
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), ident))
    key = F.concat_ws("-", *[F.substring(digest, start, length)
                             for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])
    choice = F.pmod(F.xxhash64(F.lit(seed), ident, F.lit("size")), F.lit(len(sizes)))
    size = F.element_at(F.array(*[F.lit(int(s)) for s in sizes]), (choice + 1).cast("int"))
    alphabet = F.lit(PAYLOAD_ALPHABET)

    def char_at(i: Column) -> Column:
        pick = F.pmod(F.xxhash64(F.lit(seed), ident, i), F.lit(len(PAYLOAD_ALPHABET))) + 1
        return F.substring(alphabet, pick.cast("int"), 1)

    data = F.when(size == 0, F.lit("")).otherwise(
        F.array_join(F.transform(F.sequence(F.lit(1), size), char_at), ""))
    ts = F.col(ts_col).cast("timestamp") if ts_col else F.lit(None).cast("timestamp")
    return ids.select(F.col(id_col).alias("id"), key.alias("key"), data.alias("data"), ts.alias("ts"))


def envelope_payloads(generated: DataFrame) -> DataFrame:
    """Generated events as stored payloads: the JSON envelope ``{id, key, data, timestamp}``.

    ``timestamp`` is epoch milliseconds of ``ts``; the routing key is the event's key.
    """
    body = F.to_json(F.struct(F.col("id").cast("string").alias("id"), "key", "data",
                              F.unix_millis("ts").alias("timestamp")))
    return generated.select(F.col("key").alias("routing_key"), "ts", F.encode(body, "UTF-8").alias("payload"))


def with_event_time(events: DataFrame, millis_col: str, name: str = "event_time",
                    delay: str | None = "0 seconds") -> DataFrame:
    """Event time from an epoch-milliseconds column, with a watermark ``delay`` behind it.

    For ascending times (the producer stamps events as it writes them) a zero delay is
    right; a positive delay admits events that late.  ``delay=None`` adds no watermark,
    for batch use.  The watermark matters only on a streaming DataFrame; each streaming
    query declares its own, since a stored table keeps no watermark.
    """
    out = events.withColumn(name, F.timestamp_millis(F.col(millis_col).cast("long")))
    return out.withWatermark(name, delay) if delay is not None else out
