import contextlib
import datetime as dt
import io
import os
import re
from hypothesis import strategies as st
from pyspark.sql import Observation
from pyspark.sql import functions as F
from eventlens.operators import events as ops

SCHEMA = "scope string, stream string, segment int, offset long, routing_key string, ts timestamp, payload binary"


def events_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def five_events(spark, stream="logs"):
    return events_df(spark, [("s", stream, 0, i, "k", dt.datetime(2024, 3, 1, 0, i), f"Hello World {i}".encode())
                             for i in range(5)])


def test_bounds_and_cuts_on_five_events(spark):
    ev = five_events(spark)
    b = ops.stream_bounds(ev).collect()[0]
    assert (b.head, b.tail, b.n_events) == (0, 4 + len(b"Hello World 4") + 8, 5)
    assert [r.offset for r in ops.read_between(ev, {0: 1}, {0: 4}).orderBy("offset").collect()] == [1, 2, 3]
    assert ops.read_between(ev, {0: 3}, {0: 3}).count() == 0
    assert ops.read_between(ev, {1: 3}, None).count() == 5


def test_numbering_ignores_input_split(spark):
    rows = [("s", st, seg, off, "k", None, b"") for st in ("a", "b") for seg in range(3) for off in range(0, 90, 7)]
    ev = events_df(spark, rows)
    one = {(r.stream, r.segment, r.offset): r.seq for r in ops.number_events(ev.coalesce(1)).collect()}
    many = {(r.stream, r.segment, r.offset): r.seq for r in ops.number_events(ev.repartition(7)).collect()}
    assert one == many
    assert sorted(v for (s, _, _), v in one.items() if s == "a") == list(range(1, 40))


def test_routing_is_a_function_of_the_key(spark):
    ev = events_df(spark, [("s", "x", 0, i, f"tenant-{i % 3}", None, b"p") for i in range(30)])
    routed = ops.route_events(ev, "routing_key", 4).collect()
    by_key = {}
    for r in routed:
        by_key.setdefault(r.new_key, set()).add(r.new_segment)
    assert all(len(v) == 1 for v in by_key.values()) and all(0 <= r.new_segment < 4 for r in routed)
    assert {r.new_segment for r in ops.route_events(ev, "constant", 1).collect()} == {0}


def test_envelopes_and_counts(spark):
    good = b'{"id":"1","key":"k1","data":"abc","timestamp":1000,"x":1}'
    ev = events_df(spark, [
        ("s", "generated", 0, 0, "k", None, good),
        ("s", "generated", 0, 1, "k", None, b''),
        ("s", "generated", 0, 2, "k", None, b'{"id":"2","key":"k2","da')])
    got = {r.offset: (r.id, r.key, r.data_len, r.event_time) for r in ops.parse_envelopes(ev).collect()}
    assert got == {0: ("1", "k1", 3, dt.datetime(1970, 1, 1, 0, 0, 1)), 1: (None,) * 4, 2: (None,) * 4}
    c = ops.event_counts(ev).collect()[0]
    assert (c.n_events, c.n_empty, c.max_bytes) == (3, 1, len(good))


def test_forward_offsets_follow_source_order(spark):
    ev = events_df(spark, [("s", "a", seg, off, f"u{off % 2}", None, b"x") for seg in (1, 0) for off in (5, 1, 3)])
    out = ops.forward_events(ev, "routing_key", 2).collect()
    per_seg = {}
    for r in sorted(out, key=lambda r: (r.src_segment, r.src_offset)):
        per_seg.setdefault(r.segment, []).append(r.offset)
    assert all(v == list(range(len(v))) for v in per_seg.values())


def backup_df(spark, seqs, stream="logs", run="r1"):
    rows = [(f"s/{stream}/{run}/{q:030d}", run, "s", stream, q, "k", None, f"p{q}".encode()) for q in seqs]
    return spark.createDataFrame(rows, "object_key string, run_id string, scope string, stream string, sequence long, "
                                       "routing_key string, ts timestamp, payload binary")


def test_generated_events_are_unique_sized_and_repeatable(spark):
    sizes = (10, 50, 200)
    gen = ops.generate_events(spark.range(600), sizes=sizes, seed=7)
    rows = gen.collect()
    assert len({r.key for r in rows}) == 600
    assert all(re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}", r.key) for r in rows)
    assert all(len(r.data) in sizes and set(r.data) <= set(ops.PAYLOAD_ALPHABET) for r in rows)
    counts = {s: sum(len(r.data) == s for r in rows) for s in sizes}
    assert all(130 <= c <= 270 for c in counts.values()), counts
    again = {(r.id, r.key, r.data) for r in ops.generate_events(spark.range(600), sizes=sizes, seed=7).collect()}
    assert again == {(r.id, r.key, r.data) for r in rows}
    other = ops.generate_events(spark.range(600), sizes=sizes, seed=8).collect()
    assert {r.key for r in other}.isdisjoint({r.key for r in rows})
    constant = ops.generate_events(spark.range(5)).collect()
    assert all(len(r.data) == 100 for r in constant)


def test_generated_envelopes_decode_back(spark):
    base = spark.range(50).withColumn("t", F.timestamp_millis(F.lit(1_709_251_200_000) + F.col("id") * 1000))
    gen = ops.generate_events(base, sizes=(0, 30), seed=3, ts_col="t")
    stored = ops.envelope_payloads(gen).select(
        F.lit("s").alias("scope"), F.lit(0).alias("segment"), F.monotonically_increasing_id().alias("offset"),
        "routing_key", "payload")
    back = {(int(r.id), r.key, r.data_len, r.event_time) for r in ops.parse_envelopes(stored).collect()}
    want = {(r.id, r.key, len(r.data), r.ts) for r in gen.collect()}
    assert back == want
    assert all(isinstance(t, dt.datetime) for _, _, _, t in back)
    paced = ops.generate_events(spark.readStream.format("rate").load(), id_col="value", ts_col="timestamp")
    assert paced.isStreaming


def test_event_time_from_millis_with_watermark(spark):
    df = spark.createDataFrame([(1, 1_709_251_200_123), (2, None)], "id long, ms long")
    got = {r.id: r.event_time for r in ops.with_event_time(df, "ms", delay=None).collect()}
    assert got == {1: dt.datetime(2024, 3, 1, 0, 0, 0, 123000), 2: None}
    stream = ops.with_event_time(spark.readStream.format("rate").load(), "value", delay="2 seconds")
    shown = io.StringIO()
    with contextlib.redirect_stdout(shown):
        stream.explain()
    assert "EventTimeWatermark" in shown.getvalue()


def test_event_time_lag_whatever_the_offset_ranges(spark):
    t0 = dt.datetime(2024, 3, 1)
    minutes = [0, 5, 3, 6, 1, 9, 9, 2]  # event minutes in offset order; 3, 1 and 2 run behind
    rows = [("s", "logs", 0, 10 * i, "k", t0 + dt.timedelta(minutes=m), b"x") for i, m in enumerate(minutes)]
    rows += [("s", "logs", 0, 20, "k", t0 + dt.timedelta(minutes=3), b"x")]  # a copy of offset 20
    rows += [("s", "logs", 1, 0, "k", t0 + dt.timedelta(minutes=7), b"x"), ("s", "other", 0, 0, "k", t0, b"x")]
    df = events_df(spark, rows)
    for width in (1, 25, 1 << 20):
        got = {(r.stream, r.n_events, r.n_behind, r.max_lag_seconds) for r in ops.event_time_lag(df, width).collect()}
        assert got == {("logs", 9, 3, 7 * 60.0), ("other", 1, 0, 0.0)}


def test_observed_counters_on_a_batch(spark):
    seen = Observation("counters")
    ev = five_events(spark)
    assert ops.observe_counts(ev, seen).count() == 5
    assert seen.get == {"n_events": 5, "n_bytes": sum(len(f"Hello World {i}".encode()) for i in range(5))}
