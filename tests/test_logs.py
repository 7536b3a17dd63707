import datetime as dt
import math
import os

from hypothesis import given, settings
from hypothesis import strategies as st

from eventlens.operators import logs as ops
from eventlens.plans import logs as jobs

# Log lines made up for the tests.
SAMPLE = [
    "2024-05-02 08:15:07,250 ERROR orders - cannot price basket",
    "\tat shop.pricing.Basket.total(Basket.java:88)",
    "\tat shop.pricing.Checkout.run(Checkout.java:31)",
    "2024-05-02 08:15:08,003 INFO  orders - next basket",
]


def lines_df(spark, rows):
    data = [(i, src, no, line, dt.datetime(2024, 3, 1) + dt.timedelta(seconds=i))
            for i, (src, no, line) in enumerate(rows)]
    return spark.createDataFrame(data, "line_id long, source string, line_no long, line string, shipped_at timestamp")


def records(spark, rows):
    out = ops.log_records(lines_df(spark, rows)).collect()
    return sorted(out, key=lambda r: (r.source, r.first_line_no))


def test_recorded_lines_give_two_records(spark):
    got = records(spark, [("app", i + 1, line) for i, line in enumerate(SAMPLE)])
    assert [(r.first_line_no, r.n_lines, r.level, r.is_exception, r.exception_class) for r in got] == [
        (1, 3, "ERROR", True, None), (4, 1, "INFO", False, None)]
    assert got[0].ts == dt.datetime(2024, 5, 2, 8, 15, 7, 250000)
    assert got[0].lines == SAMPLE[:3]


def test_leading_frame_same_millisecond_month_13_and_sources(spark):
    rows = [("a", 1, "\tat x.Y.z(Y.java:1)"),
            ("a", 2, "2024-03-01 10:00:00,000 WARN  svc - first"),
            ("a", 5, "2024-03-01 10:00:00,000 ERROR svc - second in the same millisecond"),
            ("a", 6, "java.lang.IllegalStateException: boom"),
            ("a", 7, "2024-13-01 10:00:01,000 INFO  svc - month 13 carries the last stamp"),
            ("a", 9, "2024-03-01 10:00:02,000 DEBUG svc - later"),
            ("b", 1, "2024-03-01 10:00:00,000 INFO  svc - other source"),
            ("a", 5, "2024-03-01 10:00:00,000 ERROR svc - second in the same millisecond")]  # re-sent
    got = records(spark, rows)
    summary = [(r.source, r.first_line_no, r.n_lines, r.level, r.exception_class, r.is_exception) for r in got]
    assert summary == [("a", 1, 1, None, None, True),
                       ("a", 2, 4, "WARN", "java.lang.IllegalStateException", False),
                       ("a", 9, 1, "DEBUG", None, False),
                       ("b", 1, 1, "INFO", None, False)]
    assert got[1].lines[1].endswith("same millisecond") and got[0].ts is None


def test_stamp_inside_message_and_exception_runs(spark):
    df = lines_df(spark, [("s", 1, "message from 2024-03-01 10:00:00,123 on"),
                          ("s", 2, "x ErrorHandler y com.acme.StoreError: z")])
    stamped = {r.line_no: r.own_ts for r in ops.stamp_lines(df).collect()}
    assert stamped == {1: dt.datetime(2024, 3, 1, 10, 0, 0, 123000), 2: None}
    got = records(spark, [("s", 1, "2024-03-01 10:00:00,123 ERROR m"), ("s", 2, "x ErrorHandler y com.acme.StoreError: z")])
    assert got[0].exception_class == "com.acme.StoreError"


def test_carry_does_not_depend_on_chunking(spark):
    rows = [("s", n, f"2024-03-01 10:00:{n % 60:02d},000 INFO m" if n % 7 == 0 else "  at frame")
            for n in range(1, 400, 3)]
    stamped = ops.stamp_lines(lines_df(spark, rows))
    small = {(r.source, r.line_no): r.ts for r in ops.carry_timestamps(stamped, chunk_lines=10).collect()}
    large = {(r.source, r.line_no): r.ts for r in ops.carry_timestamps(stamped, chunk_lines=1 << 20).collect()}
    assert small == large
    assert small[("s", 1)] is None and small[("s", 7 * 3 + 1)] is not None


def test_sessions_keep_equal_stamps_apart_from_neighbours(spark):
    rows = [("s", 1, "2024-03-01 10:00:00,000 INFO a"), ("s", 2, "2024-03-01 10:00:00,001 INFO b"),
            ("s", 3, "2024-03-01 10:00:00,001 INFO c")]
    out = ops.log_sessions(ops.stamp_lines(lines_df(spark, rows))).collect()
    assert sorted((r.first_line_no, r.n_lines) for r in out) == [(1, 1), (2, 2)]


def test_http_pairs_restart_ids_and_unanswered(spark):
    rows = [("rc", 1, "2024-03-01 10:00:00,000 INFO f - 0 > GET http://example.com/a"),
            ("rc", 2, "2024-03-01 10:00:00,012 INFO f - 0 < 200  took 12 ms"),
            ("rc", 3, "2024-03-01 10:00:01,000 INFO f - 1 > PUT http://example.com/b"),
            ("rc", 4, "2024-03-01 10:00:02,000 INFO f - 0 > GET http://example.com/c"),
            ("rc", 5, "2024-03-01 10:00:02,500 INFO f - 0 < 404  took 5 ms"),
            ("rc", 6, "2024-03-01 10:00:02,600 INFO f - 0 < 500  took 7 ms"),
            ("rc", 7, "2024-03-01 10:00:02,700 INFO f - 9 < 200  took 1 ms")]
    got = sorted(ops.pair_requests(lines_df(spark, rows)).collect(), key=lambda r: r.line_no)
    assert [(r.line_no, r.request_id, r.method, r.uri, r.status, r.took_ms) for r in got] == [
        (1, 0, "GET", "http://example.com/a", 200, 12), (3, 1, "PUT", "http://example.com/b", None, None),
        (4, 0, "GET", "http://example.com/c", 404, 5)]
    # Re-sent copies of requests and responses change nothing when lines are made distinct.
    doubled = lines_df(spark, rows + [r for r in rows if r[1] in (1, 2, 5)])
    again = sorted(ops.pair_requests(doubled, distinct=True).collect(), key=lambda r: r.line_no)
    assert [tuple(r) for r in again] == [tuple(r) for r in got]


def test_distinct_carry_keeps_each_line_once_whatever_the_chunking(spark):
    rows = [("s", n, f"2024-03-01 11:00:{n % 60:02d},000 WARN m" if n % 5 == 0 else "\tat frame")
            for n in range(1, 300, 2)]
    resent = [r for r in rows if r[1] % 3 == 0]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows + resent + resent)],
                               "line_id long, source string, line_no long, line string")
    stamped = ops.stamp_lines(df)
    expected = {(r.source, r.line_no): r.ts
                for r in ops.carry_timestamps(ops.stamp_lines(ops.distinct_lines(df))).collect()}
    for chunk in (7, 1 << 16):
        got = ops.carry_timestamps(stamped, chunk_lines=chunk, distinct=True).collect()
        assert len(got) == len(rows)
        assert {(r.source, r.line_no): r.ts for r in got} == expected
        assert {(r.line_no, r.line_id) for r in got} == {(r[1], i) for i, r in enumerate(rows)}


def test_exception_trend_compares_with_the_calendar_day_before(spark):
    day = dt.datetime(2024, 3, 1, 12)
    rows = [("A", day), ("A", day), ("A", day + dt.timedelta(days=1)), ("A", day + dt.timedelta(days=3)),
            (None, day), ("B", day + dt.timedelta(days=1))]
    recs = spark.createDataFrame([(c, t, True) for c, t in rows] + [("A", day, False), ("A", None, True)],
                                 "exception_class string, ts timestamp, is_exception boolean")
    got = {(r.day.day, r.exception_class): (r.n, r.previous_n, r.change) for r in ops.exception_trend(recs).collect()}
    assert got == {(1, "A"): (2, 0, 2), (2, "A"): (1, 2, -1), (4, "A"): (1, 0, 1),
                   (1, None): (1, 0, 1), (2, "B"): (1, 0, 1)}


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(1, 40), st.integers(0, 4)), max_size=50))
def test_records_lose_no_line_and_keep_line_order(spark, picks):
    # Made-up lines: a stamp (one of a few seconds, so stamps repeat) or a stack frame.
    def text(kind):
        return f"2024-03-01 10:00:0{kind},000 INFO m" if kind else "\tat frame"
    rows = [(src, no, text(kind)) for src, no, kind in picks]
    if not rows:
        return
    first = {}
    for src, no, line in rows:
        first.setdefault((src, no), line)
    df = lines_df(spark, rows + rows[:5])
    got = ops.log_records(df).collect()
    assert sum(r.n_lines for r in got) == len(first)
    held = sorted((r.source, line) for r in got for line in r.lines)
    assert held == sorted((src, line) for (src, _), line in first.items())
    for r in got:
        nos = [no for (src, no), line in sorted(first.items()) if src == r.source]
        assert r.first_line_no in nos and len(r.lines) == r.n_lines


def test_request_latency_quantiles_are_nearest_rank_values(spark, data_root):
    small = os.path.join(data_root, "sf0.001")
    pairs = jobs.http_request_pairs(spark, small).collect()
    got = {(r.method, r.host): r for r in jobs.http_latency_by_endpoint(spark, small).collect()}
    groups = {}
    for p in pairs:
        host = p.uri.split("//", 1)[1].split("/", 1)[0].split("?", 1)[0].split(":", 1)[0] if "//" in p.uri else None
        groups.setdefault((p.method, host), []).append(p)
    assert set(got) == set(groups) and groups
    for key, rows in groups.items():
        took = sorted(r.took_ms for r in rows if r.took_ms is not None)
        row = got[key]
        assert (row.n_requests, row.n_answered) == (len(rows), len(took))
        assert row.n_server_errors == sum(1 for r in rows if r.status is not None and r.status >= 500)
        for q, value in ((0.5, row.p50_ms), (0.9, row.p90_ms), (0.99, row.p99_ms)):
            assert value == (took[max(math.ceil(q * len(took)), 1) - 1] if took else None)
        assert row.max_ms == (took[-1] if took else None)


def test_records_and_pairs_do_not_depend_on_partitioning(spark, data_root):
    lines = spark.read.parquet(os.path.join(data_root, "sf0.001", "log_lines.parquet"))
    results = []
    for parts in (1, 7):
        split = lines.repartition(parts)
        records = sorted(map(tuple, ops.log_records(split).collect()))
        pairs = sorted(map(tuple, ops.pair_requests(split, distinct=True).collect()))
        results.append((records, pairs))
    assert results[0] == results[1] and results[0][0] and results[0][1]
