import datetime as dt
import json
import os

from eventlens.operators import logs as log_ops
from eventlens.plans import logs as log_jobs
from eventlens.plans import streams as stream_jobs
from eventlens.sources.lines import stream_lines
from eventlens.sources.tables import stream_table
from eventlens.streaming import jobs
from eventlens.streaming import records as rec
from eventlens.streaming.sinks import IdempotentBatchWriter, NumberedBatchAppender, newest_version, run_available

AUDIT_SCHEMA = "line_id long, file string, line_no long, line string"


def add_file(df, folder, name):
    df.coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))


def audit_rows(spark, ids):
    lines = []
    for i in ids:
        doc = {"kind": "NonEvent" if i % 5 == 0 else "Event",
               "requestReceivedTimestamp": f"2024-03-01T{i % 24:02d}:00:00Z", "user": {"username": f"u{i % 3}"}}
        lines.append((i, "f", i, json.dumps(doc) if i % 7 else "{broken"))
    return spark.createDataFrame(lines, AUDIT_SCHEMA)


def test_ingest_is_dense_and_exactly_once_across_restarts(spark, work):
    src, table, ck = f"{work}/in", f"{work}/table", f"{work}/ck"
    add_file(audit_rows(spark, range(0, 10)), src, "audit_lines")
    jobs.ingest_lines(stream_table(spark, src, "audit_lines"), table, ck, "k")
    jobs.ingest_lines(stream_table(spark, src, "audit_lines"), table, ck, "k")
    add_file(audit_rows(spark, range(10, 25)), src, "audit_lines")
    add_file(audit_rows(spark, range(25, 31)), src, "audit_lines")
    jobs.ingest_lines(stream_table(spark, src, "audit_lines", max_files_per_trigger=1), table, ck, "k")
    got = sorted((r.offset, r.line_id) for r in spark.read.parquet(table).collect())
    assert got == [(i, i) for i in range(31)]


def test_replayed_batch_adds_nothing(spark, work):
    table = f"{work}/t"
    sink = NumberedBatchAppender(table, order_by=["line_id"], counter_by=["segment"])
    first = spark.createDataFrame([(i, 0) for i in range(5)], "line_id long, segment int")
    second = spark.createDataFrame([(i, 0) for i in range(5, 8)], "line_id long, segment int")
    sink(first, 0)
    sink(second, 1)
    sink(second, 1)
    got = sorted((r.line_id, r.offset) for r in spark.read.parquet(table).collect())
    assert got == [(i, i) for i in range(8)]
    copy = IdempotentBatchWriter(f"{work}/c")
    copy(first, 3)
    copy(first, 3)
    assert spark.read.parquet(f"{work}/c").count() == 5


def test_stream_histogram_equals_batch(spark, work):
    from eventlens.operators import audit as aops
    src = f"{work}/in"
    add_file(audit_rows(spark, range(0, 20)), src, "audit_lines")
    jobs.audit_histogram(stream_table(spark, src, "audit_lines"), f"{work}/h", f"{work}/ck", "2024-03-02T00:00:00Z")
    add_file(audit_rows(spark, range(20, 50)), src, "audit_lines")
    jobs.audit_histogram(stream_table(spark, src, "audit_lines"), f"{work}/h", f"{work}/ck", "2024-03-02T00:00:00Z")
    got = {(r.hours_before, r.n) for r in newest_version(spark.read.parquet(f"{work}/h")).collect()}
    batch = aops.age_histogram(aops.audit_ages(aops.drop_non_events(audit_rows(spark, range(50))),
                                               "2024-03-02T00:00:00Z"))
    assert got == {(r.hours_before, r.n) for r in batch.collect()}


def test_backup_sequences_continue(spark, work):
    schema = "scope string, stream string, segment int, offset long, routing_key string, ts timestamp, payload binary"
    src = f"{work}/in"
    part1 = spark.createDataFrame([("s", "logs", 0, o, "k", None, b"x") for o in range(0, 40, 8)], schema)
    part2 = spark.createDataFrame([("s", "logs", 0, o, "k", None, b"y") for o in range(40, 80, 8)], schema)
    add_file(part1, src, "stream_events")
    jobs.backup_continuously(stream_table(spark, src, "stream_events"), f"{work}/b", f"{work}/ck", "r")
    add_file(part2, src, "stream_events")
    jobs.backup_continuously(stream_table(spark, src, "stream_events"), f"{work}/b", f"{work}/ck", "r")
    got = sorted((r.offset, r.sequence) for r in spark.read.parquet(f"{work}/b").collect())
    assert got == [(o, i + 1) for i, o in enumerate(range(0, 80, 8))]


def log_lines(spark, rows):
    return spark.createDataFrame(rows, "line_id long, source string, line_no long, line string, shipped_at timestamp")


def test_stream_records_span_batches_and_equal_batch_assembly(spark, work):
    t0 = dt.datetime(2024, 3, 1)
    rows, lid = [], 0
    for n in range(1, 61):
        src = f"s{n % 2}"
        text = (f"2024-03-01 10:{n // 2:02d}:00,000 {'ERROR' if n % 9 == 0 else 'INFO '} svc - m{n}"
                if n % 3 == 1 else f"\tat frame{n}")
        rows.append((lid, src, n, text, t0 + dt.timedelta(seconds=10 * n)))
        lid += 1
    rows.append((lid, "s1", 11, [r for r in rows if r[2] == 11][0][3], t0 + dt.timedelta(seconds=900)))  # re-sent
    src = f"{work}/in"
    for chunk in range(0, len(rows), 13):
        add_file(log_lines(spark, rows[chunk:chunk + 13]), src, "log_lines")
    stream = rec.stream_log_records(stream_table(spark, src, "log_lines", max_files_per_trigger=1),
                                    lateness="30 seconds", lateness_ms=30_000)
    run_available(stream, IdempotentBatchWriter(f"{work}/emitted"), f"{work}/ck")
    emitted = spark.read.parquet(f"{work}/emitted")
    assert emitted.count() > 0
    all_lines = log_lines(spark, rows)
    closed = rec.close_open_records(all_lines, emitted)
    final = emitted.drop("batch_id").unionByName(closed)
    expected = log_ops.log_records(all_lines)
    cols = ["source", "first_line_no", "ts", "level", "lines", "n_lines", "exception_class", "is_exception"]
    assert sorted(map(tuple, final.select(*cols).collect())) == sorted(map(tuple, expected.select(*cols).collect()))


def test_stream_records_emit_from_one_large_batch(spark, work):
    t0 = dt.datetime(2024, 3, 1)
    rows = []
    for n in range(1, 41):
        text = f"2024-03-01 11:{n:02d}:00,000 WARN svc - m{n}" if n % 4 == 1 else f"\tat frame{n}"
        rows.append((n, "s", n, text, t0 + dt.timedelta(minutes=n)))
    src = f"{work}/in"
    add_file(log_lines(spark, rows), src, "log_lines")
    stream = rec.stream_log_records(stream_table(spark, src, "log_lines"), lateness="5 minutes", lateness_ms=300_000)
    query = run_available(stream, IdempotentBatchWriter(f"{work}/emitted"), f"{work}/ck")
    emitted = spark.read.parquet(f"{work}/emitted")
    # All rows arrive in the first batch; records whose next line shipped more than
    # five minutes before the last line are complete and leave at once.
    first = emitted.filter("batch_id = 0")
    assert first.count() == 8
    assert query.lastProgress is not None
    all_lines = log_lines(spark, rows)
    final = emitted.drop("batch_id").unionByName(rec.close_open_records(all_lines, emitted))
    cols = ["source", "first_line_no", "ts", "level", "lines", "n_lines", "exception_class", "is_exception"]
    expected = log_ops.log_records(all_lines)
    assert sorted(map(tuple, final.select(*cols).collect())) == sorted(map(tuple, expected.select(*cols).collect()))


def test_stream_records_hold_lines_that_come_after_their_record_was_emitted(spark, work):
    t0 = dt.datetime(2024, 3, 1)

    def line(source, no, minute):  # made-up log lines: every third one has a stamp
        text = f"2024-03-01 10:{no:02d}:00,000 INFO svc - m{no}" if no % 3 == 1 else f"\tat frame{no}"
        return (no, source, no, text, t0 + dt.timedelta(minutes=minute))

    late = {3, 7}
    batches = [[line("late", no, no) for no in range(1, 21) if no not in late] + [line("whole", no, no) for no in range(1, 21)]
               + [line("quiet", no, no) for no in (1, 2)],
               [line("whole", 21, 200)], [line("whole", 22, 300)],
               [line("late", no, 301) for no in sorted(late)] + [line("quiet", 3, 301)]]
    src = f"{work}/in"
    for rows in batches:
        add_file(log_lines(spark, rows), src, "log_lines")
    got = stream_jobs.stream_log_records(spark, src, "5 minutes", 300_000, root=f"{work}/out", max_files_per_trigger=1)
    expected = log_ops.log_records(log_lines(spark, [row for rows in batches for row in rows]))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.select(*got.columns).collect()))


def test_late_sessions_accept_lines_within_lateness_and_drop_older_ones(spark, work):
    def stamped(no, clock, lid):
        return (lid, "s", no, f"2024-03-01 {clock} INFO svc - m{no}", dt.datetime(2024, 3, 1, 12))

    # After the first batch the watermark is 10:00:06.  A line at 10:00:07 is late but
    # within four seconds and counts; a line at 10:00:05 arriving once that watermark
    # applies is dropped; the re-sent line 3 counts once.  A line an hour on moves the
    # watermark past every earlier session; its own session stays open.
    batches = [[stamped(1, "10:00:00,000", 0), stamped(2, "10:00:00,000", 1), stamped(3, "10:00:10,000", 2)],
               [stamped(4, "10:00:07,000", 3)],
               [stamped(5, "10:00:05,000", 4), stamped(3, "10:00:10,000", 5)],
               [stamped(6, "11:00:00,000", 6)]]
    src = f"{work}/in"
    for rows in batches:
        add_file(log_lines(spark, rows), src, "log_lines")
    jobs.late_sessions(stream_table(spark, src, "log_lines", max_files_per_trigger=1), f"{work}/out", f"{work}/ck")
    got = sorted((r.first_line_no, r.n_lines, r.session_start) for r in spark.read.parquet(f"{work}/out").collect())
    assert got == [(1, 2, dt.datetime(2024, 3, 1, 10, 0, 0)), (3, 1, dt.datetime(2024, 3, 1, 10, 0, 10)),
                   (4, 1, dt.datetime(2024, 3, 1, 10, 0, 7))]


def test_copied_events_report_counters_per_batch(spark, work):
    schema = "scope string, stream string, segment int, offset long, routing_key string, ts timestamp, payload binary"
    src = f"{work}/in"
    payloads = [b"", b"abc", b"hello world", "été".encode()]
    for chunk in (payloads[:2], payloads[2:]):
        rows = [("s", "logs", 0, len(b"".join(payloads[:payloads.index(p)])) + 8 * payloads.index(p), "k", None, p)
                for p in chunk]
        add_file(spark.createDataFrame(rows, schema), src, "stream_events")
    query = jobs.copy_events(stream_table(spark, src, "stream_events", max_files_per_trigger=1),
                             f"{work}/copy", f"{work}/ck")
    seen = [p.observedMetrics["copied_events"] for p in query.recentProgress if "copied_events" in p.observedMetrics]
    assert sum(r["n_events"] for r in seen) == 4
    assert sum(r["n_bytes"] for r in seen) == sum(len(p) for p in payloads)
    assert spark.read.parquet(f"{work}/copy").count() == 4


def test_landed_text_files_become_events_in_file_order(spark, work):
    landing = f"{work}/landing"
    os.makedirs(landing)

    def land(name, text):
        with open(os.path.join(landing, name), "w", encoding="utf-8") as out:
            out.write(text)

    land("a.log", "a1\na2\n")
    land("b.log", "b1\n")
    jobs.ingest_text_lines(stream_lines(spark, landing), f"{work}/t", f"{work}/ck", "audit")
    land("c.log", "c1\r\nc2 é\n")
    jobs.ingest_text_lines(stream_lines(spark, landing), f"{work}/t", f"{work}/ck", "audit")
    got = sorted((r.offset, r.source, bytes(r.payload).decode()) for r in spark.read.parquet(f"{work}/t").collect())
    assert got == [(0, "a.log", "a1"), (1, "a.log", "a2"), (2, "b.log", "b1"),
                   (3, "c.log", "c1"), (4, "c.log", "c2 é")]


def test_filtered_audit_events_once_across_restarts(spark, work):
    schema = "scope string, stream string, segment int, offset long, routing_key string, ts timestamp, payload binary"
    # Made-up audit payloads; every third one is a NonEvent record.
    docs = [json.dumps({"kind": "NonEvent" if i % 3 == 0 else "Event", "auditID": str(i)}).encode() for i in range(12)]
    rows = [("s", "audit", 0, 100 * i, "k", None, d) for i, d in enumerate(docs)]
    src = f"{work}/in"
    add_file(spark.createDataFrame(rows[:6], schema), src, "stream_events")
    jobs.filter_events(stream_table(spark, src, "stream_events"), f"{work}/t", f"{work}/ck")
    add_file(spark.createDataFrame(rows[6:], schema), src, "stream_events")
    jobs.filter_events(stream_table(spark, src, "stream_events"), f"{work}/t", f"{work}/ck")
    got = sorted(r.offset for r in spark.read.parquet(f"{work}/t").collect())
    assert got == [100 * i for i in range(12) if i % 3]


def test_late_sessions_on_the_stored_lines_are_the_closed_batch_sessions(spark, data_root):
    small = os.path.join(data_root, "sf0.001")
    streamed = {tuple(r) for r in stream_jobs.late_log_sessions(spark, small).collect()}
    batch = {tuple(r) for r in log_jobs.log_sessions(spark, small).select(
        "source", "session_start", "session_end", "n_lines", "first_line_no").collect()}
    assert streamed and streamed <= batch
    # One micro-batch holds every line, so nothing is late; every session that ends
    # well before the final watermark (latest stamp less four seconds) is closed.
    watermark = max(r[2] for r in batch) - dt.timedelta(seconds=4)
    assert {r for r in batch if r[2] < watermark} <= streamed
    assert all(r[2] <= watermark for r in streamed)
