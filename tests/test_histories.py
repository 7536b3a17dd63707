"""Connection lives, exception groups, merged audit requests, typed queries and counts by event time."""

import datetime as dt
import json
import math

import pytest

from eventlens.operators import audit, logs, network
from eventlens.operators import search as search_ops
from eventlens.plans import streams as stream_jobs

START = dt.datetime(2024, 3, 1)


def socket_line(port):
    """A made-up row of a kernel socket table: 10.0.0.1 connected to 10.0.0.2."""
    return f"   0: 0100000A:{port:04X} 0200000A:01BB 01 00000000:00000000 00:00000000 00000000  1000 0 1 1"


def test_a_missed_poll_ends_a_life_and_other_devices_do_not_matter(spark, monkeypatch):
    monkeypatch.setattr(network, "POLL_CHUNK", 4)  # lives reach over several chunks
    polls = {"a": [{80}, {80, 81}, {80}, set(), {80}, {80}, {80}, {80}, {80}, {80, 81}], "b": [set(), {80}]}
    rows = []
    for device, seen in polls.items():
        for number, ports in enumerate(seen):
            at = START + dt.timedelta(seconds=3 * number + (500 if number > 5 else 0))  # a pause ends no life
            rows += [(len(rows), at, device, "tcp", text) for text in ["  sl  local_address", *map(socket_line, [*ports, *ports])]]
    lines = spark.createDataFrame(rows, "line_id long, snapshot_ts timestamp, device string, protocol string, line string")
    got = {(r.device, r.local_port, r.n_polls, r.closed) for r in network.connection_lifetimes(lines).collect()}
    assert got == {("a", 80, 3, True), ("a", 80, 6, False), ("a", 81, 1, True), ("a", 81, 1, False), ("b", 80, 1, False)}


def test_line_numbers_do_not_split_a_group_of_exceptions(spark):
    def record(source, line, frames, name="a.FooException"):  # made-up stack traces
        return (source, START + dt.timedelta(minutes=line), name, [f"{name}: x", *frames])
    rows = [record("s1", 1, ["\tat a.B.run(B.java:10)", "  at a.C.go (C.java:2)\r"]), record("s1", 2, ["\tat a.B.run(B.java:99)", "at a.C.go"]),
            record("s2", 3, ["\tat a.B.run(B.java:1)", "\tat a.C.go(C.java)"]), record("s2", 4, ["\tat a.B.run(B.java:1)"]),
            record("s2", 5, []), record("s3", 6, ["\tat a.B.run()"], None)]
    records = spark.createDataFrame(rows, "source string, ts timestamp, exception_class string, lines array<string>")
    got = {(r.exception_class, tuple(r.trace), r.n, r.n_sources, r.last_ts.minute) for r in logs.exception_groups(records).collect()}
    assert got == {("a.FooException", ("a.B.run", "a.C.go"), 3, 2, 3), ("a.FooException", ("a.B.run",), 1, 1, 4), (None, ("a.B.run",), 1, 1, 6)}


def test_a_late_record_of_an_early_stage_never_decides(spark):
    def line(request, stage, second, **more):
        return json.dumps({"auditID": request, "stage": stage, "stageTimestamp": f"2024-03-01T00:00:{second:02d}Z", **more})
    lines = [line("q", "ResponseComplete", 5, responseStatus={"code": 200}, user={"username": "ann"}), line("q", "RequestReceived", 9),
             line("q", "ResponseComplete", 5, responseStatus={"code": "500"}, user="bob", verb=7), line("p", "Panic", 1), line(5, "x", 1),
             line("p", "Panic", 99, objectRef={"name": "n"}), '{"auditID": "q"}] x {}', "{", None]
    parsed = audit.parse_requests(spark.createDataFrame(list(enumerate(lines)), "line_id long, line string"))
    assert parsed.filter("audit_id is null").count() == 4
    got = {r.audit_id: (r.stage, r.username, r.verb, r["name"], r.code, r.finished_at and r.finished_at.second, r.n_lines)
           for r in audit.merge_requests(parsed).collect()}
    assert got == {"q": ("ResponseComplete", None, None, None, None, 5, 3), "p": ("Panic", None, None, None, None, 1, 2)}


def test_typed_queries_score_by_boosted_clauses(spark):
    docs = spark.createDataFrame([(1, "Red fox fox", "X1", "Pets", "en", "quick"), (2, "Red hen", None, "Farm", "en", "slow fox"),
                                  (3, "Red fox", "x1", "Farm", "en", None), (4, "Blue", None, "Farm", "de", "fox")],
                                 "doc_id long, title string, isbn string, category string, lang string, body string")
    postings = search_ops.build_postings(docs)

    def hits(query):
        scored = search_ops.match_clauses(postings, search_ops.parse_query(spark, query), 4)
        return [(r["rank"], r.doc_id, r.score) for r in search_ops.best_hits(scored, docs, 3).orderBy("rank").collect()]

    assert [d for _, d, _ in hits("+Red-Fox body:fox^3 -category:Pets")] == [3]
    assert [d for _, d, _ in hits("isbn:X1 the")] == [1] and hits("-red") == hits("the ^") == []
    idf = {"red": 1 + math.log(4 / 4), "fox": 1 + math.log(4 / 3)}
    norm = 1 / math.sqrt((idf["red"] * 2) ** 2 + 2 * idf["fox"] ** 2)
    both = (idf["red"] ** 2 * 2 + 2 * idf["fox"] ** 2) / math.sqrt(2)
    twice = (idf["red"] ** 2 * 2 + 2 * math.sqrt(2) * idf["fox"] ** 2) / math.sqrt(3)
    assert hits("red^2 fox fox") == [(rank, d, pytest.approx(score)) for rank, (score, d) in enumerate(
        sorted([(both * norm, 3), (twice * norm, 1), (idf["red"] ** 2 * 2 / math.sqrt(2) * norm / 3, 2)], reverse=True), 1)]


EVENTS = "scope string, stream string, segment int, offset long, routing_key string, ts timestamp, payload binary"


def test_events_count_however_late_and_restarts_count_none_twice(spark, work):
    def arrive(first, seconds):
        rows = [("s", "generated", 0, first + i, "k", START, json.dumps({"id": "1", "timestamp": s * 1000}).encode())
                for i, s in enumerate(seconds)]
        rows.append(("s", "generated", 1, first, "k", START, b"no envelope"))
        spark.createDataFrame(rows, EVENTS).coalesce(1).write.mode("append").parquet(f"{work}/stream_events.parquet")

    def counted():
        return {(int(r.window_start.timestamp()), r.n) for r in stream_jobs.event_time_counts(spark, work, root=f"{work}/job").collect()}

    arrive(0, [900_000, 900_059, 900_060])
    assert counted() == {(900_000, 2), (900_060, 1)}
    assert counted() == {(900_000, 2), (900_060, 1)}
    arrive(10, [900_001, 0, 5])  # ten days behind the latest event
    assert counted() == {(900_000, 3), (900_060, 1), (0, 2)}


def test_jobs_on_streams_without_events_return_no_rows(spark, work):
    spark.createDataFrame([("s", "other", 0, 0, "k", START, b"x")], EVENTS).coalesce(1).write.parquet(f"{work}/stream_events.parquet")
    for job in (stream_jobs.resume_backup, stream_jobs.stream_audit_events, stream_jobs.event_time_counts):
        assert job(spark, work).count() == 0, job
