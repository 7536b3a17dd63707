"""Screen time, access reviews, exposed events, log patterns and alarms on small tables."""

import datetime as dt
import json

from eventlens.operators import audit, logs, network
from tests.test_histories import socket_line

START = dt.datetime(2024, 3, 1)


def test_connected_time_counts_once_and_is_split_at_midnight(spark):
    polls = {"a": [(0, [80, 81]), (10, [80, 81, 81]), (20.5, [82]), (30, []), (40, [80]), (50, [80]), (3 * 86_400, [80])],
             "b": [(5, [80]), (86_400, [80])]}  # device, then seconds and local ports of each poll
    rows = [(device, START + dt.timedelta(seconds=at), "tcp", text)
            for device, seen in polls.items() for at, ports in seen for text in ["  sl  local_address", *map(socket_line, ports)]]
    rows += [("a", START + dt.timedelta(seconds=at), "tcp", socket_line(90).replace(":01BB", ":0000")) for at in (20.5, 30)]  # no remote end
    lines = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)],
                                  "line_id long, device string, snapshot_ts timestamp, protocol string, line string")
    hosts = spark.createDataFrame([("10.0.0.2", "Web")], "ip string, host string")
    got = {(r.device, r.day.day, r.uid, r.host, r.seconds) for r in network.application_host_time(lines, hosts).collect()}
    assert got == {("a", 1, 1000, "Web", 10 + 86_360.0), ("a", 2, 1000, "Web", 86_400.0), ("a", 3, 1000, "Web", 86_400.0),
                   ("b", 1, 1000, "Web", 86_395.0)}


def test_only_code_403_is_a_refusal(spark):
    rows = [("ann", "get", "pods", "x", 200, 1), ("ann", "get", "pods", "x", 403, 9), ("ann", "delete", "pods", "x", 500, 2),
            ("ann", "get", "pods", None, 403, 3), (" ann", "get", "pods", "x", 200, None), (None, "get", "pods", "x", 200, 1),
            ("ann", None, "pods", "x", 200, 1), ("ann", "get", None, "x", 200, 1), ("ann", "get", "pods", "x", None, 1)]
    requests = spark.createDataFrame([(*row[:5], row[5] and START + dt.timedelta(seconds=row[5])) for row in rows],
                                     "username string, verb string, resource string, namespace string, code int, received_at timestamp")
    got = {(r.username, r.namespace, tuple(r.allowed_verbs), tuple(r.refused_verbs), r.n_allowed, r.n_refused,
            r.last_allowed and r.last_allowed.second) for r in audit.access_review(requests).collect()}
    assert got == {("ann", "x", ("delete", "get"), ("get",), 2, 1, 2), ("ann", None, (), ("get",), 0, 1, None),
                   (" ann", "x", ("get",), (), 1, 0, None)}


def test_entries_that_differ_in_numbers_and_spacing_share_a_pattern(spark):
    rows = [(3, "a", 1, "2024-03-01 00:00:01,000 INFO  took 12 ms\r"), (1, "a", 1, "2024-03-01 00:00:01,000 INFO took 7\tms"),
            (2, "b", 1, "2024-13-01 00:00:01,000  INFO took 900 ms "), (4, "b", 2, "2024-03-01 00:00:05,000 info took 1 ms"),
            (5, "b", 3, "\tat a.B.run(B.java:10)"), (6, "b", 4, "x 2024-03-01 00:00:01,000"), (7, "b", 5, "2024-03-01 00:00:09,0004"),
            (9, "b", 6, "2024-03-01 00:00:09,000 re-sent"), (8, "b", 6, ""), (10, "c", 1, "2024-03-01 00:00:07,000")]
    got = {(r.pattern, r.n, r.n_sources, r.first_ts and r.first_ts.second, r.last_ts and r.last_ts.second)
           for r in logs.log_patterns(spark.createDataFrame(rows, "line_id long, source string, line_no long, line string")).collect()}
    assert got == {("INFO took # ms", 2, 2, 1, 1), ("info took # ms", 1, 1, 5, 5), ("#", 1, 1, 9, 9), ("", 1, 1, 7, 7)}
