import json
import os

from pyspark.sql import functions as F

from eventlens.operators import audit as ops
from eventlens.plans import audit as jobs
from eventlens.sources.tables import read_table

AS_OF = "2024-09-15T16:30:00Z"


def audit_line(ts, kind="Event", user="system:apiserver", spaced=False, extra=None):
    doc = {"kind": kind, "apiVersion": "audit.k8s.io/v1", "auditID": "a-1", "stage": "ResponseComplete"}
    if user is not None:
        doc["user"] = {"username": user, "groups": ["system:masters"]}
    if ts is not None:
        doc["requestReceivedTimestamp"] = ts
    doc.update(extra or {})
    return json.dumps(doc) if spaced else json.dumps(doc, separators=(",", ":"))


def lines_df(spark, lines):
    return spark.createDataFrame([(i, f"f{i % 2}", i, line) for i, line in enumerate(lines)],
                                 "line_id long, file string, line_no long, line string")


def test_recorded_run_gives_expected_histogram(spark):
    lines = lines_df(spark, [audit_line("2024-09-15T13:52:05.250731Z"), audit_line("2024-09-15T15:52:05.250731Z"),
                             audit_line("2024-09-15T13:52:05.250731Z")])
    ages = ops.audit_ages(lines, AS_OF)
    assert sorted(r.hours_before for r in ages.collect()) == [-2, -2, 0]
    hist = ops.sorted_histogram(ops.age_histogram(ages))
    assert [(r.hours_before, r.n, r.position) for r in hist.orderBy("position").collect()] == [(-2, 2, 1), (0, 1, 2)]


def test_non_event_marker_anywhere_is_dropped_case_sensitive(spark):
    lines = lines_df(spark, [audit_line("2024-09-15T13:57:40Z", kind="NonEvent"),
                             audit_line("2024-09-15T13:57:40Z", extra={"note": "xNonEventx"}),
                             audit_line("2024-09-15T13:57:40Z", kind="nonevent"),
                             '{"kind":"Event","cut']).withColumn("line", F.col("line"))
    kept = ops.drop_non_events(lines)
    assert sorted(r.line_id for r in kept.collect()) == [2, 3]


def test_quarantine_reasons_and_time_forms(spark):
    lines = lines_df(spark, [
        '{"kind":"Event","requestReceivedTimestamp":"2024-09-15T13:57:40.9',   # cut off
        audit_line(None),                                                      # no time
        audit_line("2019-13-15T13:57:40Z"),                                    # month 13
        audit_line("2024-09-15 13:57:40Z"),                                    # not ISO
        audit_line("2024-09-15T13:57:40.1234567Z"),                            # 7 digits
        '[1, 2]',
        '{"kind": "Event", "requestReceivedTimestamp": null}',
        audit_line("2024-09-15T16:29:59Z", spaced=True),
        audit_line("2024-09-15T16:29:59.5Z", user=None),
    ])
    reasons = {r.line_id: r.reason for r in ops.quarantined(lines).collect()}
    assert reasons == {0: "not_json", 1: "no_time", 2: "bad_time", 3: "bad_time", 4: "bad_time",
                       5: "not_json", 6: "no_time"}
    ages = {r.line_id: (r.username, r.hours_before) for r in ops.audit_ages(lines, AS_OF).collect()}
    assert ages == {7: ("system:apiserver", 0), 8: (None, 0)}


def test_recent_keeps_future_and_drops_exactly_24_hours(spark):
    lines = lines_df(spark, [audit_line("2024-09-14T16:30:00Z"), audit_line("2024-09-14T16:30:01Z"),
                             audit_line("2024-09-20T00:00:00Z"), audit_line("2024-09-14T16:29:59.999Z")])
    ages = ops.audit_ages(lines, AS_OF)
    got = {r.line_id: r.hours_before for r in ops.recent_audit(ages, 24).collect()}
    assert got == {1: -23, 2: 103}


def test_username_kept_as_written(spark):
    lines = lines_df(spark, [audit_line("2024-09-15T16:00:00Z", user=" system:apiserver")])
    assert ops.audit_ages(lines, AS_OF).collect()[0].username == " system:apiserver"


def test_lexical_order_of_labels(spark):
    hist = spark.createDataFrame([(h, 1) for h in (-1, -10, -2, 0, 1, 10, 2)], "hours_before long, n long")
    out = ops.sorted_histogram(hist, lexical=True).orderBy("position").collect()
    assert [r.label for r in out] == ["-1", "-10", "-2", "0", "1", "10", "2"]


def test_running_histogram_counts_per_bucket_in_time_order(spark):
    stamps = ["2024-09-15T13:57:40Z", "2024-09-15T13:10:00Z", "2024-09-15T15:57:40Z", "2024-09-15T13:20:00Z"]
    ages = ops.audit_ages(lines_df(spark, [audit_line(t) for t in stamps]), AS_OF)
    got = {r.line_id: (r.hours_before, r.running_n) for r in ops.running_histogram(ages, bucket_ms=1000).collect()}
    assert got == {1: (-3, 1), 3: (-3, 2), 0: (-2, 1), 2: (0, 1)}


def test_whole_job_sets_aside_what_the_quarantine_lists(spark, data_root, work):
    small = os.path.join(data_root, "sf0.001")
    hist = jobs.audit_hour_histogram(spark, small, quarantine_path=f"{work}/q", histogram_path=f"{work}/h")
    assert hist.count() > 0
    lines = ops.drop_non_events(read_table(spark, small, "audit_lines"))
    want = sorted(map(tuple, ops.quarantined(lines, keep=("line_id", "file", "line_no")).collect()))
    got = sorted(map(tuple, spark.read.parquet(f"{work}/q").select("line_id", "file", "line_no", "reason").collect()))
    assert got == want and got
