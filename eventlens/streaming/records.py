"""Stateful log-record assembly on a stream, where a stack trace may span micro-batches.

Lines arrive in shipping order, possibly late and possibly re-sent; they are placed by
``line_no`` within their source.  A record is a maximal run of consecutive lines of a
source sharing one carried stamp (equal stamps merge only when adjacent).

Per source, the state holds the lines not yet emitted, the carried stamp, the last
emitted line number and the latest shipping time seen.  A run is emitted once,
complete, when the line after it is known to be followed by all earlier lines: lines
are assumed to ship at most ``lateness`` after any later line of the same file, and
lines arrive in shipping order, so that holds once the line after the run shipped
at or before the watermark, or more than ``lateness`` before the latest line of its
own source seen so far.  The second test lets a large first batch (a backlog) emit
its complete records at once, so the state keeps only each source's last
``lateness`` of lines.  A source that goes quiet emits its lines by an event-time timeout
and keeps its stamp and last line number.  When the input ends for good, ``close_open_records``
assembles what is still open by the same rules, as a batch step of Spark windows.  Lines
that came later than ``lateness`` belong among records already emitted; ``revised_sources``
finds their sources, so that the same step can assemble these anew.

Stamps, level words, exception names and stack frames are found by Spark
expressions before the stateful step; Python only groups runs.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from eventlens.operators import logs as log_ops

RECORD_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("first_line_no", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("level", T.StringType()),
    T.StructField("lines", T.ArrayType(T.StringType())),
    T.StructField("n_lines", T.IntegerType()),
    T.StructField("exception_class", T.StringType()),
    T.StructField("is_exception", T.BooleanType()),
    T.StructField("last_line_no", T.LongType()),
])
STATE_SCHEMA = T.StructType([T.StructField("state", T.StringType())])

FIELDS = ["line_no", "line", "shipped_us", "own_us", "word", "exc", "frame"]


def prepare_lines(lines: DataFrame) -> DataFrame:
    """Per-line values the assembly needs, computed by Spark expressions."""
    stamped = log_ops.stamp_lines(lines)
    return stamped.select(
        "source", "line_no", "line", "shipped_at",
        F.unix_micros(F.col("shipped_at").cast("timestamp")).alias("shipped_us"),
        F.unix_micros(F.col("own_ts")).alias("own_us"),
        F.when(F.col("own_ts").isNotNull(), F.coalesce(log_ops.level_word(F.col("line")), F.lit("")))
        .alias("word"),
        log_ops.exception_class(F.col("line")).alias("exc"),
        F.col("line").rlike(log_ops.STACK_FRAME_PATTERN).alias("frame"))


def _records(source: str, rows: list, carry) -> tuple[list[dict], list[list]]:
    """Split sorted rows into runs of equal carried stamps; returns records and the runs' rows."""
    records, runs = [], []
    current, run = carry, []
    for row in rows:
        own = row[3]
        ts = own if own is not None else current
        if run and ts != run_ts:
            runs.append((run_ts, run))
            run = []
        if not run:
            run_ts = ts
        run.append(row)
        current = ts
    if run:
        runs.append((run_ts, run))
    for ts, run in runs:
        stamped = [r for r in run if r[3] is not None]
        word = stamped[0][4] if stamped else None
        level = word if word in log_ops.LEVELS else None
        exc = next((r[5] for r in run if r[5] is not None), None)
        records.append({
            "source": source, "first_line_no": run[0][0],
            "ts": None if ts is None else pd.Timestamp(ts, unit="us"),
            "level": level, "lines": [r[1] for r in run], "n_lines": len(run),
            "exception_class": exc,
            "is_exception": bool(level in log_ops.EXCEPTION_LEVELS or any(bool(r[6]) for r in run)),
            "last_line_no": run[-1][0]})
    return records, [r for _, r in runs]


def _frame(records: list[dict]) -> pd.DataFrame:
    cols = [f.name for f in RECORD_SCHEMA.fields]
    out = pd.DataFrame(records, columns=cols)
    out["ts"] = pd.to_datetime(out["ts"])
    return out


def _merge(rows: list, batch: pd.DataFrame, last) -> list:
    seen = {r[0] for r in rows}
    for rec in batch[FIELDS].itertuples(index=False, name=None):
        rec = [None if (isinstance(v, float) and pd.isna(v)) else v for v in rec]
        rec[0] = int(rec[0])
        if rec[3] is not None:
            rec[3] = int(rec[3])
        rec[2] = int(rec[2])
        if (last is not None and rec[0] <= last) or rec[0] in seen:
            continue
        seen.add(rec[0])
        rows.append(rec)
    rows.sort(key=lambda r: r[0])
    return rows


def assemble_with_state(lateness_ms: int):
    """The ``applyInPandasWithState`` function for a given lateness."""

    def step(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        source = key[0]
        saved = json.loads(state.get[0]) if state.exists else {"carry": None, "last": None, "rows": []}
        rows, carry, last = saved["rows"], saved["carry"], saved["last"]
        latest_us = saved.get("latest")
        if state.hasTimedOut:
            records, _ = _records(source, rows, carry)
            if records:
                carry = records[-1]["ts"].value // 1000 if records[-1]["ts"] is not None else None
                last = records[-1]["last_line_no"]
            state.update((json.dumps({"carry": carry, "last": last, "rows": [], "latest": latest_us}),))
            if records:
                yield _frame(records)
            return
        for batch in batches:
            if len(batch):
                top = int(batch["shipped_us"].max())
                latest_us = top if latest_us is None else max(latest_us, top)
            rows = _merge(rows, batch, last)
        records, runs = _records(source, rows, carry)
        watermark_us = state.getCurrentWatermarkMs() * 1000
        own_bound_us = latest_us - lateness_ms * 1000 if latest_us is not None else None

        def complete(nxt: list) -> bool:
            shipped = nxt[0][2]
            return shipped <= watermark_us or (own_bound_us is not None and shipped < own_bound_us)

        emit = 0
        while emit + 1 < len(runs) and complete(runs[emit + 1]):
            emit += 1
        out = records[:emit]
        if emit:
            carry = out[-1]["ts"].value // 1000 if out[-1]["ts"] is not None else None
            last = out[-1]["last_line_no"]
            rows = [r for run in runs[emit:] for r in run]
        state.update((json.dumps({"carry": carry, "last": last, "rows": rows, "latest": latest_us}),))
        if rows:
            latest = max(r[2] for r in rows) // 1000
            state.setTimeoutTimestamp(max(latest + lateness_ms, state.getCurrentWatermarkMs()) + 1)
        if out:
            yield _frame(out)

    return step


def stream_log_records(lines: DataFrame, lateness: str = "1 hour", lateness_ms: int = 3_600_000) -> DataFrame:
    """Streaming DataFrame of completed records (plus ``last_line_no``), in append mode."""
    prepared = prepare_lines(lines).withWatermark("shipped_at", lateness)
    return prepared.groupBy("source").applyInPandasWithState(
        assemble_with_state(lateness_ms), RECORD_SCHEMA, STATE_SCHEMA, "append",
        GroupStateTimeout.EventTimeTimeout)


def revised_sources(lines: DataFrame, emitted: DataFrame) -> DataFrame:
    """``source`` of each file whose emitted records are not those of all its ``lines``.

    That is so if they lack lines up to the last emitted one, which came too late, or if a
    record goes on after it was emitted, because its source had been quiet for long.
    """
    in_source = Window.partitionBy("source").orderBy("last_line_no")
    goes_on = F.lag("last_line_no").over(in_source).isNotNull() & F.lag("ts").over(in_source).eqNullSafe(F.col("ts"))
    done = (emitted.select("source", "last_line_no", "ts", "n_lines", goes_on.alias("_on")).groupBy("source")
            .agg(F.max(F.struct("last_line_no", "ts")).alias("_d"), F.sum("n_lines").alias("_n"), F.max("_on").alias("_on")))
    later = F.col("line_no") > F.col("_d.last_line_no")
    found = (log_ops.stamp_lines(lines).select("source", "line_no", "own_ts").join(done, "source")
             .groupBy("source", "_d", "_n", "_on")
             .agg(F.count_distinct(F.when(~later, F.col("line_no"))).alias("_lines"),
                  F.min(F.when(later, F.struct("line_no", "own_ts"))).alias("_next")))
    open_goes_on = F.col("_next").isNotNull() & F.coalesce("_next.own_ts", "_d.ts").eqNullSafe(F.col("_d.ts"))
    return found.filter((F.col("_lines") != F.col("_n")) | F.col("_on") | open_goes_on).select("source")


def close_open_records(lines: DataFrame, emitted: DataFrame) -> DataFrame:
    """Records still open when the input has ended: the lines after each source's last
    emitted line, carried on from that record's stamp.

    This is a batch step with Spark windows, not Python: per source, the open lines are
    sorted by line number, stamps are carried forward (starting from the last emitted
    record's stamp), a run starts wherever the carried stamp changes, and each run is
    assembled like a batch record.  The open lines of a source are its last ``lateness``
    of shipping, or all its lines if ``emitted`` has no record of it, and a window sorts
    them with spilling, so no task holds them in memory at once.
    """
    done = emitted.groupBy("source").agg(F.max(F.struct("last_line_no", "ts")).alias("_d")).select(
        F.col("source").alias("_src"), F.col("_d.last_line_no").alias("_last"), F.col("_d.ts").alias("_carry"))
    prepared = log_ops.distinct_lines(log_ops.stamp_lines(lines))
    rest = (prepared.join(done, prepared["source"] == done["_src"], "left")
            .filter(F.col("_last").isNull() | (F.col("line_no") > F.col("_last"))))
    in_source = Window.partitionBy("source").orderBy("line_no")
    upto = in_source.rowsBetween(Window.unboundedPreceding, 0)
    carried = rest.withColumn("ts", F.coalesce(F.last("own_ts", ignorenulls=True).over(upto), F.col("_carry")))
    starts = (F.lag("line_no").over(in_source).isNull()
              | ~F.lag("ts").over(in_source).eqNullSafe(F.col("ts")))
    runs = (carried.withColumn("_start", starts)
            .withColumn("_run", F.last(F.when(F.col("_start"), F.col("line_no")), ignorenulls=True).over(upto)))
    records = log_ops.assemble_records(runs, record_keys=("source", "_run", "ts"))
    return records.select(*[f.name for f in RECORD_SCHEMA.fields])
