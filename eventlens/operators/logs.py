"""Log records: stamp lines, carry stamps forward, assemble multi-line records.

A log entry is a header ``yyyy-MM-dd HH:mm:ss,SSS LEVEL logger - message`` that may be
followed by unstamped lines (exception text, ``\\tat`` frames, ``Caused by:``).  Lines
are identified by ``(source, line_no)``; order is always ``line_no`` within a source,
never arrival order, so late or re-sent lines fit in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.times import LOG_STAMP_PATTERN, first_log_stamp_text, parse_log_stamp

LEVELS = ("TRACE", "DEBUG", "INFO", "WARN", "ERROR", "FATAL")
EXCEPTION_LEVELS = ("ERROR", "FATAL")

# The word right after the first stamp of a line.
_LEVEL_WORD = r"(?s)^.*?" + LOG_STAMP_PATTERN + r"(?:[ \t]+(\S+))?"
# A maximal run of letters, digits, dots, underscores or dollars ending in Exception or Error.
EXCEPTION_CLASS_PATTERN = (r"(?<![\p{L}\p{Nd}._$])[\p{L}\p{Nd}._$]*(?:Exception|Error)"
                           r"(?![\p{L}\p{Nd}._$])")
# A stack frame: optional blanks or tabs, then "at" and a blank.
STACK_FRAME_PATTERN = r"^[ \t]*at "

# HTTP client trace lines: "N > METHOD URI" at the end of a line, and "N < STATUS  took T ms".
REQUEST_PATTERN = r"(?:^|[ \t])(\d+) > (\S+) (\S+)\r?\z"
RESPONSE_PATTERN = r"(?:^|[ \t])(\d+) < (\d+)  took (\d+) ms"


def stamp_lines(lines: DataFrame, col: str = "line", name: str = "own_ts") -> DataFrame:
    """Add the first log-style stamp found anywhere in the line, as UTC; null if none or unreal."""
    return lines.withColumn(name, parse_log_stamp(first_log_stamp_text(F.col(col))))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(source, line_no)``: a re-sent line counts once."""
    return lines.dropDuplicates(["source", "line_no"])


def carry_timestamps(stamped: DataFrame, own: str = "own_ts", name: str = "ts",
                     chunk_lines: int = 1 << 16, distinct: bool = False) -> DataFrame:
    """Give each line the stamp of the nearest line at or before it (by line_no) that has one.

    Sources are cut into chunks of ``chunk_lines`` line numbers.  The carry runs inside
    each chunk, each chunk's last stamp is carried across chunks on the small table of
    chunk summaries, and the two are joined back, so a long file is never one task.
    The chunk summaries are read from the same shuffled, windowed lines as the carry,
    so the input is scanned and shuffled once.  With ``distinct`` a re-sent line
    (same source and line_no) is kept once, the first by ``line_id`` when present; the
    duplicates are found next to each other in the same sorted chunk, with no shuffle
    of their own.
    """
    chunk = F.floor(F.col("line_no") / F.lit(chunk_lines))
    staged = stamped.withColumn("_chunk", chunk)
    ties = ["line_id"] if distinct and "line_id" in stamped.columns else []
    in_chunk = Window.partitionBy("source", "_chunk").orderBy("line_no", *ties)
    if distinct:
        again = F.coalesce(F.lag("line_no").over(in_chunk) == F.col("line_no"), F.lit(False))
        staged = staged.withColumn("_again", again).filter(~F.col("_again")).drop("_again")
    upto = in_chunk.rowsBetween(Window.unboundedPreceding, 0)
    staged = staged.withColumn("_carry", F.last(own, ignorenulls=True).over(upto))
    last_in_chunk = staged.groupBy("source", "_chunk").agg(F.max_by("_carry", "line_no").alias("_chunk_last"))
    earlier = (Window.partitionBy("source").orderBy("_chunk")
               .rowsBetween(Window.unboundedPreceding, -1))
    carry_in = last_in_chunk.select(
        F.col("source").alias("_c_source"), F.col("_chunk").alias("_c_chunk"),
        F.last("_chunk_last", ignorenulls=True).over(earlier).alias("_carry_in"))
    joined = staged.join(carry_in, (staged["source"] == carry_in["_c_source"])
                         & (staged["_chunk"] == carry_in["_c_chunk"]), "left")
    return (joined.withColumn(name, F.coalesce(F.col("_carry"), F.col("_carry_in")))
            .drop("_chunk", "_carry", "_c_source", "_c_chunk", "_carry_in"))


def level_word(line: Column) -> Column:
    """The word right after the first stamp of a line (null when there is none)."""
    word = F.regexp_extract(line, _LEVEL_WORD, 2)
    return F.when(word != "", word)


def exception_class(line: Column) -> Column:
    """The first exception-like name (ending in Exception or Error) in a line, else null."""
    found = F.regexp_extract(line, EXCEPTION_CLASS_PATTERN, 0)
    return F.when(found != "", found)


def assemble_records(carried: DataFrame, record_keys=("source", "ts"), own: str = "own_ts") -> DataFrame:
    """One record per ``record_keys`` group with its lines in line_no order, level and exception details.

    ``level`` is the word after the stamp of the record's first own-stamped line when it
    is a log level; ``exception_class`` is the first exception-like name over the lines
    in order; ``is_exception`` holds for ERROR or FATAL records and for records with a
    stack frame.  A record's lines all share one stamp, so groups stay small.
    """
    staged = carried.select(
        *record_keys, "line_no", "line",
        F.when(F.col(own).isNotNull(), F.struct("line_no", level_word(F.col("line")).alias("w")))
        .alias("_lvl"),
        F.when(exception_class(F.col("line")).isNotNull(),
               F.struct("line_no", exception_class(F.col("line")).alias("x"))).alias("_exc"),
        F.col("line").rlike(STACK_FRAME_PATTERN).alias("_frame"),
    )
    grouped = staged.groupBy(*record_keys).agg(
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
        F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("_lines"),
        F.min("_lvl").alias("_lvl"),
        F.min("_exc").alias("_exc"),
        F.max(F.col("_frame").cast("int")).alias("_frame"),
    )
    level = F.when(F.col("_lvl.w").isin(*LEVELS), F.col("_lvl.w"))
    return grouped.select(
        *record_keys, "first_line_no",
        level.alias("level"),
        F.transform("_lines", lambda x: x["line"]).alias("lines"),
        F.size("_lines").alias("n_lines"),
        F.col("_exc.x").alias("exception_class"),
        (F.coalesce(level.isin(*EXCEPTION_LEVELS), F.lit(False)) | (F.col("_frame") == 1))
        .alias("is_exception"),
        "last_line_no",
    )


def log_records(lines: DataFrame) -> DataFrame:
    """The whole record job on raw lines: de-duplicate, stamp, carry, assemble."""
    carried = carry_timestamps(stamp_lines(lines), distinct=True)
    return assemble_records(carried).select(
        "source", "first_line_no", "ts", "level", "lines", "n_lines", "exception_class", "is_exception")


def exception_counts(records: DataFrame, bucket: str = "1 hour") -> DataFrame:
    """Exception records per time bucket (aligned to the epoch) and exception class."""
    return (records.filter(F.col("is_exception") & F.col("ts").isNotNull())
            .groupBy(F.window("ts", bucket)["start"].alias("window_start"), "exception_class")
            .agg(F.count(F.lit(1)).alias("n")))


def exception_trend(records: DataFrame) -> DataFrame:
    """Exception records per UTC day and exception class, with the day before's count.

    ``previous_n`` is the class's count on the calendar day before (0 when it had none)
    and ``change`` is ``n - previous_n``.  Records without a stamp are left out; a null
    class (an ERROR record naming no exception) is a class of its own.  The window
    runs over the daily counts, one row per class and day, never over records.
    """
    daily = (records.filter(F.col("is_exception") & F.col("ts").isNotNull())
             .groupBy(F.to_date("ts").alias("day"), "exception_class")
             .agg(F.count(F.lit(1)).alias("n")))
    by_class = Window.partitionBy("exception_class").orderBy("day")
    before = F.lag(F.struct("day", "n")).over(by_class)
    previous = F.when(before["day"] == F.date_sub("day", 1), before["n"]).otherwise(F.lit(0)).cast("long")
    return daily.select("day", "exception_class", "n", previous.alias("previous_n")) \
        .withColumn("change", F.col("n") - F.col("previous_n"))


def log_sessions(stamped: DataFrame, gap: str = "1 millisecond", own: str = "own_ts") -> DataFrame:
    """Sessions of stamped lines per source and exact stamp, with a session gap.

    Keeping the stamp in the key means lines exactly one gap apart never merge.  Works
    on a stream as well, where a watermark decides when a session is complete.
    """
    return (stamped.filter(F.col(own).isNotNull())
            .groupBy("source", F.unix_micros(F.col(own)).alias("_stamp"),
                     F.session_window(F.col(own), gap).alias("_s"))
            .agg(F.count(F.lit(1)).alias("n_lines"), F.min("line_no").alias("first_line_no"))
            .select("source", F.col("_s.start").alias("session_start"),
                    F.col("_s.end").alias("session_end"), "n_lines", "first_line_no"))


def pair_requests(lines: DataFrame, distinct: bool = False) -> DataFrame:
    """Tie each logged HTTP request to the first later response of the same source and id.

    A response answers the latest request with its id before it, so ids that restart at
    0 in a new process pair correctly: within ``(source, id)`` in line order, a request
    is answered by the row right after it when that row is a response.  Only trace
    lines are shuffled, once, and no join is needed.  With ``distinct`` a re-sent line
    is kept once (the first by ``line_id`` when present); its copies sort next to it.
    """
    req_id = F.regexp_extract("line", REQUEST_PATTERN, 1)
    resp_id = F.regexp_extract("line", RESPONSE_PATTERN, 1)
    ties = ["line_id"] if distinct and "line_id" in lines.columns else []
    traced = (lines.select("source", "line_no", *ties, "line",
                           F.when(req_id != "", F.lit(True)).when(resp_id != "", F.lit(False)).alias("_req"))
              .filter(F.col("_req").isNotNull()))
    staged = traced.select(
        "source", "line_no", *ties, "_req",
        F.when(F.col("_req"), req_id).otherwise(resp_id).try_cast("long").alias("request_id"),
        F.when(F.col("_req"), F.regexp_extract("line", REQUEST_PATTERN, 2)).alias("method"),
        F.when(F.col("_req"), F.regexp_extract("line", REQUEST_PATTERN, 3)).alias("uri"),
        F.when(F.col("_req"), parse_log_stamp(first_log_stamp_text(F.col("line")))).alias("requested_at"),
        F.when(~F.col("_req"), F.regexp_extract("line", RESPONSE_PATTERN, 2).try_cast("int")).alias("status"),
        F.when(~F.col("_req"), F.regexp_extract("line", RESPONSE_PATTERN, 3).try_cast("long")).alias("took_ms"))
    in_id = Window.partitionBy("source", "request_id").orderBy("line_no", *ties)
    if distinct:
        again = F.coalesce(F.lag("line_no").over(in_id) == F.col("line_no"), F.lit(False))
        staged = staged.withColumn("_again", again).filter(~F.col("_again")).drop("_again")
    after = F.lead(F.struct("_req", "status", "took_ms")).over(in_id)
    paired = staged.withColumn("_next", after).filter(F.col("_req"))
    answered = F.coalesce(~F.col("_next._req"), F.lit(False))
    return paired.select("source", "line_no", "request_id", "method", "uri", "requested_at",
                         F.when(answered, F.col("_next.status")).alias("status"),
                         F.when(answered, F.col("_next.took_ms")).alias("took_ms"))




def request_latency(pairs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per method and host: requests, answered ones, error answers and response-time quantiles.

    ``pairs`` is the output of ``pair_requests``.  The host is taken from the request
    address (null when it has none).  Quantiles of ``took_ms`` over answered requests
    are approximate with a bounded sketch per group (relative rank error about
    ``1 / accuracy``), so a busy endpoint never gathers its values in one place; each
    quantile is a value that occurred.
    """
    host = F.parse_url(F.col("uri"), F.lit("HOST"))
    took = F.col("took_ms")
    quantiles = F.percentile_approx(took, [0.5, 0.9, 0.99], accuracy)
    grouped = pairs.groupBy("method", host.alias("host")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count(took).alias("n_answered"),
        F.count(F.when(F.col("status") >= 500, True)).alias("n_server_errors"),
        quantiles.alias("_q"),
        F.max(took).alias("max_ms"))
    return grouped.select("method", "host", "n_requests", "n_answered", "n_server_errors",
                          F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p90_ms"),
                          F.col("_q")[2].alias("p99_ms"), "max_ms")


def exception_groups(records: DataFrame) -> DataFrame:
    """Records with a stack trace, grouped by exception class and trace: counts, sources and time span.

    ``trace`` lists the place of each frame in line order: the text after "at", without file name and
    line number.  So a fault keeps its group when lines of its source code move.
    """
    frame = r"^[ \t]*at ([^(]*)"
    places = F.transform(F.filter("lines", lambda line: line.rlike(STACK_FRAME_PATTERN)),
                         lambda line: F.regexp_replace(F.regexp_extract(line, frame, 1), r"^\s+|\s+$", ""))
    traced = records.select("source", "ts", "exception_class", places.alias("trace")).filter(F.size("trace") > 0)
    # Counted per source first, so a fault that one source logs all the time is combined before it is shuffled.
    by_source = traced.groupBy("exception_class", "trace", "source").agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return by_source.groupBy("exception_class", "trace").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_sources"),
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))


def log_patterns(lines: DataFrame) -> DataFrame:
    """Log entries that differ only in numbers and spacing, as one ``pattern``: counts, sources and time span.

    An entry is a line that begins with a stamp; other lines, such as stack frames, are left out.  In a pattern each
    number is ``#`` and each stretch of blanks one blank.  A re-sent line counts once, by its first ``line_id``.
    """
    line = F.col("line")
    stamp_length = len("yyyy-MM-dd HH:mm:ss,SSS")
    words = F.regexp_replace(F.regexp_replace(F.substr(line, F.lit(stamp_length + 1)), "[0-9]+", "#"), r"[ \t\r]+", " ")
    entry = F.when(line.rlike("^" + LOG_STAMP_PATTERN), F.trim(words))
    first = F.min_by(F.struct(entry.alias("pattern"), parse_log_stamp(F.left(line, F.lit(stamp_length))).alias("ts")), "line_id")
    entries = (lines.groupBy("source", "line_no").agg(first.alias("_entry")).select("source", "_entry.*")
               .filter("pattern is not null"))
    # Counted per source first, so a message that everything logs is combined before it is shuffled.
    by_source = entries.groupBy("pattern", "source").agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return by_source.groupBy("pattern").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_sources"),
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
