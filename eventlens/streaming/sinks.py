"""Exactly-once sinks built on ``foreachBatch``.

``foreachBatch`` alone is at-least-once: after a failure the last batch runs again.
These sinks make a replay harmless.  Each micro-batch writes only its own
``batch_id=N`` partition with dynamic partition overwrite, so a replayed batch replaces
its earlier attempt instead of adding to it, and its rows appear only when Spark's
commit of that write succeeds.  Numbered sinks also keep a small, hidden progress
table (``_progress``) with the next free number per counter after each batch; a batch
takes its starting numbers only from batches before it, so a replay numbers its rows
exactly as the first attempt did.  One writer per table is assumed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.sequence import number_rows
from eventlens.sources.event_tables import read_stream_table

BATCH_COLUMN = "batch_id"


def write_batch_partition(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write (or re-write) the rows of one micro-batch as that batch's own partition."""
    (rows.withColumn(BATCH_COLUMN, F.lit(int(batch_id)).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH_COLUMN).parquet(path))


class IdempotentBatchWriter:
    """``foreachBatch`` function that stores each batch's rows once, whatever the replays."""

    def __init__(self, path: str, prepare: Callable[[DataFrame], DataFrame] | None = None):
        self.path = path
        self.prepare = prepare

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = self.prepare(batch) if self.prepare else batch
        write_batch_partition(rows, self.path, batch_id)


class NumberedBatchAppender:
    """``foreachBatch`` function that numbers rows densely across batches and restarts.

    Rows of a batch are numbered in ``order_by`` order per ``counter_by`` group (for
    example per segment), starting after the numbers used by earlier batches.
    ``buckets`` (column builders) bound the work of one numbering task.
    """

    def __init__(self, path: str, order_by: Sequence, counter_by: Sequence[str] = ("segment",),
                 buckets: Sequence[Column] = (), name: str = "offset", start: int = 0,
                 prepare: Callable[[DataFrame], DataFrame] | None = None,
                 finish: Callable[[DataFrame], DataFrame] | None = None):
        self.path = path
        self.finish = finish
        self.order_by = list(order_by)
        self.counter_by = list(counter_by)
        self.buckets = list(buckets)
        self.name = name
        self.start = start
        self.prepare = prepare

    @property
    def progress_path(self) -> str:
        return f"{self.path}/_progress"

    def _earlier_progress(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        prog = read_stream_table(spark, self.progress_path)
        if prog is None:
            return None
        return (prog.filter(F.col(BATCH_COLUMN) < batch_id)
                .groupBy(*self.counter_by).agg(F.max("_next").alias("_next")))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = self.prepare(batch) if self.prepare else batch
        numbered = number_rows(rows, self.order_by, self.counter_by, self.buckets,
                               name=self.name, start=self.start)
        earlier = self._earlier_progress(spark, batch_id)
        if earlier is not None:
            if self.counter_by:
                numbered = (numbered.join(earlier, self.counter_by, "left")
                            .withColumn(self.name, F.col(self.name) - F.lit(self.start)
                                        + F.coalesce(F.col("_next"), F.lit(self.start)))
                            .drop("_next"))
            else:
                row = earlier.collect()
                base = row[0]["_next"] if row and row[0]["_next"] is not None else self.start
                numbered = numbered.withColumn(self.name, F.col(self.name) - F.lit(self.start) + F.lit(base))
        if self.finish:
            numbered = self.finish(numbered)
        write_batch_partition(numbered, self.path, batch_id)
        # Read with the known schema: a batch without rows leaves no partition.
        stored = numbered.withColumn(BATCH_COLUMN, F.lit(0).cast("long")).schema
        written = spark.read.schema(stored).parquet(self.path).filter(F.col(BATCH_COLUMN) == int(batch_id))
        now = written.groupBy(*self.counter_by).agg((F.max(self.name) + 1).alias("_next"))
        if earlier is not None:
            now = now.unionByName(earlier).groupBy(*self.counter_by).agg(F.max("_next").alias("_next"))
        (now.withColumn(BATCH_COLUMN, F.lit(int(batch_id)).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH_COLUMN).parquet(self.progress_path))


def newest_version(table: DataFrame) -> DataFrame:
    """The latest complete result among those that a complete-mode aggregate stored, one per micro-batch.

    Each version is a partition of its own and appears only when its write has committed, so readers never find the
    table missing or half written.  Finding the newest one reads partition names only.
    """
    newest = table.agg(F.max(BATCH_COLUMN)).first()[0]
    return table.filter(F.col(BATCH_COLUMN) == F.lit(newest)).drop(BATCH_COLUMN)


def run_available(stream: DataFrame, sink: Callable, checkpoint: str, output_mode: str = "append",
                  name: str | None = None) -> StreamingQuery:
    """Process everything available now through a ``foreachBatch`` sink, then stop."""
    writer = (stream.writeStream.foreachBatch(sink).outputMode(output_mode)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    return query
