"""Event tables on storage: create-if-absent, current tails and ordered appends.

A stream table is a Parquet folder partitioned by ``segment``; offsets in tables that
this library writes count events densely from 0 per segment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.sequence import number_rows


def read_stream_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored events of a stream table, or None when the table does not exist yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # absent, or nothing written yet
            return None
        raise


def stream_tails(spark: SparkSession, path: str) -> DataFrame | None:
    """Next free offset per segment of an existing stream table (one row per segment)."""
    stored = read_stream_table(spark, path)
    if stored is None:
        return None
    return stored.groupBy("segment").agg((F.max("offset") + 1).alias("_tail"))


def number_from_tails(spark: SparkSession, events: DataFrame, path: str, order_by: Sequence,
                      buckets: Sequence[Column] = (), coarse: Sequence[Column] = ()) -> DataFrame:
    """Give events (with ``segment`` set) dense offsets per segment after the table's tail.

    ``buckets`` and ``coarse`` bound the work of one numbering task (see ``number_rows``).
    """
    numbered = number_rows(events, order_by=list(order_by), partition_by=["segment"],
                           buckets=list(buckets), coarse=list(coarse), name="offset", start=0)
    tails = stream_tails(spark, path)
    if tails is None:
        return numbered
    return (numbered.join(tails, "segment", "left")
            .withColumn("offset", F.col("offset") + F.coalesce(F.col("_tail"), F.lit(0)))
            .drop("_tail"))


def append_events(events: DataFrame, path: str) -> DataFrame:
    """Append numbered events to a stream table, creating it when absent; returns the events appended.

    Offsets must lie beyond each segment's tail, as ``number_from_tails`` gives them; the tails before the
    append, one number per segment, tell the new events from those of earlier runs.  One writer per table is assumed.
    """
    spark = events.sparkSession
    tails = stream_tails(spark, path)
    before = {} if tails is None else {row["segment"]: row["_tail"] for row in tails.collect()}
    events.write.mode("append").partitionBy("segment").parquet(path)
    stored = spark.read.schema(events.schema).parquet(path)
    if not before:
        return stored
    tail = F.try_element_at(F.create_map(*[F.lit(x) for pair in before.items() for x in pair]), F.col("segment"))
    return stored.filter(F.col("offset") >= F.coalesce(tail, F.lit(0)))
