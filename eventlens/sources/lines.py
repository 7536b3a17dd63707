"""Plain-text files to one row per line, tagged with the file and its position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.sequence import number_rows


def read_lines(spark: SparkSession, path: str, position_start: int = 1) -> DataFrame:
    """Read every text file below ``path``: ``source`` (file name), ``position``, ``line``.

    A newline, carriage return or both end a line, and lines of any length are read whole.
    Large files are split across tasks; ``position`` is made dense per file by counting the
    lines of each split (in file order of its byte offset) and numbering inside splits.
    """
    raw = (spark.read.text(path)
           .select(F.col("_metadata.file_name").alias("source"),
                   F.col("_metadata.file_path").alias("_path"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_order"),
                   F.col("value").alias("line")))
    numbered = number_rows(raw, order_by=["_block", "_order"], partition_by=["_path"],
                           buckets=[F.col("_block")], name="position", start=position_start)
    return numbered.select("source", "position", "line")


def stream_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files as they land in ``folder``, as a stream.

    Columns: ``source`` (file name), ``file_path``, ``file_block`` (byte offset of the
    split the line was read from) and ``line``.  Files are picked up in the order they
    land; ``max_files_per_trigger`` bounds a micro-batch.  Within a micro-batch, file
    path, split offset and read order give the lines' order (see ``ingest_text_lines``).
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder).select(
        F.col("_metadata.file_name").alias("source"), F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("file_block"), F.col("value").alias("line"))
