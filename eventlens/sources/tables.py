"""Reading named Parquet tables from a folder, as a batch or as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Path of the named Parquet table in a folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of ``<folder>/<name>.parquet``; filters and projections push into the scan."""
    return spark.read.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a table kept as a folder of Parquet files, or as one Parquet file.

    The schema is taken from the stored files, so no inference runs on the stream.  A
    table kept as a folder is read file by file as files land in it; a table kept as
    a single file is read through its folder with a file-name filter.
    """
    path = table_path(folder, name)
    stored = spark.read.parquet(path)
    reader = spark.readStream.schema(stored.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = stored.inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + f"{name}.parquet"):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)
