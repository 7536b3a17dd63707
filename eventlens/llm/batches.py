"""Bounding the memory that texts take in Python workers."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_BYTES = 4 * 2 ** 20
_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Let the session send Python workers at most about 4 MB of rows at a time, unless it sends less already.

    The default of 10,000 rows would be gigabytes where texts are long.
    """
    now = re.fullmatch(r"(\d+)b?", spark.conf.get(_SETTING, None) or "")
    if not now or int(now[1]) > BATCH_BYTES:
        spark.conf.set(_SETTING, str(BATCH_BYTES))


def released(batches: Iterator) -> Iterator:
    """The batches, giving memory that Arrow no longer uses back to the system after each.

    Arrow keeps what it frees, and Spark keeps Python workers for later tasks, so each idle worker would hold on to as
    much as its largest batches took.
    """
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()
