"""Running totals over groups too large for one task, and joins that treat null keys as equal."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGE_BITS = 10


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner",
                   condition=None) -> DataFrame:
    """Equi-join on ``keys`` in which null equals null; the right side's key columns are dropped.

    ``condition``, if given, maps the renamed right side to one more Column that must hold.
    """
    renamed = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    on = None
    for k in keys:
        same = left[k].eqNullSafe(renamed[f"_right_{k}"])
        on = same if on is None else on & same
    if condition is not None:
        on = on & condition(renamed)
    joined = left.join(renamed, on, how)
    return joined if how in ("left_semi", "left_anti") else joined.drop(*[f"_right_{k}" for k in keys])


def hash_order(seed: int, *columns: Column) -> Column:
    """A 64-bit number per row, spread evenly and the same on every run."""
    return F.xxhash64(F.lit(seed), *columns)


def running_total(rows: DataFrame, groups: Sequence[str], order: str, ties: Sequence[str], value: Column,
                  name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before this one in its group.

    Rows are ordered by ``order``, an evenly spread 64-bit number (see ``hash_order``), then
    ``ties``.  The order is cut into 1024 equal ranges: range totals are summed first, and a
    task only ever sorts one range of one group, so a group may hold any share of the rows.
    """
    ranged = rows.withColumn("_range", F.shiftrightunsigned(order, 64 - RANGE_BITS)).withColumn("_value", value)
    keys = [*groups, "_range"]
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy(*keys).agg(F.sum("_value").alias("_total"))
              .select(*keys, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start")))
    inside = Window.partitionBy(*keys).orderBy(order, *ties).rowsBetween(Window.unboundedPreceding, -1)
    return (join_null_safe(ranged, starts, keys)
            .withColumn(name, F.col("_start") + F.coalesce(F.sum("_value").over(inside), F.lit(0)))
            .drop("_start", "_range", "_value"))
