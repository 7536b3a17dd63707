"""Dense row numbers that scale past one task per partition.

``row_number()`` over a window sorts a whole window partition in one task.  For long
partitions (a busy file, a hot segment, a global ranking) that task holds everything.
Here rows are first assigned to *buckets* that ascend along the requested order: each
bucket is counted (a small aggregate), a running sum over the bucket counts gives each
bucket its base, and each row gets ``base + row_number`` inside its own bucket.  Only
the rows of one bucket are ever sorted together, and the bucket table stays small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(items) -> list:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def number_rows(df: DataFrame, order_by: Sequence, partition_by: Sequence[str] = (),
                buckets: Sequence[Column] = (), name: str = "seq", start: int = 1,
                total_name: str | None = None, coarse: Sequence[Column] = ()) -> DataFrame:
    """Add ``name``: dense numbers from ``start`` per ``partition_by`` in ``order_by`` order.

    ``buckets`` are deterministic expressions that never decrease along ``order_by``
    within a partition (for example ``offset div 65536`` for an order on offset).  The
    numbering is the same for any bucketing; buckets only bound the work of one task.
    ``order_by`` must be a total order inside each partition for the result to be
    deterministic.  With ``total_name`` the partition's row count is added as well.

    When buckets are nearly as many as rows (for example an exact score), the running sum
    over the bucket table would itself be one long window.  ``coarse`` expressions, each
    constant within a bucket and never decreasing along ``order_by`` (for example a
    rounded score), group the buckets: the sum runs over the small table of coarse
    groups, and buckets are summed only within their own coarse group.
    """
    part = list(partition_by)
    bcols = [f"_bkt{i}" for i in range(len(buckets))]
    staged = df.select("*", *[b.alias(n) for b, n in zip(buckets, bcols)])
    keys = part + bcols
    order = _cols(order_by)
    if not bcols:
        w = Window.partitionBy(*part).orderBy(*order)
        out = staged.withColumn(name, F.row_number().over(w) + F.lit(start - 1))
        if total_name:
            out = out.withColumn(total_name, F.count(F.lit(1)).over(Window.partitionBy(*part)))
        return out
    ccols = [f"_crs{i}" for i in range(len(coarse))]
    if ccols:
        staged = staged.select("*", *[c.alias(n) for c, n in zip(coarse, ccols)])
    sizes = staged.groupBy(*part, *ccols, *bcols).agg(F.count(F.lit(1)).alias("_bkt_n"))
    before = Window.partitionBy(*part, *ccols).orderBy(*bcols).rowsBetween(Window.unboundedPreceding, -1)
    base = F.coalesce(F.sum("_bkt_n").over(before), F.lit(0))
    if ccols:
        groups = sizes.groupBy(*part, *ccols).agg(F.sum("_bkt_n").alias("_crs_n"))
        earlier = Window.partitionBy(*part).orderBy(*ccols).rowsBetween(Window.unboundedPreceding, -1)
        group_bases = groups.select(
            *[F.col(k).alias(f"_g_{k}") for k in part + ccols],
            F.coalesce(F.sum("_crs_n").over(earlier), F.lit(0)).alias("_crs_base"),
            *([F.sum("_crs_n").over(Window.partitionBy(*part)).alias(total_name)] if total_name else []))
        within = sizes.select(*part, *ccols, *bcols, base.alias("_in_base"))
        cond = [within[k].eqNullSafe(group_bases[f"_g_{k}"]) for k in part + ccols]
        sizes = within.join(group_bases, cond, "inner").drop(*[f"_g_{k}" for k in part + ccols])
        base = F.col("_crs_base") + F.col("_in_base")
    bases = sizes.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys],
        base.alias("_bkt_base"),
        *([F.col(total_name) if ccols else F.sum("_bkt_n").over(Window.partitionBy(*part)).alias(total_name)]
          if total_name else []),
    )
    cond = [staged[k].eqNullSafe(bases[f"_k_{k}"]) for k in keys]
    joined = staged.join(bases, cond, "inner").drop(*[f"_k_{k}" for k in keys])
    inner = Window.partitionBy(*keys).orderBy(*order)
    out = joined.withColumn(
        name, (F.col("_bkt_base") + F.row_number().over(inner) + F.lit(start - 1)).cast("long"))
    return out.drop("_bkt_base", *bcols, *ccols)


def sum_before(df: DataFrame, value: Column, order_by: Sequence, buckets: Sequence[Column], name: str,
               partition_by: Sequence[str] = ()) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows of ``partition_by`` before this one in ``order_by`` order.

    ``buckets`` never decrease along the order, as in ``number_rows``: bucket sums are added up first, so a
    task only sorts the rows of one bucket.
    """
    keys = [f"_bkt{i}" for i in range(len(buckets))]
    staged = df.select("*", value.alias("_value"), *[b.alias(k) for b, k in zip(buckets, keys)])
    part = list(partition_by)
    earlier = Window.partitionBy(*part).orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    bases = (staged.groupBy(*part, *keys).agg(F.sum("_value").alias("_sum"))
             .select(*part, *keys, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_base")))
    inside = Window.partitionBy(*part, *keys).orderBy(*_cols(order_by)).rowsBetween(Window.unboundedPreceding, -1)
    return (staged.join(bases, [*part, *keys])
            .withColumn(name, (F.col("_base") + F.coalesce(F.sum("_value").over(inside), F.lit(0))).cast("long"))
            .drop("_base", "_value", *keys))
