from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventlens.functions.sequence import number_rows


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 500)), min_size=0, max_size=60, unique=True),
       st.integers(1, 64))
def test_bucketed_numbers_equal_row_number(spark, rows, width):
    df = spark.createDataFrame(rows or [(0, 0)], "k int, v int")
    if not rows:
        df = df.limit(0)
    ours = number_rows(df.repartition(3), order_by=["v"], partition_by=["k"],
                       buckets=[F.floor(F.col("v") / width)], name="n", start=5)
    ref = df.withColumn("n", F.row_number().over(Window.partitionBy("k").orderBy("v")) + 4)
    assert sorted(map(tuple, ours.select("k", "v", "n").collect())) == sorted(map(tuple, ref.collect()))


def test_total_and_descending_order(spark):
    df = spark.createDataFrame([(i, float(i % 5)) for i in range(40)], "doc_id long, score double")
    out = number_rows(df, order_by=[F.col("score").desc(), F.col("doc_id").asc()],
                      buckets=[-F.col("score"), F.floor(F.col("doc_id") / 8)], name="rank", total_name="total")
    got = sorted((r.rank, r.score, r.doc_id, r.total) for r in out.collect())
    assert [g[0] for g in got] == list(range(1, 41)) and {g[3] for g in got} == {40}
    assert [g[1] for g in got] == sorted((float(i % 5) for i in range(40)), reverse=True)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 1), st.floats(0, 50, allow_nan=False)), min_size=1, max_size=80),
       st.integers(1, 16), st.sampled_from([1.0, 4.0, 64.0]))
def test_coarse_groups_change_nothing(spark, rows, block, steps):
    data = [(k, i, round(score, 3)) for i, (k, score) in enumerate(rows)]
    df = spark.createDataFrame(data, "k int, doc_id long, score double")
    order = [F.col("score").desc(), F.col("doc_id").asc()]
    ours = number_rows(df.repartition(3), order_by=order, partition_by=["k"],
                       buckets=[-F.col("score"), F.floor(F.col("doc_id") / block)],
                       coarse=[-F.floor(F.log1p(F.col("score")) * steps)], name="n", total_name="t")
    ref = df.select("k", "doc_id", F.row_number().over(Window.partitionBy("k").orderBy(*order)).alias("n"),
                    F.count(F.lit(1)).over(Window.partitionBy("k")).alias("t"))
    assert sorted(map(tuple, ours.select("k", "doc_id", "n", "t").collect())) == sorted(map(tuple, ref.collect()))
