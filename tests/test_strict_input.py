"""Odd but possible input: text around JSON objects, letters that grow in lower case, batches without rows."""

from pyspark.sql import functions as F

from eventlens.functions.text import raw_tokens
from eventlens.operators import audit, enrich
from eventlens.streaming.sinks import NumberedBatchAppender


def test_audit_lines_must_be_one_json_object(spark):
    good = '{"requestReceivedTimestamp":"2024-03-01T10:00:00Z","user":{"username":"ann"}}'
    lines = [good, f" {good} ", f"{good} garbage", good + good, f"{good},{good}", good.replace('"', "'"), f"[{good}]"]
    rows = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    assert {r.line_id for r in audit.parse_audit(rows).filter("reason is null").collect()} == {0, 1}


def test_weather_fields_must_have_their_types(spark):
    body = '{"current_observation":{"observation_location":{"city":%s,"state":"WA"},"temp_f":%s}}'
    rows = [(i, body % pair) for i, pair in enumerate([('"Elm"', "51.2"), ("12", "51"), ('"Elm"', '"NaN"'), ('"Elm"', "50")])]
    got = enrich.flatten_weather(spark.createDataFrame(rows, "zip long, body string")).filter("city is not null")
    assert {r.zip for r in got.collect()} == {0, 3}


def test_a_token_is_found_before_it_is_lower_cased(spark):
    assert len(spark.range(1).select(raw_tokens(F.lit("İstanbul Nord"))).first()[0]) == 2


def test_numbers_go_on_after_a_batch_without_rows(spark, work):
    sink = NumberedBatchAppender(f"{work}/events", order_by=["id"])
    rows = spark.range(3).withColumn("segment", F.lit(0))
    for batch, part in enumerate([rows.limit(0), rows, rows.limit(0), rows]):
        sink(part, batch)
    assert sorted(r.offset for r in spark.read.parquet(f"{work}/events").collect()) == list(range(6))
