"""Enrichment: postal-code validation and weather observations joined to requests."""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.functions.text import one_json_object

INVALID_FORMAT = "invalid zip code format"
NOT_FOUND = "zip code not found"
VALID = "valid"
OK = "ok"
# Valid postal codes lie in this range.
ZIP_MIN, ZIP_MAX = 501, 99950


def _decimal_digits() -> tuple[str, str]:
    """Every Unicode decimal digit and its ASCII equivalent, built from the character database."""
    src, dst = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


UNICODE_DIGITS, ASCII_DIGITS = _decimal_digits()

WEATHER = T.StructType([
    T.StructField("current_observation", T.StructType([
        T.StructField("observation_location", T.StructType([
            T.StructField("city", T.StringType()), T.StructField("state", T.StringType())])),
        T.StructField("temp_f", T.DoubleType()),
    ])),
])


def parse_zip(zip_code: Column) -> Column:
    """The code as a strict integer parser reads it: sign, decimal digits of any script, 32 bits."""
    strict = zip_code.rlike(r"^[+-]?\p{Nd}+\z")
    return F.when(strict, F.translate(zip_code, UNICODE_DIGITS, ASCII_DIGITS).try_cast("int"))


def zip_status(zip_code: Column, code: Column) -> Column:
    """Checks in the original order: integer format, then range, then a length of exactly 5."""
    return (F.when(code.isNull(), F.lit(INVALID_FORMAT))
            .when((code < ZIP_MIN) | (code > ZIP_MAX), F.lit(NOT_FOUND))
            .when(F.length(zip_code) != 5, F.lit(INVALID_FORMAT))
            .otherwise(F.lit(VALID)))


def validate_zips(requests: DataFrame, col: str = "zip") -> DataFrame:
    """Add the parsed postal ``code`` and its ``status`` (valid, invalid format or not found)."""
    code = parse_zip(F.col(col))
    return requests.withColumn("code", code).withColumn("status", zip_status(F.col(col), F.col("code")))


def _json_type(col: str, path: str) -> Column:
    """SQL type of a field of the observation, null if it is absent."""
    return F.schema_of_variant(F.try_variant_get(F.try_parse_json(col), f"$.current_observation.{path}", "variant"))


def plain_decimal(number: Column) -> Column:
    """The shortest decimal text that reads back as the same double, without an exponent up to 20 digits."""
    text = number.cast("string")
    written_out = F.regexp_replace(text.try_cast("decimal(38,18)").cast("string"), r"(\.\d+?)0+$", "$1")
    return F.when(text.contains("E"), F.coalesce(written_out, text)).otherwise(text)


def flatten_weather(obs: DataFrame, col: str = "body") -> DataFrame:
    """City, state, temperature and a three-line report; a body containing ``error`` is rejected."""
    staged = obs.withColumn("_w", one_json_object(F.col(col), WEATHER))
    city = F.col("_w.current_observation.observation_location.city")
    state = F.col("_w.current_observation.observation_location.state")
    temp = F.col("_w.current_observation.temp_f")
    ok = (~F.col(col).contains("error") & F.col("_w").isNotNull()
          & city.isNotNull() & state.isNotNull() & temp.isNotNull()
          & (_json_type(col, "observation_location.city") == "STRING")
          & (_json_type(col, "observation_location.state") == "STRING")
          & _json_type(col, "temp_f").rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)"))
    ok = F.coalesce(ok, F.lit(False))
    report = F.concat(F.lit("City:"), city, F.lit("\r\n"), F.lit("State:"), state, F.lit("\r\n"),
                      F.lit("Temperature:"), plain_decimal(temp), F.lit(" F"))
    return staged.select(
        "*", F.when(ok, F.lit(OK)).otherwise(F.lit(NOT_FOUND)).alias("status"),
        F.when(ok, city).alias("city"), F.when(ok, state).alias("state"),
        F.when(ok, temp).alias("temp_f"), F.when(ok, report).alias("report")).drop("_w")


def latest_observations(obs: DataFrame) -> DataFrame:
    """The latest observation per zip (ties to the greatest body), one row per zip."""
    return (obs.groupBy("zip").agg(F.max(F.struct("observed_at", "body")).alias("_l"))
            .select("zip", F.col("_l.observed_at").alias("observed_at"), F.col("_l.body").alias("body")))


def weather_by_zip(requests: DataFrame, obs: DataFrame) -> DataFrame:
    """Validate each request, look up its zip's latest observation and report weather or failure."""
    checked = validate_zips(requests)
    latest = flatten_weather(latest_observations(obs)).select(
        F.col("zip").alias("_zip"), F.col("status").alias("_status"), "city", "state", "temp_f", "report")
    joined = checked.join(latest, (checked["status"] == VALID) & (checked["zip"] == latest["_zip"]), "left")
    status = (F.when(F.col("status") != VALID, F.col("status"))
              .when(F.col("_zip").isNull(), F.lit(NOT_FOUND)).otherwise(F.col("_status")))
    keep = F.col("status") == VALID
    return joined.select("request_id", "zip", status.alias("status"),
                         *[F.when(keep, F.col(c)).alias(c) for c in ("city", "state", "temp_f", "report")])
