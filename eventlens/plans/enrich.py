"""Enrichment jobs: postal-code validation, flattened weather and weather per request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.operators import enrich as ops
from eventlens.session import use_utc
from eventlens.sources.tables import read_table


def validate_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every postal-code request with its parsed code and status."""
    use_utc(spark)
    return ops.validate_zips(read_table(spark, data_dir, "zip_requests")).select(
        "request_id", "zip", "code", "status")


def flatten_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every weather observation flattened to city, state, temperature and a report."""
    use_utc(spark)
    return ops.flatten_weather(read_table(spark, data_dir, "weather_obs")).select(
        "zip", "observed_at", "status", "city", "state", "temp_f", "report")


def weather_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole enrichment job: each request validated and answered from the latest observation."""
    use_utc(spark)
    return ops.weather_by_zip(read_table(spark, data_dir, "zip_requests"),
                              read_table(spark, data_dir, "weather_obs"))


VALIDATE_ZIPS_SQL = f"""
WITH c AS (
  SELECT request_id, zip,
         CASE WHEN regexp_full_match(zip, '[+-]?\\p{{Nd}}+')
              THEN TRY_CAST(translate(zip, '{ops.UNICODE_DIGITS}', '{ops.ASCII_DIGITS}') AS INTEGER) END AS code
  FROM zip_requests)
SELECT request_id, zip, code,
       CASE WHEN code IS NULL THEN 'invalid zip code format'
            WHEN code < 501 OR code > 99950 THEN 'zip code not found'
            WHEN length(zip) <> 5 THEN 'invalid zip code format' ELSE 'valid' END AS status
FROM c
"""

_FLAT = """
  SELECT zip, observed_at, body,
         NOT contains(body, 'error') AND coalesce(json_valid(body), false) AS v
  FROM {src}
"""


def _flat_sql(src: str) -> str:
    return f"""
WITH f0 AS ({_FLAT.format(src=src)}),
f AS (SELECT *, v AND json_type(CASE WHEN v THEN body ELSE '{{}}' END,
                                '$.current_observation.observation_location.city') = 'VARCHAR'
               AND json_type(CASE WHEN v THEN body ELSE '{{}}' END,
                                '$.current_observation.observation_location.state') = 'VARCHAR'
               AND json_type(CASE WHEN v THEN body ELSE '{{}}' END,
                                '$.current_observation.temp_f') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AS ok
      FROM f0),
v AS (SELECT *, CASE WHEN ok THEN json_extract_string(CASE WHEN ok THEN body ELSE '{{}}' END, '$.current_observation.observation_location.city') END AS city,
             CASE WHEN ok THEN json_extract_string(CASE WHEN ok THEN body ELSE '{{}}' END, '$.current_observation.observation_location.state') END AS state,
             CASE WHEN ok THEN CAST(json_extract(CASE WHEN ok THEN body ELSE '{{}}' END, '$.current_observation.temp_f') AS DOUBLE) END AS temp_f
      FROM f)
SELECT zip, observed_at, CASE WHEN ok THEN 'ok' ELSE 'zip code not found' END AS status, city, state, temp_f,
       CASE WHEN ok THEN 'City:' || city || chr(13) || chr(10) || 'State:' || state || chr(13) || chr(10)
            || 'Temperature:' || CAST(temp_f AS VARCHAR) || ' F' END AS report
FROM v
"""


FLATTEN_WEATHER_SQL = _flat_sql("weather_obs")

WEATHER_BY_ZIP_SQL = f"""
WITH z AS ({VALIDATE_ZIPS_SQL}),
l AS (SELECT zip, arg_max(body, (observed_at, body)) AS body, max(observed_at) AS observed_at
      FROM weather_obs GROUP BY zip),
w AS ({_flat_sql("l")})
SELECT z.request_id, z.zip,
       CASE WHEN z.status <> 'valid' THEN z.status WHEN w.zip IS NULL THEN 'zip code not found' ELSE w.status END
         AS status,
       CASE WHEN z.status = 'valid' THEN w.city END AS city,
       CASE WHEN z.status = 'valid' THEN w.state END AS state,
       CASE WHEN z.status = 'valid' THEN w.temp_f END AS temp_f,
       CASE WHEN z.status = 'valid' THEN w.report END AS report
FROM z LEFT JOIN w ON z.status = 'valid' AND w.zip = z.zip
"""
