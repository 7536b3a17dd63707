import datetime as dt
import json

from eventlens.operators import enrich as ops


def test_zip_rules(spark):
    cases = {"98004": "valid", "00501": "valid", "99950": "valid", "+1234": "valid", "９８００４": "valid",
             "00500": "zip code not found", "99951": "zip code not found", "123456": "zip code not found",
             "12": "zip code not found", "501": "invalid zip code format", "abcde": "invalid zip code format",
             "": "invalid zip code format", " 98001": "invalid zip code format", "98001 ": "invalid zip code format",
             "1e4": "invalid zip code format", "0x1F": "invalid zip code format", "-0501": "zip code not found",
             "99999999999": "invalid zip code format", None: "invalid zip code format"}
    df = spark.createDataFrame([(i, z) for i, z in enumerate(cases)], "request_id long, zip string")
    got = {r.zip: r.status for r in ops.validate_zips(df).collect()}
    assert got == cases


def obs_df(spark, rows):
    return spark.createDataFrame(rows, "zip string, observed_at timestamp, body string")


def body(city, state, temp):
    return json.dumps({"current_observation": {"observation_location": {"city": city, "state": state},
                                               "temp_f": temp, "station_id": "K1"}})


def test_flatten_and_report(spark):
    t = dt.datetime(2024, 3, 1)
    rows = [("98004", t, body("Bellevue - Downtown Park, Bellevue", "Washington", 35.3)),
            ("1", t, body("X", "Y", 7)), ("2", t, '{"response": {"error": {"type": "x"}}}'),
            ("3", t, body("X", "Y", None)), ("4", t, body("X", "Y", 1.5)[:40])]
    got = {r.zip: r for r in ops.flatten_weather(obs_df(spark, rows)).collect()}
    assert got["98004"].report == ("City:Bellevue - Downtown Park, Bellevue\r\nState:Washington\r\n"
                                   "Temperature:35.3 F")
    assert got["1"].report.endswith("Temperature:7.0 F")
    assert [got[z].status for z in "234"] == ["zip code not found"] * 3


def test_latest_observation_decides(spark):
    t = dt.datetime(2024, 3, 1)
    obs = obs_df(spark, [("98004", t, body("Old", "S", 1.0)),
                         ("98004", t + dt.timedelta(hours=1), '{"error": true}'),
                         ("98005", t, body("A", "S", 1.0)), ("98005", t, body("B", "S", 2.0))])
    req = spark.createDataFrame([(1, "98004"), (2, "98005"), (3, "98006"), (4, "501"), (5, "98005")],
                                "request_id long, zip string")
    got = {r.request_id: (r.status, r.city) for r in ops.weather_by_zip(req, obs).collect()}
    assert got == {1: ("zip code not found", None), 2: ("ok", "B"), 3: ("zip code not found", None),
                   4: ("invalid zip code format", None), 5: ("ok", "B")}
