"""Column functions: payload integers, base58, reward parsing, UTC days and weeks."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.base58 import b58encode, with_base58
from ledgerlens.functions.columns import le_int64_at, utc_day, utc_hour, week_start
from ledgerlens.functions.rewards import reward_value, valid_json


def test_little_endian_integers(spark):
    payloads = [bytes.fromhex("01C3A90000000000"), bytes.fromhex("FF" * 8), bytes.fromhex("0000000000000080"),
                bytes.fromhex("01C3A9"), b""]
    df = spark.createDataFrame([(p,) for p in payloads], "data binary")
    got = [r[0] for r in df.select(le_int64_at("data", 0)).collect()]
    assert got == [11_125_505, -1, -(2 ** 63), None, None]


def test_base58_vectors(spark):
    # byte repeated 32 times -> base58 text
    vectors = {
        0: "11111111111111111111111111111111",
        1: "4vJ9JU1bJJE96FWSJKvHsmmFADCg4gpZQff4P3bkLKi",
        2: "8qbHbw2BbbTHBW1sbeqakYXVKRQM8Ne7pLK7m6CVfeR",
        3: "CktRuQ2mttgRGkXJtyksdKHjUdc2C4TgDzyB98oEzy8",
        4: "GgBaCs3NCBuZN12kCJgAW63ydqohFkHEdfdEXBPzLHq",
    }
    for b, text in vectors.items():
        assert b58encode(bytes([b]) * 32) == text
    df = spark.createDataFrame([(bytes([b]) * 32,) for b in vectors] + [(None,)], "k binary")
    got = {bytes(r["k"])[0] if r["k"] else None: r["t"] for r in with_base58(df, "k", "t").collect()}
    assert got == {**vectors, None: None}


# made-up response bodies, several deliberately malformed
BODIES = [
    ('{"rewards": 12.5}', True, 12.5),
    ('{"rewards": "12.5"}', True, 12.5),
    ('{"rewards": " 7 "}', True, 7.0),
    ('{"rewards": "n/a"}', True, None),
    ('{"rewards": null}', True, None),
    ('{"rewards": [1]}', True, None),
    ('{"rewards": {"value": 1}}', True, None),
    ('{"data": {"rewards": 3}}', True, None),
    ('{"rewards": true}', True, None),
    ('{"rewards": 12.5, "x": ', False, None),
    ("<html>503 Service Unavailable</html>", False, None),
    ("null", True, None),
    ("[1, 2]", True, None),
    ("""{"a":"it's","a":1,"rewards":5}""", True, 5.0),
    ("{'rewards': 5}", False, None),
    ('{"rewards": 5} {"rewards": 6}', False, None),
    ("""{"a": 'x"', "a": 1}""", False, None),
]


@pytest.mark.parametrize("body,valid,reward", BODIES)
def test_reward_parsing(spark, body, valid, reward):
    r = spark.createDataFrame([(body,)], "body string").select(valid_json("body"), reward_value("body")).first()
    assert (r[0], r[1]) == (valid, reward)


def test_days_hours_weeks_are_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        ts = datetime(2025, 6, 2, 23, 30, tzinfo=timezone.utc)
        r = spark.createDataFrame([(ts,)], "t timestamp").select(
            utc_day("t"), utc_hour("t").cast("long"), week_start(F.lit(date(2025, 6, 8)))).first()
        assert r[0] == date(2025, 6, 2)
        assert r[1] == int(datetime(2025, 6, 2, 23, tzinfo=timezone.utc).timestamp())
        assert r[2] == date(2025, 6, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
