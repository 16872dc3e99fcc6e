"""Column expressions on small rows built here, odd ones included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from portstar.functions import (
    calendar_parts,
    epoch_days_to_date,
    extract_keyed_value,
    parse_mmddyyyy,
    split_city_state,
    split_token,
    to_int,
)


def test_split_city_state_label_shapes(spark):
    labels = ["ALDER, CA (X)", "ALDER,TX", "ALDER DC", "ALDER, EAST, MN", "ALDER,", " FIR ,  wa  x"]
    df = spark.createDataFrame([(x,) for x in labels], "label string")
    city, state = split_city_state("label")
    got = [tuple(r) for r in df.select(city, state).collect()]
    assert got == [
        ("alder", "CA"), ("alder", "TX"), ("alder dc", "Nil"), ("alder", "EAST"), ("alder", ""), ("fir", "WA"),
    ]


def test_split_token_missing_is_null(spark):
    df = spark.createDataFrame([("US-PA",), ("US",), (None,)], "r string")
    assert [r[0] for r in df.select(split_token("r", "-", 1)).collect()] == ["PA", None, None]


def test_extract_keyed_value_quotes_and_missing_keys(spark):
    rows = [
        "{'city': 'Port Alder', 'state': 'CA'}",
        "{'town': 'Fir'}",
        "{'city': 'St. Elm'}",
        "{'city': \"O'Birch\"}",
        None,
        "{'city':'  Spaced  '}",
    ]
    df = spark.createDataFrame([(x,) for x in rows], "g string")
    got = [r[0] for r in df.select(extract_keyed_value("g")).collect()]
    assert got == ["Port Alder", "Nil", "St. Elm", "O'Birch", "Nil", "Spaced"]


def test_to_int_truncates_and_tolerates_junk(spark):
    df = spark.createDataFrame([("12.7",), ("n/a",), ("-3.9",), (None,), ("1e3",)], "v string")
    assert [r[0] for r in df.select(to_int("v")).collect()] == [12, None, -3, None, 1000]


def test_epoch_days_floor_and_zero(spark):
    df = spark.createDataFrame([(20545.0,), (20545.9,), (0.0,), (None,)], "d double")
    got = [r[0] for r in df.select(epoch_days_to_date("d")).collect()]
    assert got == [dt.date(2016, 4, 1), dt.date(2016, 4, 1), None, None]


def test_calendar_parts_sunday_zero_iso_week(spark):
    df = spark.createDataFrame([(dt.date(2016, 4, 3),), (dt.date(2016, 1, 1),)], "d date")
    parts = calendar_parts("d")
    got = [r.asDict() for r in df.select(*[v.alias(k) for k, v in parts.items()]).collect()]
    assert got[0]["weekday"] == 0 and got[0]["week"] == 13
    assert got[1]["year"] == 2016 and got[1]["week"] == 53


def test_parse_mmddyyyy_strict(spark):
    df = spark.createDataFrame([("04302016",), ("02302016",), ("D/S",), ("4302016",), (None,)], "t string")
    got = [r[0] for r in df.select(parse_mmddyyyy("t")).collect()]
    assert got == [dt.date(2016, 4, 30), None, None, None, None]


def test_functions_stay_native(spark):
    df = spark.createDataFrame([("ALDER, CA",)], "label string")
    city, state = split_city_state("label")
    plan = df.select(city, state, extract_keyed_value(F.col("label")))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
