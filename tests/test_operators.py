"""Table-level operators on small rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from portstar.operators.cleaning import decode_codes, dedupe_by_key, impute_mean, strip_agg_names
from portstar.operators.keys import identity_key


def test_impute_mean_uses_complete_rows_only_and_truncates(spark):
    df = spark.createDataFrame([(10, 1), (13, 1), (100, None), (None, 1)], "a int, b int")
    got = [r.a for r in impute_mean(df, ["a"]).orderBy(F.col("b").asc_nulls_last(), "a").collect()]
    assert sorted(got) == [10, 11, 13, 100]


def test_impute_mean_without_complete_rows_keeps_nulls(spark):
    df = spark.createDataFrame([(None, 1), (2, None)], "a int, b int")
    got = {(r.a, r.b) for r in impute_mean(df, ["a", "b"]).collect()}
    assert got == {(None, 1), (2, None)}


def test_identity_key_dense_and_continuing(spark):
    first = identity_key(spark.createDataFrame([("x",), ("y",), ("z",)], "k string"), "id", ["k"], buckets=2)
    assert sorted(r.id for r in first.collect()) == [0, 1, 2]
    more = identity_key(spark.createDataFrame([("p",), ("q",)], "k string"), "id", ["k"], start=first.select(F.max("id") + 1).scalar(), buckets=3)
    assert sorted(r.id for r in more.collect()) == [3, 4]


def test_identity_key_many_rows_many_buckets(spark):
    df = spark.range(5000).select(F.col("id").cast("string").alias("k"))
    ids = [r.id for r in identity_key(df, "id", ["k"], buckets=7).collect()]
    assert sorted(ids) == list(range(5000))


def test_dedupe_keeps_first_by_order(spark):
    df = spark.createDataFrame([(1, 5.0, "b"), (1, 2.0, "a"), (2, 1.0, "c"), (2, 1.5, "d")], "k int, o double, v string")
    got = sorted((r.k, r.v) for r in dedupe_by_key(df, ["k"], ["o"]).collect())
    assert got == [(1, "a"), (2, "c")]


def test_code_lists_are_sent_under_whole_numbers(spark):
    rows = spark.createDataFrame([(-0.0, "a "), (7.0, "a"), (7.5, None), (None, "b")], "m double, p string")
    numbers = spark.createDataFrame([(0, "zero"), (7, "seven")], "code int, label string")
    texts = spark.createDataFrame([("a", "A"), ("b", "B")], "code string, label string")
    decoded = decode_codes(decode_codes(rows, "m", numbers, "n", "null"), "p", texts, "t", "null")
    assert {(r.n, r.t) for r in decoded.collect()} == {("zero", None), ("seven", "A"), (None, None), (None, "B")}
    plan = decoded._jdf.queryExecution().executedPlan().toString()
    sent = [line for line in plan.splitlines() if "BroadcastExchange" in line]
    assert sent and all("HashedRelationBroadcastMode(List(xxhash64(" in line for line in sent)


def test_decode_codes_by_value_and_unknown_fails(spark):
    codes = spark.createDataFrame([(1, "Air"), (2, "Sea")], "code int, label string")
    df = spark.createDataFrame([(1.0,), (2.0,)], "m double")
    assert sorted(r.l for r in decode_codes(df, "m", codes, "l").collect()) == ["Air", "Sea"]
    bad = spark.createDataFrame([(7.0,)], "m double")
    with pytest.raises(Exception, match="unknown code in m: 7.0"):
        decode_codes(bad, "m", codes, "l").collect()
    assert decode_codes(bad, "m", codes, "l", on_missing="null").first().l is None


def test_strip_agg_names_and_collision(spark):
    df = spark.createDataFrame([(1, 2.0, 3)], "`sum(x)` int, `avg(y)` double, z int")
    assert strip_agg_names(df).columns == ["x", "y", "z"]
    with pytest.raises(ValueError):
        strip_agg_names(spark.createDataFrame([(1, 2)], "`sum(x)` int, x int"))
