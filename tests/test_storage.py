"""Warehouse writes: unfinished versions stay invisible; appends and
partition replacements touch only what they should."""

from __future__ import annotations

from pyspark.sql import functions as F

from portstar.storage import Warehouse, list_children


def test_unfinished_version_is_ignored(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.replace("d", spark.createDataFrame([(1,)], "a int"))
    # a write that stops before its job commit leaves no _SUCCESS marker
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        spark.createDataFrame([(2,), (3,)], "a int").write.parquet(f"{wh.path('d')}/v9999999999999999-partial")
    finally:
        spark.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert [r.a for r in wh.read("d").collect()] == [1]
    wh.replace("d", spark.createDataFrame([(4,)], "a int"))
    assert [r.a for r in wh.read("d").collect()] == [4]


def test_replace_keeps_old_versions_and_append_adds(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.replace("d", spark.createDataFrame([(1,)], "a int"))
    wh.replace("d", spark.createDataFrame([(2,)], "a int"))
    assert len([c for c in list_children(spark, wh.path("d")) if c.startswith("v")]) == 2
    wh.append("d", spark.createDataFrame([(3,)], "a int"))
    assert sorted(r.a for r in wh.read("d").collect()) == [2, 3]


def test_replace_partitions_touches_only_given_partitions(spark, scratch):
    wh = Warehouse(spark, scratch)
    rows = spark.createDataFrame([(2016, 3, "a"), (2016, 4, "b"), (2016, 4, "c")], "y int, m int, v string")
    wh.replace("p", rows, partition_by=["y", "m"])
    wh.replace_partitions("p", spark.createDataFrame([(2016, 4, "z")], "y int, m int, v string"), ["y", "m"])
    got = sorted((r.m, r.v) for r in wh.read("p").collect())
    assert got == [(3, "a"), (4, "z")]
    assert wh.read("p").where(F.col("m") == 3).count() == 1
