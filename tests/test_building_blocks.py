"""Generic building blocks on small rows built here, and plan shapes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from portstar.functions import normalize_text
from portstar.operators.keys import row_id
from portstar.operators.relational import (
    distinct_rows,
    enrich_left,
    global_means,
    group_aggregate,
    limit_rows,
    star_join,
)
from portstar.operators.tables import (
    TableSpec,
    append_fill_target,
    append_ignore_extra,
    create_tables,
    insert_columns,
    write_clustered,
)
from portstar.plans.context import Delivery
from portstar.sources.schemas import schema_from_text
from portstar.storage import Warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrich_left_keeps_unmatched_and_repeats_on_duplicate_keys(spark):
    facts = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, v int")
    lookup = spark.createDataFrame([("a", "x"), ("a", "y")], "k string, label string")
    got = sorted(map(tuple, enrich_left(facts, lookup, "k").select("v", "label").collect()), key=str)
    assert got == sorted([(1, "x"), (1, "y"), (2, None), (3, None)], key=str)
    assert "BroadcastHashJoin" in _plan(enrich_left(facts, lookup, "k"))


def test_star_join_inner(spark):
    fact = spark.createDataFrame([(1, 10), (2, 20)], "a int, b int")
    da = spark.createDataFrame([(1,)], "a int")
    db = spark.createDataFrame([(10,), (20,)], "b int")
    assert star_join(fact, [(da, "a"), (db, "b")]).count() == 1


def test_means_groups_distinct_and_limits(spark):
    df = spark.createDataFrame([("x", 1, 2.0), ("x", 3, None), ("y", 5, 4.0), ("y", 5, 4.0)], "g string, n int, d double")
    assert tuple(global_means(df, ["n", "d"]).first()) == (3.5, 10.0 / 3)
    got = {r.g: (r.n, r.d) for r in group_aggregate(df, ["g"], {"n": "sum", "d": "avg"}).collect()}
    assert got == {"x": (4, 2.0), "y": (10, 4.0)}
    assert distinct_rows(df).count() == 3
    assert [r.n for r in limit_rows(df, 2, order_by=[F.desc("n"), "g"]).collect()] == [5, 5]
    assert limit_rows(df, 2).count() == 2


def test_normalize_text(spark):
    df = spark.createDataFrame([("  Alder City ",)], "t string")
    assert df.select(normalize_text("t", "lower", trim=True)).first()[0] == "alder city"
    assert df.select(normalize_text("t", "upper")).first()[0] == "  ALDER CITY "
    with pytest.raises(ValueError):
        normalize_text("t", "title")


def test_row_id_unique(spark):
    ids = [r.id for r in row_id(spark.range(1000).repartition(7), "id").collect()]
    assert len(set(ids)) == 1000


def test_loads_bind_by_name_fill_and_ignore(spark):
    target = TableSpec("t", schema_from_text("a int, b string, c double"))
    src = spark.createDataFrame([("x", 1, True)], "b string, a int, extra boolean")
    assert tuple(insert_columns(src, target).first()) == (1, "x", None)
    assert tuple(append_fill_target(src, target).first()) == (1, "x", None)
    with pytest.raises(ValueError, match="lacks"):
        append_ignore_extra(src, target)
    full = src.withColumn("c", F.lit(2.5))
    assert append_ignore_extra(full, target).columns == ["a", "b", "c"]


def test_create_tables_leaves_existing_tables(spark, scratch):
    wh = Warehouse(spark, scratch)
    spec = TableSpec("t", schema_from_text("a int"))
    assert [r.created for r in create_tables(wh, [spec]).collect()] == [True]
    wh.append("t", spark.createDataFrame([(1,)], "a int"))
    assert [r.created for r in create_tables(wh, [spec]).collect()] == [False]
    assert wh.read("t").count() == 1


def test_clustered_tables_join_without_exchange(spark, scratch):
    left = spark.range(200).select(F.col("id").cast("double").alias("Tourist_id"), (F.col("id") % 7).alias("v"))
    right = spark.range(200).select(F.col("id").cast("double").alias("Tourist_id"))
    a = write_clustered(spark, left, "clu_left", f"{scratch}/l", ["Tourist_id"], 4, ["v"])
    b = write_clustered(spark, right, "clu_right", f"{scratch}/r", ["Tourist_id"], 4)
    plan = _plan(a.join(b, "Tourist_id").hint("merge"))
    assert "Exchange hashpartitioning" not in plan
    assert a.count() == 200


def test_cleaning_plan_is_native_broadcast_and_parallel(spark, sf001):
    d = Delivery(spark, sf001)
    plan = _plan(d.clean_arrivals)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("BroadcastHashJoin") >= 5
    assert "SinglePartition" not in plan
    # the fact's surrogate keys are numbered within hash buckets, not in one global window
    fact_plan = _plan(d.fact)
    assert "row_number() windowspecdefinition(_key_bucket" in fact_plan


def test_filters_and_columns_reach_the_scan(spark, sf001):
    d = Delivery(spark, sf001)
    q = d.feeds.arrivals().where(F.col("i94yr") == 2016.0).select("cicid")
    plan = _plan(q)
    assert "PushedFilters: [IsNotNull(i94yr), EqualTo(i94yr,2016.0)]" in plan
    assert "ReadSchema: struct<cicid:double,i94yr:double>" in plan


@pytest.mark.parametrize(
    "job",
    ["port_monthly_traffic", "top_ports_per_month", "airline_share_by_port", "rolling_7day_port_arrivals", "flag_combinations"],
)
def test_analytics_aggregate_before_shuffle_and_window(spark, sf001, job):
    from portstar.plans import jobs

    plan = _plan(getattr(jobs, job)(spark, sf001))
    assert "partial_count" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    if "Window [" in plan:
        # the window sits above the final aggregation, so it only sees aggregated rows
        assert plan.index("Window [") < plan.index("HashAggregate(keys=")
