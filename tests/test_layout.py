"""Tables keep their declared layout through loads, and their join needs no shuffle."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from portstar.operators.cleaning import gather_first_by_unique_order
from portstar.operators.tables import create_tables, layout_bucket, load_replace, read_laid_out, read_table, spec
from portstar.plans import cleaning, jobs, refresh, star
from portstar.plans.context import Delivery
from portstar.session import scratch_path
from portstar.sources import schemas
from portstar.storage import Warehouse


def _exchanges(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange")


def test_the_join_needs_no_exchange_after_two_loads(spark, odd):
    d = Delivery(spark, odd)
    joined = jobs.keep_star_layout(spark, odd)
    assert _exchanges(joined) == 0
    keys = joined.select("Tourist_id", "arrivedate_id")
    expected = jobs.append_redelivery_to_fact(spark, odd).select("Tourist_id", "arrivedate_id")
    assert sorted(map(str, keys.collect())) == sorted(map(str, expected.collect()))
    first = {r.Tourist_id: r.gender for r in d.dim_tourist.collect()}
    later = {r.Tourist_id: r.gender for r in star.dim_tourist(d.clean_arrivals_later).collect()}
    assert all(r.gender == first.get(r.Tourist_id, later.get(r.Tourist_id)) for r in joined.collect())


def test_appends_leave_files_alone_and_sort_by_date(spark, odd):
    d = Delivery(spark, odd)
    wh = Warehouse(spark, scratch_path(spark, "test-layout"))
    before = set(refresh.load_fact(wh, d.clean_arrivals).inputFiles())
    after = refresh.load_fact(wh, d.clean_arrivals_later)
    assert before < set(after.inputFiles())
    for name in after.inputFiles():
        dates = [r[0] or "" for r in spark.read.parquet(name).select("arrivedate_id").collect()]
        assert dates == sorted(dates)
    # Another session knows nothing of the tables declared here.
    other = Warehouse(spark.newSession(), wh.root)
    assert read_table(other, spec("fact_arrival")).count() == after.count()
    replaced = load_replace(wh, after.where(F.col("AddressTo") == "Nil"), spec("fact_arrival"))
    assert 0 < replaced.count() < after.count()


def test_clean_arrivals_move_once_to_their_month(spark, odd):
    d = Delivery(spark, odd)
    gathered = d.clean_arrivals_by_month
    plan = gathered._jdf.queryExecution().executedPlan().toString()
    assert "LeftSemi" not in plan and "rebalance" not in plan.lower()
    assert sorted(map(str, gathered.collect())) == sorted(map(str, d.clean_arrivals.collect()))


def test_clean_arrivals_move_with_codes_instead_of_labels(spark, odd):
    plan = Delivery(spark, odd).clean_arrivals_by_month._jdf.queryExecution().optimizedPlan().toString().splitlines()
    depth = [len(line) - len(line.lstrip(" :+-")) for line in plan]
    moved = next(i for i, line in enumerate(plan) if "RepartitionByExpression" in line)
    below = next((i for i in range(moved + 1, len(plan)) if depth[i] <= depth[moved]), len(plan))
    assert below > moved + 10
    assert not [line for line in plan[moved:below] if "i94citizenship" in line or "i94resident" in line or "_port_label" in line]


def test_an_unknown_code_on_a_repeated_record_fails_the_cleaning(spark, odd):
    d = Delivery(spark, odd)
    raw = d.feeds.arrivals().where("i94mode = 1 and i94bir >= 0 and cicid is not null").orderBy("_c0").limit(1)
    # A second row of the record, with a port code made up for this test.
    copy = raw.withColumn("_c0", F.col("_c0") + 1e9).withColumn("i94port", F.lit("?!?"))
    with pytest.raises(Exception, match=r"unknown code in i94port: \?!\?"):
        cleaning.clean_arrivals_by_month(raw.unionByName(copy), d.codes).collect()


def test_the_first_row_of_each_key_survives_the_gathering(spark):
    rows = spark.createDataFrame(
        [(1.0, "a", 1), (5.0, "b", 1), (3.0, "b", 2), (4.0, None, 1), (2.0, None, None), (None, "c", 1)],
        "n double, k string, month int",
    )
    kept = gather_first_by_unique_order(rows.withColumn("text", F.lit("x")), rows, ["k"], "n", ["month"])
    assert set(map(tuple, kept.collect())) == {
        (1.0, "a", 1, "x"), (3.0, "b", 2, "x"), (2.0, None, None, "x"),
    }


def test_new_fact_rows_lie_in_the_buckets_of_their_table(spark, odd):
    wh = Warehouse(spark, scratch_path(spark, "test-buckets"))
    target = spec("fact_arrival")
    create_tables(wh, [target])
    bucket = layout_bucket(wh, target)
    rows = star.fact_arrival(Delivery(spark, odd).clean_arrivals, None, bucket)
    tasks = rows.select(bucket.alias("bucket"), F.spark_partition_id().alias("task")).distinct().collect()
    assert len(tasks) == len({r.bucket for r in tasks}) > 1
    written = refresh.load_fact(wh, Delivery(spark, odd).clean_arrivals)
    found = written.select(bucket.alias("bucket"), F.input_file_name().alias("file")).distinct().collect()
    # The number after the last underscore of a file's name is its bucket; each has one file.
    assert len(found) == len({r.bucket for r in found})
    assert all(int(r.file.rsplit("_", 1)[1].split(".")[0]) == r.bucket for r in found)
    ids = sorted(r.arrive_id for r in written.collect())
    assert ids == list(range(len(ids)))


def test_details_match_each_key_alone(spark, odd):
    wh = jobs._refreshed(spark, odd)
    tables = {n: read_table(wh, spec(n)).collect() for n in refresh.STAR_ORDER}
    tourist = {r.Tourist_id: r for r in tables["dim_tourist"]}
    date = {r.arrivedate_id: r for r in tables["dim_date"]}
    airport = {r.portOfEntryCity: r for r in tables["dim_airport"]}
    state = {}
    for r in tables["dim_state"]:
        held = state.get(r.AddressTo)
        if held is None or held.State is None or (r.State is not None and r.State.encode() < held.State.encode()):
            state[r.AddressTo] = r

    def get(row, name):
        return None if row is None else row[name]

    rows = jobs.arrival_detail_mart(spark, odd).collect()
    assert len(rows) == len(tables["fact_arrival"])
    for r in rows:
        found = (r.airline, r.month, r.weekday, r.State, r.ForeignBorn, r.airport_name, r.ElevationFt)
        day, place, port = date.get(r.arrivedate_id), state.get(r.AddressTo), airport.get(r.portOfEntryCity)
        assert found == (
            get(tourist.get(r.Tourist_id), "airline"), get(day, "month"), get(day, "weekday"), get(place, "State"),
            get(place, "ForeignBorn"), get(port, "name"), get(port, "ElevationFt"),
        )


def test_an_upsert_leaves_whole_fact_rows_where_they_lie(spark):
    def arrivals(*rows):
        names = schemas.CLEAN_ARRIVALS.fieldNames()
        filled = [dict(zip(("cicid", "arrivedate", "entdepa"), row)) for row in rows]
        return spark.createDataFrame([tuple(row.get(n) for n in names) for row in filled], schemas.CLEAN_ARRIVALS)

    day, next_day = dt.date(2016, 4, 1), dt.date(2016, 4, 2)
    wh = Warehouse(spark, scratch_path(spark, "test-upsert"))
    refresh.load_fact(wh, arrivals((1.0, day, "a"), (2.0, None, "a"), (None, day, "a"), (3.0, day, "a")))
    later = arrivals((1.0, next_day, "b"), (2.0, None, "b"), (None, day, "b"))
    merged = refresh.upsert_fact(read_laid_out(wh, spec("fact_arrival")), later)
    assert {(r.Tourist_id, r.arrivedate_id is None, r.arrivalFlag) for r in merged.collect()} == {
        (1.0, False, "a"), (1.0, False, "b"), (2.0, True, "b"), (None, False, "b"), (3.0, False, "a"),
    }
    assert merged.count() == 5
    assert "SortMergeJoin [_layout_key" in merged._jdf.queryExecution().executedPlan().toString()
