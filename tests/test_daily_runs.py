"""Dated deliveries: backfills, repeats, stops and withdrawals against a plain replay.

The deliveries are made up for these tests from a few rows of the feed.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from portstar.operators.dated import RUN_DATE
from portstar.plans import daily_runs, star
from portstar.plans.cleaning import clean_arrivals
from portstar.plans.context import Delivery
from portstar.session import scratch_path
from portstar.storage import Warehouse

DAYS = [dt.date(2017, 7, day) for day in (2, 3, 5, 9)]


@pytest.fixture(scope="module")
def delivery(spark, odd):
    return Delivery(spark, odd)


@pytest.fixture(scope="module")
def feed(spark, delivery):
    """Four deliveries with many re-sent records, some under another arrival date or without one."""
    rows = delivery.feeds.arrivals_daily().where(F.pmod(F.xxhash64("cicid"), F.lit(9)) == 0)
    copies = None
    for i, day in enumerate(DAYS):
        sent = rows.where(F.pmod(F.xxhash64("row_id", F.lit(i)), F.lit(3)) > 0)
        sent = sent.withColumns(
            {
                "row_id": F.col("row_id") * 10 + i,
                RUN_DATE: F.lit(day),
                "entdepa": F.lit(str(i)),
                "gender": F.lit(f"g{i}"),
                "arrdate": F.when(F.col("row_id") % 5 == i, None).otherwise(F.col("arrdate")),
            }
        )
        copies = sent if copies is None else copies.unionByName(sent)
    # A delivery of which no row qualifies.
    at_sea = rows.withColumns({"row_id": F.col("row_id") * 10 + 7, RUN_DATE: F.lit(dt.date(2017, 7, 4)), "i94mode": F.lit(2.0)})
    path = scratch_path(spark, "test-daily-feed")
    copies.unionByName(at_sea).write.parquet(path)
    return spark.read.parquet(path)


def _replay(delivery, feed, without=()):
    """Fact rows by key and travellers by id, one delivery after the other."""
    fact, travellers = {}, {}
    for day in DAYS:
        if day in without:
            continue
        clean = clean_arrivals(feed.where(F.col(RUN_DATE) == F.lit(day)).withColumnRenamed("row_id", "_c0"), delivery.codes)
        for r in star.fact_candidates(clean).collect():
            fact.setdefault((r.Tourist_id, r.arrivedate_id), (*r, day))
        for r in star.dim_tourist(clean).collect():
            travellers.setdefault(r.Tourist_id, (*r, day))
    return set(fact.values()), set(travellers.values())


def _state(runs):
    fact, travellers = runs.fact.read(), runs.travellers.read()
    return set(map(tuple, fact.drop("arrive_id").collect())), set(map(tuple, travellers.collect()))


def _ids(runs):
    return {(r.Tourist_id, r.arrivedate_id, r[RUN_DATE]): r.arrive_id for r in runs.fact.read().collect()}


def _runs(spark, delivery, feed):
    warehouse = Warehouse(spark, scratch_path(spark, "test-daily"))
    return daily_runs.DailyRuns(warehouse, daily_runs.land_deliveries(warehouse, feed), delivery.codes)


def test_backfill_equals_a_replay_whatever_stops_or_repeats(spark, delivery, feed):
    runs = _runs(spark, delivery, feed)
    runs.run(DAYS[0])
    runs._clean(DAYS[1])
    runs._add_travellers(DAYS[1])  # Stopped before its fact rows.
    runs.run(DAYS[0])
    runs.catch_up()
    assert _state(runs) == _replay(delivery, feed)
    ids = _ids(runs)
    assert len(set(ids.values())) == len(ids)
    for earlier, later in zip(DAYS, DAYS[1:]):
        assert max(v for k, v in ids.items() if k[2] == earlier) < min(v for k, v in ids.items() if k[2] == later)
    runs.catch_up()
    assert _ids(runs) == ids


def test_a_run_reads_its_own_delivery_only(spark, delivery, feed):
    runs = _runs(spark, delivery, feed)
    files = runs.delivery(DAYS[1]).inputFiles()
    assert files and all(f"{RUN_DATE}={DAYS[1]}" in name for name in files)


def test_cleaning_a_delivery_sends_no_list_of_its_records(spark, delivery, feed):
    plan = _runs(spark, delivery, feed).clean_delivery(DAYS[1])._jdf.queryExecution().executedPlan().toString()
    assert "LeftSemi" not in plan


def test_cleaning_a_delivery_sends_no_code_list_twice(spark, delivery, feed):
    plan = _runs(spark, delivery, feed).clean_delivery(DAYS[1])._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate(keys=[_code" not in plan


def test_withdrawals_equal_a_backfill_without_those_deliveries(spark, delivery, feed):
    runs = _runs(spark, delivery, feed)
    runs.catch_up()
    gone = []
    for day in (DAYS[0], DAYS[2], DAYS[1]):
        before = _ids(runs)
        runs.withdraw(day)
        gone.append(day)
        assert _state(runs) == _replay(delivery, feed, gone)
        after = _ids(runs)
        assert len(set(after.values())) == len(after)
        assert {k: v for k, v in before.items() if k[2] != day}.items() <= after.items()
        runs.withdraw(day)
        runs.catch_up()
        assert _ids(runs) == after


def test_the_largest_delivery_is_the_earliest_of_the_largest(spark, delivery, feed):
    sizes = {r[RUN_DATE]: r["count"] for r in feed.groupBy(RUN_DATE).count().collect()}
    assert _runs(spark, delivery, feed).largest_delivery() == min(sizes, key=lambda day: (-sizes[day], day))
