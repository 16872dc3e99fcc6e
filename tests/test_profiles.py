"""Profiles by delivery against exact counts, and deliveries profiled one after the other."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from portstar.operators.dated import RUN_DATE
from portstar.plans import profiles
from portstar.plans.context import Delivery
from portstar.session import scratch_path
from portstar.storage import Warehouse


def test_profiles_grow_and_stay_near_exact_counts(spark, odd):
    feed = Delivery(spark, odd).feeds.arrivals_daily()
    wh = Warehouse(spark, scratch_path(spark, "test-profiles"))
    half = feed.where(F.col(RUN_DATE) < "2017-07-20")
    profiles.update_profiles(wh, half)
    # The first deliveries are gone; only what they added is left.
    profiles.update_profiles(wh, feed.where(F.col(RUN_DATE) >= "2017-07-20"))
    found = profiles.update_profiles(wh, feed).collect()
    rows = feed.toPandas()
    days = sorted(rows[RUN_DATE].unique())
    assert len(found) == 28 * len(days)
    for day in (days[0], days[len(days) // 2], days[-1]):
        until = rows[rows[RUN_DATE] <= day]
        for r in (r for r in found if r[RUN_DATE] == day):
            column = until[r.column_name]
            assert (r.row_count, r.null_count) == (len(until), column.isna().sum())
            assert abs(r.approx_distinct - column.nunique()) <= 0.1 * column.nunique()


def test_drift_equals_shares_compared_value_by_value(spark, odd):
    feed = Delivery(spark, odd).feeds.arrivals_daily()
    rows = feed.select(RUN_DATE, *profiles.DRIFT_COLUMNS).collect()
    days = sorted({r[RUN_DATE] for r in rows})
    found = {(r[RUN_DATE], r.column_name): tuple(r)[2:] for r in profiles.delivery_drift(feed).collect()}
    assert len(found) == (len(days) - 1) * len(profiles.DRIFT_COLUMNS)
    for (day, column), (delivered, earlier, unseen, drift) in found.items():
        now = Counter(r[column] for r in rows if r[RUN_DATE] == day)
        past = Counter(r[column] for r in rows if r[RUN_DATE] < day)
        assert (delivered, earlier) == (now.total(), past.total())
        assert unseen == sum(n for value, n in now.items() if value not in past)
        expected = sum(abs(now[v] / now.total() - past[v] / past.total()) for v in now | past) / 2
        assert abs(drift - expected) < 1e-9
