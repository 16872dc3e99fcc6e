"""A record id carried by a third of all rows: results stay exact and the
plans reduce the hot key before it is shuffled."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from portstar.plans import audits, cleaning
from portstar.plans.context import Delivery


@pytest.fixture(scope="module")
def hot_feed(spark, sf001):
    # made-up skew for the test: every third row is re-keyed to one record id
    feed = Delivery(spark, sf001).feeds.arrivals()
    return feed.withColumn("cicid", F.when(F.col("_c0") % 3 == 0, F.lit(-1.0)).otherwise(F.col("cicid")))


def test_hot_key_dedupe_is_exact(spark, sf001, hot_feed):
    d = Delivery(spark, sf001)
    got = cleaning.clean_arrivals_with_c0(hot_feed, d.codes).toPandas()
    raw = cleaning.qualify_arrivals(hot_feed, d.codes).select("cicid", "_c0").toPandas()
    want = raw.groupby("cicid")._c0.min()
    assert got.cicid.is_unique
    assert dict(zip(got.cicid, got._c0)) == want.to_dict()


def test_hot_key_is_pre_aggregated_before_the_shuffle(spark, sf001, hot_feed):
    d = Delivery(spark, sf001)
    plan = cleaning.clean_arrivals_with_c0(hot_feed, d.codes)._jdf.queryExecution().executedPlan().toString()
    assert "partial_min(_c0" in plan
    assert "Window" not in plan


def test_hot_key_repeated_records_counted_exactly(spark, sf001, hot_feed):
    d = Delivery(spark, sf001)
    flags = audits.validation_flags(hot_feed, d.codes)
    repeated = flags.where("repeated_record").count()
    pdf = hot_feed.select("cicid").toPandas()
    assert repeated == len(pdf.dropna()) - pdf.cicid.nunique()
