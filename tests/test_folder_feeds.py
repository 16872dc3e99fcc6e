"""Registered jobs on feeds stored as folders, and on batches that leave a partition empty."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from portstar.plans import cleaning, jobs, refresh, sketches
from portstar.plans.context import Delivery
from portstar.storage import Warehouse

STREAM_JOBS = [
    jobs.stream_clean_arrivals,
    jobs.stream_dedupe_arrivals,
    jobs.stream_port_daily_counts,
    jobs.stream_rejected_counts,
    jobs.stream_upsert_fact,
]


def _rows(df):
    # Generated ids depend on the order of arrival.
    return sorted(map(str, df.drop("arrive_id").collect()))


@pytest.fixture(scope="module")
def folder_delivery(spark, sf001, tmp_path_factory):
    """The same delivery with both arrival feeds as folders of several files."""
    root = tmp_path_factory.mktemp("delivery")
    for name in os.listdir(sf001):
        if name.startswith("arrival_feed"):
            spark.read.parquet(f"{sf001}/{name}").repartition(3).write.parquet(f"{root}/{name}")
        else:
            os.symlink(f"{sf001}/{name}", f"{root}/{name}")
    return str(root)


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_stream_jobs_read_folders_like_files(spark, sf001, folder_delivery, job):
    expected = _rows(job(spark, sf001))
    assert expected and _rows(job(spark, folder_delivery)) == expected


def test_reloading_a_month_without_rows_empties_it(spark, sf001, scratch):
    delivery = Delivery(spark, sf001)
    raw = spark.read.parquet(f"{sf001}/arrival_feed.parquet")
    warehouse = Warehouse(spark, scratch)
    warehouse.replace("clean_arrivals", delivery.clean_arrivals, cleaning.ARRIVAL_PARTITIONS)
    before = warehouse.read("clean_arrivals")
    year, month, n = before.groupBy("i94year", "i94month").count().orderBy("i94year", "i94month").first()
    total = before.count()
    left = refresh.reload_arrival_month(warehouse, raw.where("false"), delivery.codes, year, month)
    assert n and left.count() == 0
    assert warehouse.read("clean_arrivals").count() == total - n


@pytest.mark.parametrize("seed", [1, 17, 99])
def test_sample_keeps_every_port_near_its_share(spark, sf01, seed):
    clean = Delivery(spark, sf01).clean_arrivals
    counts = clean.groupBy(F.col("i94PortOfEntryCity").alias("port_city")).agg(F.count("*").alias("n"))
    sampled = sketches.stratified_arrival_sample(clean, seed=seed).groupBy("port_city").agg(F.count("*").alias("k"))
    rows = counts.join(sampled, "port_city", "left").fillna(0, ["k"]).collect()
    assert all(abs(r.k - 0.01 * r.n) <= 3 * (0.0099 * r.n) ** 0.5 + 1 for r in rows)
