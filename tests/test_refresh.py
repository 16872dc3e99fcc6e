"""The scheduled refresh, reruns and second deliveries on the smallest delivery."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from portstar.operators.tables import read_table, spec
from portstar.plans import jobs, refresh, star
from portstar.plans.context import Delivery
from portstar.session import checkpoint_root, scratch_path
from portstar.storage import Warehouse, list_children


def _report(df):
    return {r.table_name: (r.row_count, r.passed) for r in df.collect()}


def test_refresh_passes_and_rerun_adds_no_fact_rows(spark, sf001):
    wh = Warehouse(spark, scratch_path(spark, "test-refresh"))
    first = _report(refresh.StarRefresh(spark, sf001, wh, run_id="a").run())
    assert all(passed for _, passed in first.values())
    second = _report(refresh.StarRefresh(spark, sf001, wh, run_id="b").run())
    assert second == first
    fact = read_table(wh, spec("fact_arrival"))
    assert fact.count() == fact.select("Tourist_id", "arrivedate_id").distinct().count()
    assert fact.select("arrive_id").distinct().count() == fact.count()


def test_rerun_after_stop_equals_single_run(spark, sf001):
    assert _report(jobs.rerun_after_stop(spark, sf001)) == _report(jobs.daily_star_refresh(spark, sf001))


def test_quarantine_stores_no_copy_of_the_raw_feed(spark, sf001):
    root = checkpoint_root(spark)
    before = set(list_children(spark, root))
    jobs.quarantine_bad_arrivals(spark, sf001)
    made = [name for name in list_children(spark, root) if name.startswith("quarantine-") and name not in before]
    assert [list_children(spark, f"{root}/{name}") for name in made] == [["clean_arrivals", "quarantined_arrivals"]]


def test_star_has_unique_keys_and_no_orphans(spark, sf001):
    rows = {(r.table_name, r.check): r.value for r in jobs.star_quality_report(spark, sf001).collect()}
    assert all(v == 0 for (t, c), v in rows.items() if c == "duplicate_keys" or c.startswith("orphans:"))


def test_upsert_matches_brute_force(spark, sf001):
    d = Delivery(spark, sf001)
    got = jobs.upsert_fact_from_redelivery(spark, sf001).toPandas()
    first = star.fact_candidates(d.clean_arrivals).toPandas()
    later = star.fact_candidates(d.clean_arrivals_later).toPandas()
    key = ["Tourist_id", "arrivedate_id"]
    # brute force: later rows win per key, first-delivery rows remain otherwise
    merged = pd.concat([later, first]).drop_duplicates(subset=key, keep="first")
    cols = [c for c in first.columns]
    norm = lambda df: sorted(map(str, df[cols].astype(str).itertuples(index=False)))
    assert norm(got) == norm(merged)
    assert got["arrive_id"].is_unique


def test_append_redelivery_keeps_first_values(spark, sf001):
    d = Delivery(spark, sf001)
    got = jobs.append_redelivery_to_fact(spark, sf001)
    first_keys = star.fact_candidates(d.clean_arrivals).select("Tourist_id", "arrivedate_id")
    later_new = star.fact_candidates(d.clean_arrivals_later).join(first_keys, ["Tourist_id", "arrivedate_id"], "left_anti")
    assert got.count() == first_keys.count() + later_new.count()
    assert got.select("arrive_id").distinct().count() == got.count()


def test_reload_month_replaces_only_that_partition(spark, sf001):
    d = Delivery(spark, sf001)
    got = jobs.reload_arrival_month(spark, sf001, 2016, 4)
    want = d.clean_arrivals.where((F.col("i94year") == 2016) & (F.col("i94month") == 4))
    assert got.count() == want.count() > 0


def test_new_dimension_members_only_grow(spark, sf001):
    rows = {r.dimension: r for r in jobs.append_new_dimension_members(spark, sf001).collect()}
    for r in rows.values():
        assert r.rows_after == r.rows_before + r.rows_added
    assert rows["dim_tourist"].rows_added > 0


def test_star_views_answer_the_month_query_in_sql(spark, sf001):
    from portstar.operators.tables import STAR_TABLES, register_views

    wh = Warehouse(spark, scratch_path(spark, "test-views"))
    refresh.StarRefresh(spark, sf001, wh).run()
    assert set(register_views(wh, STAR_TABLES)) == {s.name for s in STAR_TABLES}
    sql = """
        SELECT f.Tourist_id, f.arrivedate_id, f.departdate, f.arrivalFlag, f.departureFlag, f.updateFlag, f.matchFlag
        FROM fact_arrival f
        JOIN dim_tourist t ON f.Tourist_id = t.Tourist_id
        JOIN dim_date d ON f.arrivedate_id = d.arrivedate_id
        WHERE d.year = 2016 AND d.month = 4 AND CAST(f.arrivedate_id AS DATE) < f.departdate
        ORDER BY f.Tourist_id LIMIT 10
    """
    assert [tuple(r) for r in spark.sql(sql).collect()] == [tuple(r) for r in jobs.arrivals_in_month(spark, sf001).collect()]


def test_resume_after_a_partial_fact_append(spark, sf001):
    wh = Warehouse(spark, scratch_path(spark, "test-partial"))
    run = refresh.StarRefresh(spark, sf001, wh, run_id="stopped")
    run.run(until="load_dimensions")
    # a stop during the fact append: some new rows were committed, the step was not marked done
    fact_spec = spec("fact_arrival")
    wh.create_empty(fact_spec.name, fact_spec.schema)
    staged = read_table(wh, spec("staging_immigration"))
    partial = star.fact_arrival(staged.where(F.col("cicid") % 2 == 0))
    wh.append(fact_spec.name, partial)
    report = _report(refresh.StarRefresh(spark, sf001, wh, run_id="stopped").run())
    fact = read_table(wh, fact_spec)
    assert report["fact_arrival"][0] == staged.count() == fact.count()
    assert fact.select("Tourist_id", "arrivedate_id").distinct().count() == fact.count()
    assert fact.select("arrive_id").distinct().count() == fact.count()
