"""Jobs without reference SQL, checked against brute-force pandas versions,
stated accuracy bounds, or held-out accuracy."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from portstar.plans import jobs
from portstar.plans.context import Delivery


def test_daily_port_anomalies_brute_force(spark, sf01):
    clean = Delivery(spark, sf01).clean_arrivals.select("i94PortOfEntryCity", "arrivedate").toPandas().dropna()
    days = pd.date_range(clean.arrivedate.min(), clean.arrivedate.max()).date
    counts = clean.groupby(["i94PortOfEntryCity", "arrivedate"]).size()
    want = set()
    for port, per_day in counts.groupby(level=0):
        series = per_day.droplevel(0).reindex(days, fill_value=0)
        limit = series.mean() + 3 * series.std(ddof=0)
        want |= {(port, d) for d, n in series.items() if n > limit}
    got = {(r.port_city, r.day) for r in jobs.daily_port_anomalies(spark, sf01).collect()}
    assert got == want


def test_gap_fill_interpolates_between_valued_months(spark, odd):
    raw = Delivery(spark, odd).feeds.temperature().toPandas()
    got = jobs.temperature_gap_fill(spark, odd).toPandas()
    raw = raw.dropna(subset=["AverageTemperature"])
    raw["month"] = pd.to_datetime(raw.dt).dt.to_period("M")
    for (country, state), grp in raw.groupby(["Country", "State"]):
        values = grp.groupby("month").AverageTemperature.mean()
        full = values.reindex(pd.period_range(values.index.min(), values.index.max(), freq="M"))
        expected = full.interpolate(method="linear").to_numpy()
        mine = got[(got.Country == country) & (got.State == state)].sort_values("month")
        assert len(mine) == len(full)
        assert np.allclose(mine.temperature.to_numpy(), expected)
        assert (mine.filled.to_numpy() == full.isna().to_numpy()).all()


def test_stay_quantiles_within_rank_tolerance(spark, sf01):
    clean = Delivery(spark, sf01).clean_arrivals.select("Visa", "arrivedate", "departdate").toPandas().dropna()
    clean = clean[clean.departdate >= clean.arrivedate]
    clean["stay"] = (pd.to_datetime(clean.departdate) - pd.to_datetime(clean.arrivedate)).dt.days
    for r in jobs.approx_stay_quantiles(spark, sf01).collect():
        stays = np.sort(clean[clean.Visa == r.Visa].stay.to_numpy())
        assert r.stays == len(stays)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = stays[max(0, math.ceil((q - 0.01) * len(stays)) - 1)]
            hi = stays[min(len(stays) - 1, math.ceil((q + 0.01) * len(stays)) - 1)]
            assert lo <= est <= hi


def test_heavy_hitters_and_sample_bounds(spark, sf01):
    clean = Delivery(spark, sf01).clean_arrivals.select("cicid", "i94PortOfEntryCity").toPandas()
    counts = clean.i94PortOfEntryCity.value_counts()
    n = len(clean)
    got = {r.port_city: r.arrivals_estimate for r in jobs.heavy_hitter_ports(spark, sf01).collect()}
    assert set(counts[counts >= 0.01 * n].index) <= set(got)
    assert all(counts[p] >= 0.005 * n and abs(v - counts[p]) <= 0.001 * n for p, v in got.items())
    sample = jobs.stratified_arrival_sample(spark, sf01).toPandas()
    assert sample.cicid.is_unique
    per_port = sample.port_city.value_counts()
    for port, total in counts.items():
        k = per_port.get(port, 0)
        assert abs(k - 0.01 * total) <= 3 * math.sqrt(0.0099 * total) + 1


def test_extended_stay_model_held_out_auc(spark, sf01):
    scored = jobs.extended_stay_model(spark, sf01).toPandas()
    pos, neg = scored[scored.label == 1].score.to_numpy(), scored[scored.label == 0].score.to_numpy()
    ranks = pd.Series(np.concatenate([pos, neg])).rank().to_numpy()
    auc = (ranks[: len(pos)].sum() - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg))
    assert auc >= 0.65


def test_approx_distinct_within_ten_percent(spark, sf01):
    clean = Delivery(spark, sf01).clean_arrivals.select("i94PortOfEntryCity", "arrivedate", "admnum").toPandas()
    clean = clean.dropna(subset=["arrivedate"])
    clean["year"] = pd.to_datetime(clean.arrivedate).dt.year
    clean["month"] = pd.to_datetime(clean.arrivedate).dt.month
    exact = clean.groupby(["i94PortOfEntryCity", "year", "month"]).admnum.nunique()
    for r in jobs.approx_distinct_admissions_by_port(spark, sf01).collect():
        true = exact[(r.port_city, r.year, r.month)]
        assert abs(r.approx_admissions - true) <= 0.1 * true


def test_flow_rank_matches_linear_solve(spark, sf001):
    clean = Delivery(spark, sf001).clean_arrivals.select("i94PortOfEntryCity", "i94AddressTo").toPandas()
    pairs = clean.groupby(["i94PortOfEntryCity", "i94AddressTo"]).size()
    nodes = [("port", p) for p in sorted(set(clean.i94PortOfEntryCity))] + [
        ("state", s) for s in sorted(set(clean.i94AddressTo))
    ]
    index = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    weights = np.zeros((n, n))
    for (p, s), w in pairs.items():
        weights[index[("port", p)], index[("state", s)]] = w
        weights[index[("state", s)], index[("port", p)]] = w
    transition = weights / weights.sum(axis=1, keepdims=True)
    # r = 0.15/n + 0.85 * transition^T r, solved exactly
    rank = np.linalg.solve(np.eye(n) - 0.85 * transition.T, np.full(n, 0.15 / n))
    got = {(r.node_type, r.node): r.rank for r in jobs.port_state_flow_rank(spark, sf001).collect()}
    assert len(got) == n
    assert abs(sum(got.values()) - 1) < 1e-6
    assert max(abs(got[v] - rank[i]) for v, i in index.items()) < 1e-8


def test_volume_forecast_follows_trend_and_season_of_all_months(spark, sf01):
    clean = Delivery(spark, sf01).clean_arrivals.select("i94PortOfEntryCity", "arrivedate").toPandas().dropna()
    month = pd.to_datetime(clean.arrivedate).dt.year * 12 + pd.to_datetime(clean.arrivedate).dt.month - 1
    last = int(month.max())
    window = np.arange(int(month.min()), last + 1)
    same_name = (last + 1 - window) % 12 == 0
    assert len(window) > 12 and same_name.any()
    got = {r.port_city: r for r in jobs.arrival_volume_forecast(spark, sf01).collect()}
    counts = clean.assign(m=month).groupby(["i94PortOfEntryCity", "m"]).size()
    assert set(got) == set(clean.i94PortOfEntryCity)
    for port in list(got)[:40]:
        y = np.array([counts.get((port, m), 0) for m in window], dtype=float)
        slope, intercept = np.polyfit(window, y, 1)
        season = y[same_name].mean() - (intercept + slope * window[same_name].mean())
        want = max(intercept + slope * (last + 1) + season, 0.0)
        assert abs(got[port].forecast_arrivals - want) < 1e-6 * max(1.0, abs(want))
        assert got[port].last_month_arrivals == y[-1]
        assert (got[port].forecast_year, got[port].forecast_month) == ((last + 1) // 12, (last + 1) % 12 + 1)


def test_segments_cover_every_arrival(spark, sf01):
    seg = jobs.traveller_segments(spark, sf01).toPandas()
    total = Delivery(spark, sf01).clean_arrivals.count()
    assert seg.arrivals.sum() == total
    assert abs(seg.share.sum() - 1) < 1e-9
    assert not seg.duplicated(["age_band", "stay_band", "Visa", "origin"]).any()


def test_sample_is_repeatable(spark, sf01):
    a = sorted(r.cicid for r in jobs.stratified_arrival_sample(spark, sf01).collect())
    b = sorted(r.cicid for r in jobs.stratified_arrival_sample(spark, sf01).collect())
    assert a == b and len(a) > 0


def test_climate_clusters_one_row_per_state(spark, odd):
    got = jobs.climate_clusters(spark, odd).toPandas()
    states = Delivery(spark, odd).clean_temperature.select("state").distinct().count()
    assert len(got) == states and got.state.is_unique
    assert got.warmest_month.between(1, 12).all()
