"""One entry point per job: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` is the folder holding one delivery of the raw feeds (one
Parquet file per feed, named after the feed).  Jobs that write datasets or
tables do so in a fresh warehouse folder under ``spark.checkpoint.dir`` and
return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..session import scratch_path
from ..sources import schemas
from ..storage import Warehouse
from ..operators import quality
from ..operators.tables import STAGING_TABLES, STAR_TABLES, create_tables, load_replace, read_laid_out, read_table, spec
from . import analytics, as_of, audits, checks, cleaning, daily_runs, graph, models, profiles, refresh, reports, sketches, star, temperature
from ..streaming import arrivals as streams
from .context import Delivery


def _warehouse(spark: SparkSession, name: str) -> Warehouse:
    return Warehouse(spark, scratch_path(spark, name))


# -- cleaning jobs -------------------------------------------------------------

def clean_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the arrival feed and write it partitioned by file year and month."""
    d = Delivery(spark, data_dir)
    wh = _warehouse(spark, "clean-arrivals")
    out = wh.replace(
        "clean_arrivals", d.clean_arrivals_by_month, partition_by=cleaning.ARRIVAL_PARTITIONS,
        schema=schemas.CLEAN_ARRIVALS, gathered=True,
    )
    return out.select(*schemas.CLEAN_ARRIVALS.fieldNames())


def clean_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the airport register to one airport per city and write it."""
    d = Delivery(spark, data_dir)
    return _warehouse(spark, "clean-airports").replace("clean_airports", d.clean_airports)


def clean_demography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute city demography and roll it up to states; write the result."""
    d = Delivery(spark, data_dir)
    return _warehouse(spark, "clean-demography").replace("clean_demography", d.clean_demography)


def clean_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep valued United States readings, add year and id; write by year."""
    d = Delivery(spark, data_dir)
    out = _warehouse(spark, "clean-temperature").replace(
        "clean_temperature", d.clean_temperature, partition_by=["year"], schema=schemas.CLEAN_TEMPERATURE
    )
    return out.select(*schemas.CLEAN_TEMPERATURE.fieldNames())


def port_city_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every port label split into city and state as the arrival cleaning does."""
    return cleaning.port_city_state(Delivery(spark, data_dir).feeds.port_codes())


def impute_city_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """City demography with gaps filled by means over complete rows."""
    return cleaning.impute_city_means(Delivery(spark, data_dir).feeds.demography())


def state_demography_one_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """State demography counting each city once instead of once per race row."""
    return cleaning.clean_demography(Delivery(spark, data_dir).feeds.demography(), one_per_city=True)


# -- star tables ---------------------------------------------------------------

def load_dim_tourist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the traveller dimension and replace the table with it."""
    d = Delivery(spark, data_dir)
    return _warehouse(spark, "dim-tourist").replace("dim_tourist", d.dim_tourist)


def load_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the arrival-date dimension and replace the table with it."""
    d = Delivery(spark, data_dir)
    return _warehouse(spark, "dim-date").replace("dim_date", d.dim_date)


def load_dim_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the destination-state dimension and replace the table with it."""
    d = Delivery(spark, data_dir)
    return _warehouse(spark, "dim-state").replace("dim_state", d.dim_state)


def load_dim_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the airport dimension and replace the table with it."""
    d = Delivery(spark, data_dir)
    return _warehouse(spark, "dim-airport").replace("dim_airport", d.dim_airport)


def dim_airport_reference_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """The airport dimension built with the old state-code-to-city join."""
    d = Delivery(spark, data_dir)
    return star.dim_airport(d.clean_arrivals, d.clean_airports, match_on="statecode")


def dim_date_per_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date dimension built with the old one-row-per-reading join."""
    d = Delivery(spark, data_dir)
    return star.dim_date(d.clean_arrivals, d.clean_temperature, one_per_date=False)


# -- reports -------------------------------------------------------------------

def arrivals_in_month(spark: SparkSession, data_dir: str, year: int = 2016, month: int = 4, limit: int = 10) -> DataFrame:
    """Travellers who arrived in the month and left strictly later."""
    d = Delivery(spark, data_dir)
    return reports.arrivals_in_month(d.fact_rows, d.dim_tourist, d.dim_date, year, month, limit)


def updated_arrivals_in_month(
    spark: SparkSession, data_dir: str, year: int = 2016, month: int = 4, limit: int = 10
) -> DataFrame:
    """As arrivals_in_month, only travellers with an extended-stay update flag."""
    d = Delivery(spark, data_dir)
    return reports.updated_arrivals_in_month(d.fact_rows, d.dim_tourist, d.dim_date, year, month, limit)


# -- analytics over cleaned arrivals --------------------------------------------

def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return Delivery(spark, data_dir).clean_arrivals


def residence_citizenship_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals whose residence differs from their citizenship, by country pair."""
    return analytics.residence_citizenship_mismatch(_clean(spark, data_dir))


def port_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals from each port city to each destination with the port's share."""
    return analytics.port_destination_flows(_clean(spark, data_dir))


def monthly_arrivals_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly arrivals per destination state with the mean age."""
    return analytics.monthly_arrivals_by_state(_clean(spark, data_dir))


def port_monthly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly arrivals per port city and its share of the month."""
    return analytics.port_monthly_traffic(_clean(spark, data_dir))


def top_ports_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest port cities of each month."""
    return analytics.top_ports_per_month(_clean(spark, data_dir))


def citizenship_visa_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals by citizenship and visa category with the citizenship share."""
    return analytics.citizenship_visa_mix(_clean(spark, data_dir))


def stay_length_by_visa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stay statistics per visa category and class."""
    return analytics.stay_length_by_visa(_clean(spark, data_dir))


def overstay_candidates(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2017, 6, 30)) -> DataFrame:
    """Arrivals present beyond their admitted-until date as of ``as_of``."""
    return analytics.overstay_candidates(_clean(spark, data_dir), as_of)


def airline_share_by_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three main carriers of each port city with their share."""
    return analytics.airline_share_by_port(_clean(spark, data_dir))


def age_gender_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals by ten-year age band and gender."""
    return analytics.age_gender_profile(_clean(spark, data_dir))


def weekday_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals per port city and weekday with the mean per such weekday."""
    return analytics.weekday_arrival_profile(_clean(spark, data_dir))


def rolling_7day_port_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily port arrivals with a trailing seven-day total."""
    return analytics.rolling_7day_port_arrivals(_clean(spark, data_dir))


def year_over_year_port_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly port arrivals against the same month a year earlier."""
    return analytics.year_over_year_port_growth(_clean(spark, data_dir))


def arrivals_cube_month_visa_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival counts for every grouping set of month, visa and gender."""
    return analytics.arrivals_cube_month_visa_gender(_clean(spark, data_dir))


def visa_pivot_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per month with a column per visa category."""
    return analytics.visa_pivot_by_month(_clean(spark, data_dir))


def daily_port_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Port-days more than three standard deviations above the port's mean."""
    return analytics.daily_port_anomalies(_clean(spark, data_dir))


def approx_distinct_admissions_by_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct admission numbers per port city and month."""
    return sketches.approx_distinct_admissions_by_port(_clean(spark, data_dir))


def approx_stay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate stay-length percentiles per visa category."""
    return sketches.approx_stay_quantiles(_clean(spark, data_dir))


def heavy_hitter_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Port cities receiving at least one percent of all arrivals."""
    return sketches.heavy_hitter_ports(_clean(spark, data_dir))


def stratified_arrival_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A one-percent sample of clean arrivals drawn within every port city."""
    return sketches.stratified_arrival_sample(_clean(spark, data_dir))


# -- analytics over the star ------------------------------------------------------

def flag_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each combination of the four status flags occurs in the fact."""
    return analytics.flag_combinations(Delivery(spark, data_dir).fact_rows)


def arrival_day_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals per arrival date with that date's mean temperature."""
    d = Delivery(spark, data_dir)
    return analytics.arrival_day_temperature(d.fact_rows, d.dim_date)


def arrivals_per_capita_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals per destination state per thousand residents."""
    d = Delivery(spark, data_dir)
    return analytics.arrivals_per_capita_by_state(d.fact_rows, d.dim_state)


def port_airport_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per port city: whether an airport matched it, and its arrivals."""
    d = Delivery(spark, data_dir)
    return analytics.port_airport_coverage(d.fact_rows, d.dim_airport)


# -- temperature --------------------------------------------------------------------

def temperature_monthly_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, minimum and maximum temperature per state and calendar month."""
    return temperature.temperature_monthly_climatology(Delivery(spark, data_dir).clean_temperature)


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """State-month temperatures against the state's mean for the month."""
    return temperature.temperature_anomalies(Delivery(spark, data_dir).clean_temperature)


def temperature_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last valued month of every series and the months missing."""
    return temperature.temperature_series_gaps(Delivery(spark, data_dir).feeds.temperature())


def temperature_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete monthly series with missing months interpolated."""
    return temperature.temperature_gap_fill(Delivery(spark, data_dir).feeds.temperature())


# -- audits of the raw feeds ----------------------------------------------------------

def duplicate_record_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record ids that occur more than once in the raw feed."""
    return audits.duplicate_record_check(Delivery(spark, data_dir).feeds.arrivals())


def raw_arrivals_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row, NULL and distinct counts of every raw feed column."""
    return audits.raw_arrivals_profile(Delivery(spark, data_dir).feeds.arrivals())


def late_file_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows filed in another month than their arrival month."""
    return audits.late_file_rows(Delivery(spark, data_dir).feeds.arrivals())


def code_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL, unknown and placeholder codes per coded feed column."""
    d = Delivery(spark, data_dir)
    return audits.code_coverage_report(d.feeds.arrivals(), d.codes)


def quarantine_bad_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set aside raw rows that break a validation rule, with the reason.

    The quarantined rows are written to their own table, and the rows
    without an unknown code are cleaned and written as clean arrivals.  Codes
    are judged row by row, so only record ids, not whole rows, are compared to
    find repeated records.
    """
    d = Delivery(spark, data_dir)
    wh = _warehouse(spark, "quarantine")
    raw = d.feeds.arrivals()
    passed = audits.passed_rows(audits.row_flags(raw, d.codes))
    wh.replace(
        "clean_arrivals", cleaning.clean_arrivals_by_month(passed, d.codes),
        partition_by=cleaning.ARRIVAL_PARTITIONS, gathered=True,
    )
    return wh.replace("quarantined_arrivals", audits.quarantine_rows(audits.validation_flags(raw, d.codes)))


def cleaning_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file month: raw rows and what each cleaning rule removed."""
    d = Delivery(spark, data_dir)
    return audits.cleaning_reconciliation(d.feeds.arrivals(), d.codes)


def airport_ident_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Idents sent more than once and the attributes that differ."""
    return audits.airport_ident_conflicts(Delivery(spark, data_dir).feeds.airports())


def airports_by_state_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport counts and elevations per region state and type."""
    return audits.airports_by_state_type(Delivery(spark, data_dir).feeds.airports())


def json_key_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key spellings used by the JSON arrival records, per staging column."""
    return audits.json_key_spellings(Delivery(spark, data_dir).feeds.arrival_json())


def stage_json_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage JSON arrival records with case-varying keys as typed rows."""
    rows = audits.stage_json_rows(Delivery(spark, data_dir).feeds.arrival_json())
    return _warehouse(spark, "stage-json").replace("staging_json_arrivals", rows)


def redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, changed and unchanged records of a second delivery, per file month."""
    d = Delivery(spark, data_dir)
    return audits.redelivery_changes(d.clean_arrivals, d.clean_arrivals_later)


# -- loading the star schema -----------------------------------------------------------

def _refreshed(spark: SparkSession, data_dir: str) -> Warehouse:
    """A warehouse holding the star schema after one full refresh of ``data_dir``."""
    wh = _warehouse(spark, "star")
    refresh.StarRefresh(spark, data_dir, wh).run()
    return wh


def _star_table(wh: Warehouse, name: str) -> DataFrame:
    return read_table(wh, spec(name))


def stage_cleaned_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the four feeds, stage them by name and report staged row counts."""
    wh = _warehouse(spark, "staging")
    run = refresh.StarRefresh(spark, data_dir, wh)
    run.run(until="stage_feeds")
    rows = [
        quality.check_row_count(_star_table(wh, t.name), t.name).select("table_name", "row_count")
        for t in STAGING_TABLES
    ]
    report = quality.quality_report(rows)
    return report.select(report["table_name"].alias("staging_table"), "row_count")


def create_star_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the staging and star tables that are missing; report what was created."""
    wh = _warehouse(spark, "tables")
    return create_tables(wh, [*STAGING_TABLES, *STAR_TABLES])


def load_fact_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the clean arrivals to the fact, skipping loaded keys; return the fact."""
    d = Delivery(spark, data_dir)
    return refresh.load_fact(_warehouse(spark, "fact"), d.clean_arrivals)


def daily_star_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scheduled run from raw feeds to a checked star schema; returns the check."""
    wh = _warehouse(spark, "star")
    return refresh.StarRefresh(spark, data_dir, wh).run()


def rerun_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a refresh after the dimensions, resume it, then run once more.

    The report equals that of one uninterrupted run: replaced tables were
    rebuilt from the same inputs, and the fact added no repeated keys.
    """
    wh = _warehouse(spark, "rerun")
    refresh.StarRefresh(spark, data_dir, wh, run_id="first").run(until="load_dimensions")
    refresh.StarRefresh(spark, data_dir, wh, run_id="first").run()
    return refresh.StarRefresh(spark, data_dir, wh, run_id="second").run()


def append_redelivery_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact from the first delivery, then append the second's new arrivals."""
    d = Delivery(spark, data_dir)
    return refresh.append_redelivery(_warehouse(spark, "redelivery"), d.clean_arrivals, d.clean_arrivals_later)


def upsert_fact_from_redelivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the second delivery into the fact: update matched keys, insert new ones."""
    d = Delivery(spark, data_dir)
    wh = _warehouse(spark, "upsert")
    refresh.load_fact(wh, d.clean_arrivals)
    merged = refresh.upsert_fact(read_laid_out(wh, spec("fact_arrival")), d.clean_arrivals_later)
    return load_replace(wh, merged, spec("fact_arrival"))


def append_new_dimension_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grow the traveller and date dimensions with a second delivery's new members."""
    d = Delivery(spark, data_dir)
    wh = _warehouse(spark, "members")
    load_replace(wh, d.dim_tourist, spec("dim_tourist"))
    load_replace(wh, d.dim_date, spec("dim_date"))
    later_tourist = star.dim_tourist(d.clean_arrivals_later)
    later_date = star.dim_date(d.clean_arrivals_later, d.clean_temperature)
    rows = [
        ("dim_tourist", *refresh.append_new_members(wh, "dim_tourist", later_tourist, ["Tourist_id"])),
        ("dim_date", *refresh.append_new_members(wh, "dim_date", later_date, ["arrivedate_id"])),
    ]
    return spark.createDataFrame(rows, "dimension string, rows_before bigint, rows_added bigint, rows_after bigint")


def reload_arrival_month(spark: SparkSession, data_dir: str, year: int = 2016, month: int = 4) -> DataFrame:
    """Re-clean one file month and replace only that partition of the clean arrivals."""
    d = Delivery(spark, data_dir)
    wh = _warehouse(spark, "reload")
    wh.replace("clean_arrivals", d.clean_arrivals_by_month, partition_by=cleaning.ARRIVAL_PARTITIONS, gathered=True)
    return refresh.reload_arrival_month(wh, d.feeds.arrivals(), d.codes, year, month)


def cluster_star_tables(spark: SparkSession, data_dir: str, buckets: int | None = None) -> DataFrame:
    """Write the fact and traveller tables bucketed on Tourist_id, the fact sorted by date."""
    d = Delivery(spark, data_dir)
    wh = _warehouse(spark, "clustered")
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    suffix = wh.root.rsplit("-", 1)[-1]
    fact = refresh.load_fact(wh, d.clean_arrivals)
    tourist = load_replace(wh, d.dim_tourist, spec("dim_tourist"))
    star.write_clustered_pair(spark, fact, tourist, wh.root, suffix, n)
    return spark.table(f"fact_arrival_{suffix}").select(*star.FACT_COLUMNS)


def keep_star_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load two deliveries into fact and traveller tables laid out by traveller, and join them as stored."""
    d = Delivery(spark, data_dir)
    wh = _warehouse(spark, "layout")
    load_replace(wh, d.dim_tourist, spec("dim_tourist"))
    refresh.load_fact(wh, d.clean_arrivals)
    refresh.append_new_members(wh, "dim_tourist", star.dim_tourist(d.clean_arrivals_later), ["Tourist_id"])
    refresh.load_fact(wh, d.clean_arrivals_later)
    return star.join_by_layout(*[read_laid_out(wh, spec(n)) for n in ("fact_arrival", "dim_tourist")]).select(
        "Tourist_id", "arrivedate_id", "departdate", "AddressTo", "portOfEntryCity", "gender", "birthyear", "age",
        "citizenship", "resident", "Visa", "visatype", "airline",
    )


def arrival_detail_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide table of arrivals with traveller, date, state and airport, stored by arrival month."""
    wh = _refreshed(spark, data_dir)
    tables = [read_laid_out(wh, spec(n)) for n in ("fact_arrival", "dim_tourist", "dim_date", "dim_state", "dim_airport")]
    details = star.arrival_details(*tables)
    return wh.replace("arrival_detail_mart", details, ["year", "month"], details.schema).select(*star.DETAIL_COLUMNS)


# -- dated deliveries ------------------------------------------------------------------

def _daily_runs(spark: SparkSession, data_dir: str) -> daily_runs.DailyRuns:
    """The landed daily deliveries and an empty fact to load them into."""
    d = Delivery(spark, data_dir)
    wh = _warehouse(spark, "daily-runs")
    return daily_runs.DailyRuns(wh, daily_runs.land_deliveries(wh, d.feeds.arrivals_daily()), d.codes)


def backfill_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every missed daily delivery on its own, in date order; return the fact."""
    return _daily_runs(spark, data_dir).catch_up()


def withdraw_bad_delivery(spark: SparkSession, data_dir: str, delivery_date: dt.date | None = None) -> DataFrame:
    """Load all daily deliveries, then take one back (the largest by default); return the fact."""
    runs = _daily_runs(spark, data_dir)
    runs.catch_up()
    return runs.withdraw(delivery_date or runs.largest_delivery())


def delivery_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """A profile of every arrival column as of each daily delivery."""
    wh = _warehouse(spark, "profiles")
    landed = daily_runs.land_deliveries(wh, Delivery(spark, data_dir).feeds.arrivals_daily())
    feed = spark.read.schema(schemas.ARRIVAL_DAILY_FEED).parquet(landed)
    return profiles.update_profiles(wh, feed)


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each daily delivery departs from all earlier ones, column by column."""
    return profiles.delivery_drift(Delivery(spark, data_dir).feeds.arrivals_daily())


def dim_airport_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The airport dimension with earlier attribute values and the days on which they held."""
    d = Delivery(spark, data_dir)
    versions = as_of.airport_versions(d.feeds.airports(), d.feeds.airports_later())
    return _warehouse(spark, "airport-history").replace("dim_airport_history", versions)


def arrivals_with_airport_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every arrival of the daily deliveries with its port's airport as described on the arrival day."""
    return as_of.airports_as_of(backfill_daily_runs(spark, data_dir), dim_airport_history(spark, data_dir))


def arrival_date_latest_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every arrival date with the latest temperature known by then."""
    d = Delivery(spark, data_dir)
    return as_of.latest_temperature(d.clean_arrivals, d.clean_temperature)


def daily_visitors_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors present on each day, per destination state."""
    return as_of.visitors_present(_clean(spark, data_dir))


# -- checks on the star schema ---------------------------------------------------------

def _star_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The five tables as stored, those with a layout with its key."""
    wh = _refreshed(spark, data_dir)
    return {n: read_laid_out(wh, spec(n)) for n in refresh.STAR_ORDER}


def null_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts in every star table's key and foreign-key columns."""
    return checks.null_key_check(_star_tables(spark, data_dir))


def date_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose arrival date is later than their departure date."""
    d = Delivery(spark, data_dir)
    return quality.check_date_order(refresh.load_fact(_warehouse(spark, "fact"), d.clean_arrivals))


def orphan_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows per foreign key whose value matches no dimension row."""
    return checks.orphan_fact_keys(_star_tables(spark, data_dir))


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of declared keys, uniqueness, NOT NULL and text widths."""
    return checks.constraint_audit(_star_tables(spark, data_dir))


def star_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass-or-fail report over the five star tables."""
    return checks.star_quality_report(_star_tables(spark, data_dir))


# -- incremental (streaming) jobs ----------------------------------------------------

FEED_FILE = "arrival_feed.parquet"
LATER_FILE = "arrival_feed_later.parquet"


def _stream_target(spark: SparkSession, name: str) -> streams.StreamTarget:
    return streams.StreamTarget(scratch_path(spark, name))


def stream_clean_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the arrival feed incrementally into a month-partitioned dataset."""
    d = Delivery(spark, data_dir)
    target = _stream_target(spark, "stream-clean")
    streams.run_available(
        streams.feed_stream(spark, f"{data_dir}/{FEED_FILE}"), streams.clean_handler(target, d.codes), target.checkpoint
    )
    return streams.read_clean(spark, target)


def stream_dedupe_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep one raw record per record id as the feed streams in."""
    target = _stream_target(spark, "stream-dedupe")
    streams.run_available(streams.feed_stream(spark, f"{data_dir}/{FEED_FILE}"), streams.dedupe_handler(target), target.checkpoint)
    return streams.read_deduped(spark, target)


def stream_port_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running clean-arrival counts per port city and day."""
    d = Delivery(spark, data_dir)
    target = _stream_target(spark, "stream-port-counts")
    streams.run_available(
        streams.feed_stream(spark, f"{data_dir}/{FEED_FILE}"), streams.port_count_handler(target, d.codes), target.checkpoint
    )
    return streams.read_port_counts(spark, target)


def stream_rejected_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running counts of rows set aside by validation, per reason."""
    d = Delivery(spark, data_dir)
    target = _stream_target(spark, "stream-rejected")
    streams.run_available(
        streams.feed_stream(spark, f"{data_dir}/{FEED_FILE}"), streams.rejected_count_handler(target, d.codes), target.checkpoint
    )
    return streams.read_rejected_counts(spark, target)


def stream_quarantine_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reviewable table of the raw rows set aside by validation, with their reasons."""
    d = Delivery(spark, data_dir)
    target = _stream_target(spark, "stream-quarantine")
    streams.run_available(
        streams.feed_stream(spark, f"{data_dir}/{FEED_FILE}"), streams.quarantine_handler(target, d.codes), target.checkpoint
    )
    return streams.read_quarantine(spark, target)


def stream_upsert_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a streamed second delivery into the fact loaded from the first."""
    d = Delivery(spark, data_dir)
    target = _stream_target(spark, "stream-upsert")
    streams.seed_fact(d.fact, target)
    streams.run_available(
        streams.feed_stream(spark, f"{data_dir}/{LATER_FILE}"), streams.upsert_handler(target, d.codes), target.checkpoint
    )
    return streams.read_fact(spark, target)


# -- graph, models and segments -------------------------------------------------------

def port_state_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of port cities and destinations in the graph of traveller flows."""
    return graph.port_state_flow_rank(_clean(spark, data_dir))


def extended_stay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the extended-stay model on 2016 and earlier, keep it, score 2017 arrivals."""
    clean = _clean(spark, data_dir)
    model = models.fit_extended_stay_model(clean)
    path = scratch_path(spark, "extended-stay-model")
    model.write().overwrite().save(path)
    kept = models.PipelineModel.load(path)
    return models.score_extended_stay(kept, clean)


def arrival_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's arrivals per port city from the trend and season of its history."""
    return models.arrival_volume_forecast(_clean(spark, data_dir))


def climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of states with a similar seasonal temperature profile."""
    profiles = temperature.monthly_profiles(Delivery(spark, data_dir).clean_temperature)
    return models.climate_clusters(profiles)


def traveller_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traveller groups by age, stay length, visa category and origin."""
    return models.traveller_segments(_clean(spark, data_dir))


# -- further audits ----------------------------------------------------------------------

def unmatched_destination_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Destination codes without state demography, with their arrivals."""
    d = Delivery(spark, data_dir)
    return audits.unmatched_destination_codes(d.clean_arrivals, d.clean_demography)


def port_label_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Port labels without a comma, with extra commas or with an irregular state."""
    return audits.port_label_anomalies(Delivery(spark, data_dir).feeds.port_codes())
