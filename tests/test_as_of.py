"""States as of a day against plain replays.  The airport deliveries are made up for these tests."""

from __future__ import annotations

import datetime as dt

from portstar.operators.dated import RUN_DATE
from portstar.plans import as_of, jobs
from portstar.plans.context import Delivery

BASE = {"type": "small", "iso_country": "US", "iso_region": "US-ST", "geocode": "{'city': 'Elm'}", "elevation_ft": "12"}


def _register(spark, schema, rows):
    names = schema.fieldNames()
    return spark.createDataFrame([tuple({**BASE, **row}.get(n) for n in names) for row in rows], schema)


def _day(n):
    return dt.date(2017, 7, n)


def test_versions_open_only_on_changes_and_on_returns(spark):
    from portstar.sources import schemas

    first = _register(spark, schemas.AIRPORT_FEED, [
        {"_c0": "10", "ident": "A", "name": "later copy"},
        {"_c0": "9", "ident": "A", "name": "old"},
        {"_c0": "11", "ident": "B", "name": "left out"},
    ])
    sent = [
        (5, 1, "A", "old"), (4, 8, "A", "new"), (6, 8, "A", "second copy"), (3, 15, "A", "old"),
        (2, 22, "A", "old"), (1, 15, "C", "added"), (7, 22, "C", None),
    ]
    later = _register(spark, schemas.AIRPORT_FEED_LATER, [
        {"row_id": i, RUN_DATE: _day(day), "ident": ident, "name": name} for i, day, ident, name in sent
    ])
    versions = as_of.airport_versions(first, later)
    found = [(r.airport_code, r.name, r.valid_from, r.valid_to, r.is_current) for r in versions.collect()]
    assert sorted(found, key=str) == sorted([
        ("A", "old", None, _day(8), False), ("A", "new", _day(8), _day(15), False), ("A", "old", _day(15), None, True),
        ("B", "left out", None, None, True),
        ("C", "added", _day(15), _day(22), False), ("C", None, _day(22), None, True),
    ], key=str)
    assert versions.select("airport_id").distinct().count() == 6

    visits = [("2017-07-07", "A", "old"), ("2017-07-08", "A", "new"), ("2017-07-14", "A", "new"), ("2017-07-15", "A", "old"), (None, None, None)]
    fact = spark.createDataFrame([(float(i), day, "elm") for i, (day, *_) in enumerate(visits)] + [(9.0, "2017-07-07", "oak")],
                                 "Tourist_id double, arrivedate_id string, portOfEntryCity string")
    got = {r.Tourist_id: (r.airport_code, r.airport_name) for r in as_of.airports_as_of(fact, versions).collect()}
    assert got == {**{float(i): (code, name) for i, (_, code, name) in enumerate(visits)}, 9.0: (None, None)}


def test_versions_equal_a_replay_of_all_deliveries(spark, odd):
    feeds = Delivery(spark, odd).feeds
    sent = {}
    for r in sorted(feeds.airports().collect(), key=lambda r: float(r._c0)):
        sent.setdefault((r.ident, ""), r)
    for r in sorted(feeds.airports_later().collect(), key=lambda r: r.row_id):
        sent.setdefault((r.ident, str(r[RUN_DATE])), r)

    names = {}
    for (ident, day), r in sorted(sent.items(), key=lambda item: item[0]):
        if not names.get(ident) or names[ident][-1][1] != r.name:
            names.setdefault(ident, []).append((day, r.name))
    versions = jobs.dim_airport_history(spark, odd).collect()
    got = {}
    for v in sorted(versions, key=lambda v: (v.airport_code, str(v.valid_from or ""))):
        if not got.get(v.airport_code) or got[v.airport_code][-1][1] != v.name:
            got.setdefault(v.airport_code, []).append((str(v.valid_from or ""), v.name))
    assert got == names
    assert sum(v.is_current for v in versions) == len(names)


def test_no_later_reading_is_used_and_open_stays_last(spark):
    clean = spark.createDataFrame(
        [("CA", _day(2), _day(3)), ("CA", _day(3), None), ("CA", _day(9), _day(8)), ("TX", _day(6), _day(20)), ("TX", None, _day(4))],
        "i94AddressTo string, arrivedate date, departdate date",
    )
    present = {(r.day.day, r.state): r.present for r in as_of.visitors_present(clean).collect()}
    assert present == {(2, "CA"): 1, (3, "CA"): 2, (4, "CA"): 1, (5, "CA"): 1, (6, "CA"): 1, (6, "TX"): 1}
    readings = spark.createDataFrame(
        [(_day(3), 1.0, None), (_day(3), 2.0, 4.0), (_day(7), 9.0, 1.0)],
        "dt date, AverageTemperature double, AverageTemperatureUncertainty double",
    )
    latest = {r.arrivedate_id[-2:]: tuple(r)[1:] for r in as_of.latest_temperature(clean, readings).collect()}
    assert latest == {"02": (None,) * 3, "03": (_day(3), 1.5, 4.0), "06": (_day(3), 1.5, 4.0), "09": (_day(7), 9.0, 1.0)}
