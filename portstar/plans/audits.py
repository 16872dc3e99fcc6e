"""Audits of the raw feeds: validation, coverage, profiles and reconciliation.

These jobs look at the raw rows before (or beside) cleaning, to explain what
the cleaning keeps and drops.  Per-record checks that need the first row of
a record id use a partially aggregated minimum joined back to the rows,
which adaptive execution can split when one record id is very frequent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import after_first, entry_key_is, epoch_days_to_date, to_double, to_int
from ..operators.cleaning import decode_codes, dedupe_by_key
from ..operators.relational import broadcast_if_small
from ..sources import schemas
from .cleaning import CodeTables

PLACEHOLDER_PREFIXES = ("INVALID:", "Collapsed", "No Country Code", "No PORT Code")
PLACEHOLDER_LABELS = ("No record", "Not reported")


def is_placeholder(label: Column) -> Column:
    """Labels that stand for a missing or invalid code rather than a value."""
    cond = label.isin(*PLACEHOLDER_LABELS)
    for p in PLACEHOLDER_PREFIXES:
        cond = cond | label.startswith(p)
    return cond


def duplicate_record_check(raw: DataFrame) -> DataFrame:
    """Record ids occurring on more than one row, with how often (NULL ids never)."""
    return (
        raw.where(F.col("cicid").isNotNull())
        .groupBy("cicid")
        .agg(F.count(F.lit(1)).alias("duplicates"))
        .where(F.col("duplicates") > 1)
    )


def raw_arrivals_profile(raw: DataFrame) -> DataFrame:
    """Row count, NULL count and distinct non-NULL values of every feed column.

    Each column is read and counted by value on its own, so no row is repeated
    for the sake of the other columns.
    """
    profiles = []
    for name in raw.columns:
        counts = raw.groupBy(F.col(name).alias("_value")).agg(F.count("*").alias("_rows"))
        rows, nulls = F.sum("_rows"), F.sum(F.when(F.col("_value").isNull(), F.col("_rows")))
        profiles.append(
            counts.agg(
                F.coalesce(rows, F.lit(0)).alias("row_count"),
                F.coalesce(nulls, F.lit(0)).alias("null_count"),
                F.count("_value").alias("distinct_count"),
            ).select(F.lit(name).alias("column_name"), "row_count", "null_count", "distinct_count")
        )
    return reduce(DataFrame.unionByName, profiles)


def late_file_rows(raw: DataFrame) -> DataFrame:
    """Rows filed in another month than their arrival month, by both months."""
    arrived = epoch_days_to_date("arrdate")
    rows = raw.select(
        to_int("i94yr").alias("file_year"), to_int("i94mon").alias("file_month"),
        F.year(arrived).alias("arrival_year"), F.month(arrived).alias("arrival_month"),
    ).where(F.col("arrival_year").isNotNull())
    late = rows.where(
        ~(F.col("file_year").eqNullSafe(F.col("arrival_year")) & F.col("file_month").eqNullSafe(F.col("arrival_month")))
    )
    return late.groupBy("file_year", "file_month", "arrival_year", "arrival_month").agg(F.count(F.lit(1)).alias("rows"))


# Coded columns of the feed and the code table that decodes each.
CODED_COLUMNS = [
    ("i94cit", "country"),
    ("i94res", "country"),
    ("i94port", "port"),
    ("i94visa", "visa"),
    ("i94mode", "mode"),
]


def code_coverage_report(raw: DataFrame, codes: CodeTables) -> DataFrame:
    """Per coded column: NULL codes, unknown codes and placeholder labels."""
    df = raw
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for col, table in CODED_COLUMNS:
        label = f"_label_{col}"
        df = decode_codes(df, col, getattr(codes, table), label, on_missing="null", broadcast_rows=codes.broadcast_rows)
        aggs += [
            F.count_if(F.col(col).isNull()).alias(f"_null_{col}"),
            F.count_if(F.col(col).isNotNull() & F.col(label).isNull()).alias(f"_unknown_{col}"),
            F.count_if(is_placeholder(F.col(label))).alias(f"_placeholder_{col}"),
        ]
    wide = df.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(col).alias("code_column"),
                    F.col("_rows").alias("rows"),
                    F.col(f"_null_{col}").alias("null_codes"),
                    F.col(f"_unknown_{col}").alias("unknown_codes"),
                    F.col(f"_placeholder_{col}").alias("placeholder_labels"),
                )
                for col, _ in CODED_COLUMNS
            ]
        )
    )
    return wide.select(stacked.alias("r")).select("r.*")


def _first_rows(raw: DataFrame, keep: Column | None = None) -> DataFrame:
    """Per record id, the smallest ``_c0`` among rows meeting ``keep``."""
    rows = raw if keep is None else raw.where(keep)
    return rows.where(F.col("cicid").isNotNull()).groupBy("cicid").agg(F.min("_c0").alias("_first"))


def row_flags(raw: DataFrame, codes: CodeTables) -> DataFrame:
    """The raw rows with one boolean column per rule that a row breaks on its own."""
    known = raw
    checks = []
    for col, table in CODED_COLUMNS:
        lookup = getattr(codes, table).select(F.col("code").alias(f"_k_{col}"))
        side = lookup if codes.checked else broadcast_if_small(lookup)
        known = known.join(side, known[col] == side[f"_k_{col}"], "left")
        if col == "i94mode":
            checks.append(F.col(col).isNotNull() & F.col(f"_k_{col}").isNull())
        else:
            checks.append(F.col(f"_k_{col}").isNull())
    unknown = checks[0]
    for c in checks[1:]:
        unknown = unknown | c
    return known.select(
        *raw.columns,
        unknown.alias("unknown_code"),
        (F.col("arrdate").isNull() | (F.col("arrdate") == 0)).alias("missing_arrival"),
        F.coalesce(F.col("i94bir") < 0, F.lit(False)).alias("negative_age"),
        F.coalesce(F.col("depdate") < F.col("arrdate"), F.lit(False)).alias("departure_before_arrival"),
    )


def validation_flags(raw: DataFrame, codes: CodeTables) -> DataFrame:
    """The raw rows with one boolean column per validation rule.

    ``repeated_record`` marks every row of a record id but the one with the
    smallest ``_c0``; the smallest is found by a partially aggregated
    minimum joined back, so a very frequent record id is pre-reduced on
    the map side.
    """
    flags = row_flags(raw, codes)
    first = _first_rows(raw)
    flagged = flags.join(first, "cicid", "left")
    return flagged.select(
        *flags.columns,
        F.coalesce(F.col("_c0") != F.col("_first"), F.lit(False)).alias("repeated_record"),
    )


QUARANTINE_REASONS = ["unknown_code", "missing_arrival", "negative_age", "departure_before_arrival", "repeated_record"]


def quarantine_rows(flags: DataFrame) -> DataFrame:
    """One row per (_c0, reason) for every rule a raw row breaks."""
    reasons = F.filter(
        F.array(*[F.when(F.col(r), F.lit(r)) for r in QUARANTINE_REASONS]), lambda x: x.isNotNull()
    )
    return flags.select("_c0", "cicid", F.explode(reasons).alias("reason"))


def passed_rows(flags: DataFrame) -> DataFrame:
    """Raw rows without an unknown code: safe input for the cleaning job."""
    return flags.where(~F.col("unknown_code")).select(*schemas.ARRIVAL_FEED.fieldNames())


def cleaning_reconciliation(raw: DataFrame, codes: CodeTables) -> DataFrame:
    """Per file month: raw rows and how many each cleaning rule removed."""
    mode = decode_codes(
        raw.withColumn("_mode", F.coalesce("i94mode", F.lit(0.0))), "_mode", codes.mode, "_mode_label",
        broadcast_rows=codes.broadcast_rows,
    )
    air = F.col("_mode_label") == "Air"
    adult = F.coalesce(F.col("i94bir"), F.lit(0.0)) >= 0
    staged = mode.withColumn("_air", air).withColumn("_qualified", air & adult)
    first = _first_rows(staged, F.col("_qualified"))
    joined = staged.join(first, "cicid", "left")
    kept = F.col("_qualified") & (F.col("_c0") == F.col("_first"))
    return joined.groupBy(to_int("i94yr").alias("file_year"), to_int("i94mon").alias("file_month")).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(~F.col("_air")).alias("not_air"),
        F.count_if(F.col("_air") & ~adult).alias("negative_age"),
        F.count_if(F.col("_qualified") & ~kept).alias("repeated"),
        F.count_if(kept).alias("clean_rows"),
    )


AIRPORT_COMPARED = sorted(c for c in schemas.AIRPORT_FEED.fieldNames() if c not in ("_c0", "ident"))


def airport_ident_conflicts(raw: DataFrame) -> DataFrame:
    """Idents sent more than once and the attributes that differ between copies.

    Values differ when the minimum and maximum disagree, or when some copies
    are NULL and others are not; this needs constant memory per ident.
    """
    aggs = [F.count(F.lit(1)).alias("copies")]
    for c in AIRPORT_COMPARED:
        aggs.append(
            ((F.min(c) != F.max(c)) | ((F.count(c) > 0) & (F.count(c) < F.count(F.lit(1))))).alias(f"_d_{c}")
        )
    grouped = raw.groupBy("ident").agg(*aggs).where(F.col("copies") > 1)
    differing = F.concat_ws(",", *[F.when(F.coalesce(F.col(f"_d_{c}"), F.lit(False)), F.lit(c)) for c in AIRPORT_COMPARED])
    return grouped.select("ident", "copies", differing.alias("differing_columns"))


def airports_by_state_type(raw: DataFrame) -> DataFrame:
    """Airport counts and elevation figures per region state and type."""
    airports = dedupe_by_key(raw, ["ident"], [to_double("_c0"), "_c0"])
    rows = airports.select(
        F.upper(after_first("iso_region", "-")).alias("iso_region_state"), "type",
        to_int("elevation_ft").alias("_elevation"),
    )
    return rows.groupBy("iso_region_state", "type").agg(
        F.count(F.lit(1)).alias("airports"),
        F.count("_elevation").alias("with_elevation"),
        F.avg("_elevation").alias("mean_elevation_ft"),
        F.max("_elevation").alias("max_elevation_ft"),
    )


# Staging arrival columns that JSON records can carry, in their spelling.
JSON_COLUMNS = schemas.JSON_ARRIVAL.fieldNames()


def parsed_json(raw_json: DataFrame) -> DataFrame:
    """Lines whose body parses as one JSON object, with its entries in text order."""
    entries = F.map_entries(F.from_json("body", "map<string,string>"))
    return raw_json.select("line_id", "body", entries.alias("_entries")).where(F.col("_entries").isNotNull())


def stage_json_rows(raw_json: DataFrame) -> DataFrame:
    """Typed staging arrival rows from JSON records with varying key case.

    Each column takes the first key (in text order) equal to its name
    ignoring case; a missing key or a JSON null gives NULL, and a value
    that does not convert to the column's type gives NULL.
    """
    parsed = parsed_json(raw_json)
    out = [F.col("line_id")]
    for field in schemas.JSON_ARRIVAL.fields:
        name = field.name
        match = F.filter("_entries", entry_key_is(name))
        text = F.get(match, 0)["value"]
        kind = field.dataType.simpleString()
        if kind == "date":
            value = F.try_to_date(text, "yyyy-MM-dd")
        elif kind == "string":
            value = text
        else:
            value = text.try_cast(kind)
        out.append(value.alias(name))
    return parsed.select(*out)


def json_key_spellings(raw_json: DataFrame) -> DataFrame:
    """Per key spelling: the staging column it names (ignoring case) and the lines using it."""
    parsed = parsed_json(raw_json)
    spellings = parsed.select(
        "line_id", F.explode(F.array_distinct(F.transform("_entries", lambda e: e["key"]))).alias("spelling")
    )
    lookup = F.create_map(*[x for c in JSON_COLUMNS for x in (F.lit(c.lower()), F.lit(c))])
    counted = spellings.groupBy("spelling").agg(F.count(F.lit(1)).alias("lines"))
    return counted.select(F.try_element_at(lookup, F.lower("spelling")).alias("column"), "spelling", "lines")


def redelivery_changes(first: DataFrame, later: DataFrame) -> DataFrame:
    """Per file month of the later delivery: new, changed and unchanged records."""
    cols = schemas.CLEAN_ARRIVALS.fieldNames()
    old = first.select(*[F.col(c).alias(f"_old_{c}") for c in cols])
    joined = later.join(old, later["cicid"] == old["_old_cicid"], "left")
    same = F.lit(True)
    for c in cols:
        same = same & F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    status = F.when(F.col("_old_cicid").isNull(), "new").when(same, "unchanged").otherwise("changed")
    return joined.groupBy(
        F.col("i94year").alias("file_year"), F.col("i94month").alias("file_month"), status.alias("status")
    ).agg(F.count(F.lit(1)).alias("records"))


def unmatched_destination_codes(clean: DataFrame, demography: DataFrame) -> DataFrame:
    """Destination codes of clean arrivals that match no state demography row.

    These are the codes whose ``dim_state`` attributes stay NULL.  Per code:
    its arrivals, their share of all arrivals, and whether the code is
    well formed (two capital letters), which separates unknown states from
    junk such as ``'Nil'`` or free text.
    """
    codes = demography.select(F.col("StateCode").alias("i94AddressTo")).distinct()
    counts = clean.groupBy("i94AddressTo").agg(F.count(F.lit(1)).alias("arrivals"))
    unmatched = counts.join(codes, "i94AddressTo", "left_anti")
    total = clean.select(F.count(F.lit(1))).scalar()
    return unmatched.select(
        F.col("i94AddressTo").alias("AddressTo"),
        "arrivals",
        (F.col("arrivals") / total).alias("share"),
        F.coalesce(F.col("i94AddressTo").rlike("^[A-Z]{2}$"), F.lit(False)).alias("well_formed"),
    )


def port_label_anomalies(ports: DataFrame) -> DataFrame:
    """Port labels that the city/state split reads irregularly.

    ``issues`` lists, comma-separated: ``no_comma`` (state becomes 'Nil'),
    ``extra_comma`` (the state is taken from the middle part) and
    ``irregular_state`` (the parsed state is not two capital letters).
    """
    from .cleaning import port_city_state

    split = port_city_state(ports)
    commas = F.size(F.split(F.col("label"), ",")) - 1
    issues = F.concat_ws(
        ",",
        F.when(commas == 0, F.lit("no_comma")),
        F.when(commas > 1, F.lit("extra_comma")),
        F.when((commas > 0) & ~F.col("state").rlike("^[A-Z]{2}$"), F.lit("irregular_state")),
    )
    return split.select("code", "label", "city", "state", issues.alias("issues")).where(F.col("issues") != "")
