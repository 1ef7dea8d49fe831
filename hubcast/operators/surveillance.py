"""Surveillance feeds -> truth: filters, rescaling, location lookups, positivity.

Every lookup is against ``hub_locations`` (a fixed-size dimension, broadcast
after a row-count check) and every week label goes through the expressions of
:mod:`hubcast.functions.weeks`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubcast.functions.weeks import iso_week_sunday, isoyw_text, nearest_weekday, valid_iso_week
from hubcast.operators.truth import nan_to_null, present
from hubcast.sources.hub_tables import small

# Countries whose syndromic rates arrive per 100 persons instead of per 100,000.
PER_HUNDRED_COUNTRIES = ("Malta", "Luxembourg", "Cyprus")
# Countries whose ILI+ uses non-sentinel rather than sentinel positivity.
NON_SENTINEL_COUNTRIES = ("Malta", "Iceland", "Croatia", "Romania", "Latvia", "Finland")
SYNDROMIC_TARGETS = {"ILIconsultationrate": "ILI incidence", "ARIconsultationrate": "ARI incidence"}
CASECOUNT_DISEASES = ("ILI", "ARI")
TRUTH_COLUMNS = ["target", "location", "truth_date", "year_week", "value"]


def _by_name(locations: DataFrame) -> DataFrame:
    return small(locations.select(F.col("location_name").alias("_name"), F.col("iso2_code").alias("_iso2")))


def _by_code(locations: DataFrame) -> DataFrame:
    return small(locations.select(F.col("iso3_code").alias("_iso3"), F.col("iso2_code").alias("_iso2")))


def trimmed(name: str) -> Column:
    """``name`` without white space of any kind at its ends."""
    return F.regexp_replace(name, r"^\s+|\s+$", "")


def with_location_by_name(df: DataFrame, locations: DataFrame, name_col: str = "countryname") -> DataFrame:
    """Adds ``location_name`` (trimmed name) and ``_iso2`` from an exact name match, NULL without one."""
    named = df.withColumn("location_name", trimmed(name_col))
    lk = _by_name(locations)
    return named.join(lk, named["location_name"] == lk["_name"], "left").drop("_name")


def to_hub_locations(df: DataFrame, locations: DataFrame, column: str, on: str = "name", unmatched: str = "keep",
                     out: str = "location", shown: int = 20) -> DataFrame:
    """Add the hub location code of ``column``: a country name, trimmed (``on="name"``), or an ISO-3 code
    (``on="iso3"``, where the UK nations' codes map to their own hub codes).

    ``unmatched`` says what happens to rows whose key matches no hub location:
    ``keep`` them with a NULL code, ``drop`` them, or raise an ``error`` that
    lists up to ``shown`` of the unmatched keys.
    """
    if on not in ("name", "iso3") or unmatched not in ("keep", "drop", "error"):
        raise ValueError(f"unknown option on={on!r} unmatched={unmatched!r}")
    lookup = _by_name(locations) if on == "name" else _by_code(locations)
    lookup_key = "_name" if on == "name" else "_iso3"
    key = trimmed(column) if on == "name" else F.col(column)
    joined = df.join(lookup, key == lookup[lookup_key], "inner" if unmatched == "drop" else "left")
    if unmatched == "error":
        missing = [r[0] for r in joined.where(F.col("_iso2").isNull()).select(column).distinct().limit(shown).collect()]
        if missing:
            raise ValueError(f"{column} values without a hub location: {missing}")
    return joined.drop(lookup_key).withColumnRenamed("_iso2", out)


def harmonize_locations(rates: DataFrame, virology: DataFrame, counts: DataFrame, locations: DataFrame) -> DataFrame:
    """Per feed and distinct raw country key: the hub code it maps to and its row count."""
    def keyed(df, feed, col):
        return df.groupBy(F.col(col).alias("raw_key")).agg(F.count("*").alias("n_rows")).withColumn("feed", F.lit(feed))

    names = keyed(rates, "surv_rates", "countryname").unionByName(keyed(virology, "virology_reports", "countryname"))
    names = names.join(_by_name(locations), trimmed("raw_key") == F.col("_name"), "left")
    codes = keyed(counts, "case_counts", "country_code")
    codes = codes.join(_by_code(locations), codes["raw_key"] == F.col("_iso3"), "left")
    cols = ["feed", "raw_key", F.col("_iso2").alias("location"), "n_rows"]
    return names.select(*cols).unionByName(codes.select(*cols))


def align_weeks(week_texts: DataFrame, received_col: str | None = None) -> DataFrame:
    """Each distinct ``year_week`` text with its ISO and Monday-based week-ending Sundays.

    With ``received_col`` (the date a delivery arrived), each distinct pair
    also gets ``snapshot_date``: the Friday nearest to the delivery, the
    snapshot it is published under.
    """
    from hubcast.functions.weeks import monday_week_sunday

    keys = ["year_week"] if received_col is None else ["year_week", received_col]
    weeks = week_texts.select(*keys).distinct()
    extra = [] if received_col is None else [
        F.col(received_col), nearest_weekday(F.col(received_col).cast("date")).alias("snapshot_date")]
    return weeks.select(
        "year_week",
        iso_week_sunday(F.col("year_week")).alias("iso_sunday"),
        monday_week_sunday(F.col("year_week")).alias("monday_sunday"),
        *extra,
    )


def _one_per_week(rows: DataFrame) -> DataFrame:
    """Exact repeats once; a (target, location, truth_date) with several values keeps the largest."""
    return (
        rows.dropDuplicates()
        .groupBy("target", "location", "truth_date")
        .agg(F.max("value").alias("value"), F.max("year_week").alias("year_week"))
        .select(*TRUTH_COLUMNS)
    )


def syndromic_rows(rates: DataFrame, locations: DataFrame) -> DataFrame:
    """Syndromic ILI/ARI total-age rows with location match, target and rescaled value."""
    targets = F.create_map(*[F.lit(x) for kv in SYNDROMIC_TARGETS.items() for x in kv])
    rows = rates.where(
        (F.col("survtype") == "primary care syndromic")
        & (F.col("age") == "total")
        & F.col("indicator").isin(*SYNDROMIC_TARGETS)
    )
    rows = with_location_by_name(rows, locations)
    scale = F.when(F.col("location_name").isin(*PER_HUNDRED_COUNTRIES), F.lit(1000.0)).otherwise(F.lit(1.0))
    return rows.select(
        targets[F.col("indicator")].alias("target"),
        F.col("_iso2").alias("location"),
        "location_name",
        "countryname",
        iso_week_sunday(F.col("yearweek")).alias("truth_date"),
        F.col("yearweek").alias("year_week"),
        (F.col("value") * scale).alias("value"),
    )


def syndromic_incidence(rates: DataFrame, locations: DataFrame) -> DataFrame:
    """ILI and ARI incidence truth per hub location and ISO week."""
    rows = syndromic_rows(rates, locations).where(
        F.col("location").isNotNull() & present(F.col("value")) & F.col("truth_date").isNotNull()
    )
    return _one_per_week(rows.select(*TRUTH_COLUMNS))


def unmatched_countries(rates: DataFrame, locations: DataFrame) -> DataFrame:
    """Syndromic rows whose country name matches no hub location, counted by raw name."""
    return (
        syndromic_rows(rates, locations)
        .where(F.col("location").isNull())
        .groupBy("countryname")
        .agg(F.count("*").alias("n_rows"))
    )


def hospital_admissions(severity: DataFrame, locations: DataFrame, pathogen: str = "SARS-CoV-2",
                        indicator: str = "hospitaladmissions") -> DataFrame:
    """Weekly hospital admissions truth for one pathogen, no rescaling."""
    rows = severity.where(
        (F.col("pathogen") == pathogen) & (F.col("indicator") == indicator) & (F.col("age") == "total")
    )
    rows = with_location_by_name(rows, locations)
    rows = rows.where(F.col("_iso2").isNotNull() & (F.col("_iso2") != "") & present(F.col("value")))
    out = rows.select(
        F.lit("hospital admissions").alias("target"),
        F.col("_iso2").alias("location"),
        iso_week_sunday(F.col("yearweek")).alias("truth_date"),
        F.col("yearweek").alias("year_week"),
        "value",
    ).where(F.col("truth_date").isNotNull())
    return _one_per_week(out)


def week_end(text, convention: str = "iso"):
    """Sunday ending a ``YYYY-Www`` week: ISO weeks, or ``monday`` for weeks counted from the first Monday."""
    from hubcast.functions.weeks import monday_week_sunday

    if convention not in ("iso", "monday"):
        raise ValueError(f"unknown week convention {convention!r}")
    return iso_week_sunday(text) if convention == "iso" else monday_week_sunday(text)


def indicator_by_age(feed: DataFrame, locations: DataFrame, indicator: str = "ILIconsultationrate",
                     pathogen: str | None = None, scale: bool = True, convention: str = "iso") -> DataFrame:
    """One indicator for every age band, with hub code and week end date; rows kept as they are.

    ``convention="monday"`` dates weeks the way scenario hubs have labelled
    them (weeks from the first Monday of the year) instead of by ISO week.
    """
    rows = feed.where(F.col("indicator") == indicator)
    if pathogen is not None:
        rows = rows.where((F.col("survtype") != "non-sentinel severity") | (F.col("pathogen") == pathogen))
    rows = with_location_by_name(rows, locations)
    value = F.col("value")
    if scale:
        value = F.when(
            (F.col("survtype") == "primary care syndromic") & F.col("location_name").isin(*PER_HUNDRED_COUNTRIES),
            value * 1000,
        ).otherwise(value)
    return rows.select(
        "survtype", "location_name", F.col("_iso2").alias("iso2_code"), "yearweek",
        week_end(F.col("yearweek"), convention).alias("week_end_date"), "indicator", "age", value.alias("value"),
    )


def _casecount_rows(counts: DataFrame) -> DataFrame:
    """One row per (country, week, disease): the line with the largest case count."""
    rows = counts.where((F.col("agegroup_code") == "All") & F.col("case_info").isin(*CASECOUNT_DISEASES))
    best = rows.groupBy("country_code", "isoyw", "case_info").agg(
        F.max_by(F.struct("reported_cases", "pop_cov", "iso_weekstartdate"), nan_to_null(F.col("reported_cases")))
        .alias("r")
    )
    return best.select("country_code", "isoyw", "case_info", "r.reported_cases", "r.pop_cov", "r.iso_weekstartdate")


def incidence_from_counts(counts: DataFrame, locations: DataFrame, week_min: int = 202330) -> DataFrame:
    """ILI and ARI incidence per 100,000 from the long case-count feed."""
    rows = _casecount_rows(counts).where(F.col("isoyw") >= week_min)
    rows = rows.join(_by_code(locations), F.col("country_code") == F.col("_iso3"), "inner")
    rows = rows.where((F.col("pop_cov") > 0) & present(F.col("reported_cases")))
    return rows.select(
        F.concat(F.col("case_info"), F.lit(" incidence")).alias("target"),
        F.col("_iso2").alias("location"),
        F.date_add("iso_weekstartdate", 6).alias("truth_date"),
        isoyw_text(F.col("isoyw")).alias("year_week"),
        (F.col("reported_cases") / F.col("pop_cov") * 100000).alias("value"),
    )


def wide_counts(counts: DataFrame) -> DataFrame:
    """The case-count feed pivoted to ``<disease>_case`` and ``<disease>_pop_cov`` columns."""
    rows = counts.where((F.col("agegroup_code") == "All") & F.col("case_info").isin(*CASECOUNT_DISEASES))
    aggs = []
    for d in CASECOUNT_DISEASES:
        pick = F.max_by(F.struct("reported_cases", "pop_cov"),
                        F.when(F.col("case_info") == d, nan_to_null(F.col("reported_cases"))))
        aggs.append(pick.alias(d))
    wide = rows.groupBy("country_code", "isoyw", "iso_weekstartdate").agg(*aggs)
    cols = []
    for d in CASECOUNT_DISEASES:
        cols += [F.col(f"{d}.reported_cases").alias(f"{d.lower()}_case"), F.col(f"{d}.pop_cov").alias(f"{d.lower()}_pop_cov")]
    return wide.select("country_code", "isoyw", "iso_weekstartdate", *cols)


def incidence_from_wide_counts(wide: DataFrame, locations: DataFrame, week_min: int = 202330,
                               diseases=CASECOUNT_DISEASES) -> DataFrame:
    """Incidence per 100,000 from paired case and coverage columns, unpivoted by disease."""
    pairs = F.array(*[
        F.struct(F.lit(d).alias("disease"), F.col(f"{d.lower()}_case").alias("cases"),
                 F.col(f"{d.lower()}_pop_cov").alias("pop_cov"))
        for d in diseases
    ])
    long = wide.where(F.col("isoyw") >= week_min).select("country_code", "isoyw", "iso_weekstartdate", F.inline(pairs))
    long = long.where((F.col("pop_cov") > 0) & present(F.col("cases")))
    long = long.join(_by_code(locations), F.col("country_code") == F.col("_iso3"), "inner")
    return long.select(
        F.concat(F.col("disease"), F.lit(" incidence")).alias("target"),
        F.col("_iso2").alias("location"),
        F.date_add("iso_weekstartdate", 6).alias("truth_date"),
        isoyw_text(F.col("isoyw")).alias("year_week"),
        (F.col("cases") / F.col("pop_cov") * 100000).alias("value"),
    )


def positivity(virology: DataFrame, pathogen: str = "Influenza", subtype: str = "total") -> DataFrame:
    """Detections / tests per network, country and week, each from its first line."""
    rows = virology.where(
        (F.col("pathogen") == pathogen) & (F.col("pathogensubtype") == subtype)
        & F.col("indicator").isin("tests", "detections")
    )

    def first(ind):
        return F.min_by(F.col("value"), F.when(F.col("indicator") == ind, F.col("line_no")))

    per_key = rows.groupBy("network", "countryname", "yearweek").agg(
        first("tests").alias("tests"), first("detections").alias("detections")
    )
    t, d = nan_to_null(F.col("tests")), nan_to_null(F.col("detections"))
    return per_key.withColumn("positivity", F.when(t != 0, d / t))


def ili_plus(rates: DataFrame, virology: DataFrame, locations: DataFrame, convention: str = "iso") -> DataFrame:
    """ILI rate times influenza positivity for every age band.

    A country-week gets a positivity only when both networks report it; the
    listed countries use the non-sentinel value, the others the sentinel one.
    ``convention`` dates the weeks as in :func:`indicator_by_age`.
    """
    # Trimmed before grouping: a country under two spellings has one positivity per week.
    pos = positivity(virology.withColumn("countryname", trimmed("countryname"))).withColumnRenamed("countryname", "name")
    sentinel = pos.where(F.col("network") == "sentinel").select("name", "yearweek", F.col("positivity").alias("p_s"))
    other = pos.where(F.col("network") == "non-sentinel").select("name", "yearweek", F.col("positivity").alias("p_n"))
    both = sentinel.join(other, ["name", "yearweek"], "inner")
    r = with_location_by_name(rates.where(F.col("indicator") == "ILIconsultationrate"), locations)
    use_other = F.col("location_name").isin(*NON_SENTINEL_COUNTRIES)
    joined = r.join(both, (r["location_name"] == both["name"]) & (r["yearweek"] == both["yearweek"]), "left")
    p = F.when(use_other, F.col("p_n")).otherwise(F.col("p_s"))
    return joined.select(
        "location_name", F.col("_iso2").alias("iso2_code"), r["yearweek"],
        week_end(r["yearweek"], convention).alias("week_end_date"), "age",
        (F.col("value") * p).alias("value"),
        F.when(use_other, F.lit("non-sentinel")).otherwise(F.lit("sentinel")).alias("source"),
    )


def population_by_age(pop: DataFrame, locations: DataFrame, year: int = 2024, factor: int = 1000) -> DataFrame:
    """Population per age band for hub countries, thousands converted to whole persons (truncated)."""
    hub = small(locations.select("iso2_code", "location_name"))
    rows = pop.where(F.col("pop_year") == year).join(hub, "iso2_code", "inner")
    persons = F.when(present(F.col("pop_total")), (F.col("pop_total") * factor).cast("long"))
    return rows.select("location_name", "iso2_code", "age_grp", persons.alias("population"))


# First and last year of life in each age band of the rate feed; the last five-year band is open.
AGE_BANDS = {"00-04": (0, 4), "05-14": (5, 14), "15-64": (15, 64), "65+": (65, None), "total": (0, None)}
OLDEST = 100  # first year of the open five-year band
PER_HUNDRED = ("MT", "LU", "CY")  # report per 100 persons instead of per 100,000


def population_by_band(population: DataFrame, bands: dict[str, tuple[int, int | None]] = AGE_BANDS) -> DataFrame:
    """``iso2_code``, ``age`` and ``population`` of wider age bands, from the five-year bands that lie inside each.

    The population is null if one of these is absent or has no value.
    """
    first = F.regexp_extract("age_grp", r"^(\d+)(?:-\d+|\+)$", 1).try_cast("int")
    wide = F.array(*[F.struct(F.lit(name).alias("age"), F.lit(low).alias("low"), F.lit(OLDEST if high is None else high).alias("high"),
                              F.lit(((OLDEST if high is None else high) - low) // 5 + 1).alias("needed")) for name, (low, high) in bands.items()])
    parts = population.select("iso2_code", first.alias("first"), "population", F.explode(wide).alias("band")).where(F.col("first").between(F.col("band.low"), F.col("band.high")))
    return parts.groupBy("iso2_code", F.col("band.age").alias("age")).agg(
        F.when(F.count_distinct(F.when(F.col("population").isNotNull(), F.col("first"))) == F.first("band.needed"), F.sum("population")).alias("population"))


def influenza_burden(ili: DataFrame, population: DataFrame) -> DataFrame:
    """Weekly influenza cases per country and age band: the rates of :func:`ili_plus` times the persons of :func:`population_by_age`.

    Of several rates for one country, week and band the largest counts.
    """
    value = nan_to_null(F.col("value"))
    rate = F.when(F.col("iso2_code").isin(*PER_HUNDRED), value * 1000).otherwise(value)
    rates = (
        ili.where(F.col("iso2_code").isNotNull() & F.col("age").isin(*AGE_BANDS) & value.isNotNull())
        .groupBy("iso2_code", "yearweek", "age").agg(F.first("week_end_date").alias("week_end_date"), F.max(rate).alias("rate"))
    )
    return rates.join(population_by_band(population), ["iso2_code", "age"], "left").select(
        "iso2_code", "yearweek", "week_end_date", "age", "rate", "population", (F.col("rate") * F.col("population") / 100_000).alias("cases"))


def detect_new_data(incoming: DataFrame, published: DataFrame, week_min: str | None = "2023-W30",
                    data_source: str = "casecount_feed") -> DataFrame:
    """Per target: does the incoming feed's latest week differ from the published one?

    ``incoming`` has ``target`` and ``year_week``; ``published`` is truth rows.
    With nothing published the comparison is against ``week_min``; with
    ``week_min=None`` a target never published counts as updated.
    """
    new = incoming.groupBy("target").agg(F.max("year_week").alias("incoming_week"))
    old = (
        published.where(F.col("data_source") == data_source)
        .groupBy("target").agg(F.max("year_week").alias("published_week"))
    )
    out = new.join(old, "target", "left")
    if week_min is not None:
        out = out.withColumn("published_week", F.coalesce("published_week", F.lit(week_min)))
    return out.select(
        F.lit(data_source).alias("data_source"), "target", "incoming_week", "published_week",
        (~F.col("incoming_week").eqNullSafe(F.col("published_week"))).alias("updated"),
    )


def casecount_incoming(counts: DataFrame) -> DataFrame:
    """Targets and ``YYYY-Www`` weeks of the case-count feed's total-age ILI and ARI rows."""
    rows = counts.where((F.col("agegroup_code") == "All") & F.col("case_info").isin(*CASECOUNT_DISEASES))
    return rows.select(
        F.concat(F.col("case_info"), F.lit(" incidence")).alias("target"),
        isoyw_text(F.col("isoyw")).alias("year_week"),
    )


def feed_quality(rates: DataFrame, locations: DataFrame) -> DataFrame:
    """Every feed row with the first reason it cannot be used (NULL when usable)."""
    # The week's validity is tested once per row; the reason and the end date reuse it.
    rows = with_location_by_name(rates, locations).withColumn("_valid", valid_iso_week(F.col("yearweek")))
    reason = (
        F.when(~F.col("_valid"), F.lit("bad_week"))
        .when(~present(F.col("value")), F.lit("no_value"))
        .when(F.col("_iso2").isNull(), F.lit("unknown_country"))
    )
    return rows.select(
        "survtype", "countryname", F.col("_iso2").alias("location"), "yearweek",
        F.when(F.col("_valid"), iso_week_sunday(F.col("yearweek"))).alias("week_end_date"),
        "indicator", "age", "value", "pathogen", reason.alias("reason"),
    )
