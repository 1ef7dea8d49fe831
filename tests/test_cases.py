"""Small hand-computed cases for each operator's boundaries."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from hubcast.functions.weeks import (
    iso_week_sunday,
    last_weekday_on_or_before,
    monday_week_sunday,
    nearest_weekday,
    valid_iso_week,
)
from hubcast.operators import  scoring, surveillance


def d(text):
    return dt.date.fromisoformat(text)


JOINED = "model_id string, origin_date date, target string, horizon int, target_end_date date, location string, " \
         "level double, value double, truth double"


def joined(spark, truth, values=(8.0, 10.0, 12.0), levels=(0.25, 0.5, 0.75), model="a-m"):
    rows = [(model, d("2025-05-28"), "t", 1, d("2025-06-01"), "L", lv, v, truth) for lv, v in zip(levels, values)]
    return spark.createDataFrame(rows, JOINED)


@pytest.mark.parametrize("truth,want", [
    (15.0, (13 / 3, 2 / 3, 11 / 3, 0.0, 5.0)),
    (5.0, (13 / 3, 2 / 3, 0.0, 11 / 3, 5.0)),
    (10.0, (2 / 3, 2 / 3, 0.0, 0.0, 0.0)),
])
def test_weighted_interval_score(spark, truth, want):
    r = scoring.weighted_interval_score(joined(spark, truth)).first()
    got = (r.interval_score, r.dispersion, r.underprediction, r.overprediction, r.ae_median)
    assert all(math.isclose(a, b, abs_tol=1e-12) for a, b in zip(got, want))


def test_asymmetric_levels_give_null_parts_and_nan_gives_null(spark):
    r = scoring.weighted_interval_score(joined(spark, 15.0, levels=(0.25, 0.5, 0.9))).first()
    assert r.interval_score is not None and r.dispersion is None and r.overprediction is None
    r = scoring.weighted_interval_score(joined(spark, 15.0, values=(8.0, float("nan"), 12.0))).first()
    assert r.interval_score is None and r.ae_median is None


LONG = "origin_date date, target string, horizon int, target_end_date date, location string, team_id string, " \
       "model_id string, metric string, value_absolute double"


def contest(spark, pairs):
    rows = []
    for i, (b, x) in enumerate(pairs):
        key = (d("2025-05-28"), "t", 1, d("2025-06-01"), f"L{i}")
        rows.append(key + ("hubcore", "flatline", "WIS", b))
        rows.append(key + ("team", "model", "WIS", x))
    return spark.createDataFrame(rows, LONG)


def test_relative_skill_branches(spark):
    pairs = [(4.0, 2.0), (4.0, 0.0), (0.0, 4.0), (0.0, 0.0), (4096.0, 1.0), (None, 2.0)]
    got = scoring.relative_skill(contest(spark, pairs)).where(F.col("team_id") == "team")
    by_loc = {r.location: r.value_relative for r in got.collect()}
    assert by_loc == {"L0": 1.0, "L1": 10.0, "L2": -10.0, "L4": 12.0}


def test_ranks_and_rank_scores(spark):
    key = (d("2025-05-28"), "t", 1, d("2025-06-01"), "L")
    rows = [key + ("t", f"m{i}", "WIS", v) for i, v in enumerate([2.0, 2.0, 4.0, 6.0])]
    rows += [(d("2025-05-28"), "t", 1, d("2025-06-01"), "one", "t", "m", "WIS", 3.0)]
    rows += [(d("2025-05-28"), "t", 1, d("2025-06-01"), "two", "t", f"m{i}", "WIS", 3.0) for i in range(2)]
    df = spark.createDataFrame(rows, LONG)
    got = scoring.rank_score(scoring.rank_models(df)).collect()
    main = sorted((r.value_absolute, r.rank, r.rank_score) for r in got if r.location == "L")
    assert main == [(2.0, 1, 1.0), (2.0, 1, 1.0), (4.0, 3, 0.5), (6.0, 4, 0.0)]
    assert [r.rank_score for r in got if r.location == "one"] == [0.0]
    assert [r.rank_score for r in got if r.location == "two"] == [1.0, 1.0]


def test_count_models_counts_abbreviations(spark):
    key = (d("2025-05-28"), "t", 1, d("2025-06-01"), "L")
    rows = [key + (t, m, "WIS", 1.0) for t, m in [("alpha", "arima"), ("beta", "arima"), ("hub", "baseline")]]
    got = scoring.count_models(spark.createDataFrame(rows, LONG)).select("n_models").distinct().collect()
    assert [r.n_models for r in got] == [2]


MEMBERS = "model_id string, origin_date date, target string, horizon int, target_end_date date, location string, " \
          "output_type string, output_type_id string, value double"


def test_week_conventions(spark):
    df = spark.createDataFrame([("2020-W53",), ("2024-W01",), ("2025-W01",), ("2025-W54",), ("x",)], "w string")
    got = df.select("w", iso_week_sunday(F.col("w")).alias("iso"), monday_week_sunday(F.col("w")).alias("mon")).collect()
    got = {r.w: (r.iso, r.mon) for r in got}
    assert got["2020-W53"] == (d("2021-01-03"), d("2021-01-10"))
    assert got["2024-W01"] == (d("2024-01-07"), d("2024-01-07"))
    assert got["2025-W01"] == (d("2025-01-05"), d("2025-01-12"))
    assert got["2025-W54"] == (None, None) and got["x"] == (None, None)
    for y in range(1995, 2031):
        for w in (1, 26, 52):
            want = dt.date.fromisocalendar(y, w, 7)
            assert spark.range(1).select(iso_week_sunday(F.lit(f"{y}-W{w:02d}"))).first()[0] == want


def test_valid_iso_week_knows_53_week_years(spark):
    df = spark.createDataFrame([("2020-W53",), ("2021-W53",), ("2024-W00",)], "w string")
    assert [r[0] for r in df.select(valid_iso_week(F.col("w"))).collect()] == [True, False, False]


def test_fridays(spark):
    df = spark.createDataFrame([(d("2024-10-11"),), (d("2024-10-14"),), (d("2024-10-15"),)], "x date")
    got = df.select(last_weekday_on_or_before(F.col("x")), nearest_weekday(F.col("x"))).collect()
    assert [tuple(r) for r in got] == [(d("2024-10-11"), d("2024-10-11")), (d("2024-10-11"), d("2024-10-11")),
                                       (d("2024-10-11"), d("2024-10-18"))]


LOCS = "location_name string, iso2_code string, iso3_code string"


def test_incidence_from_wide_counts(spark):
    wide = spark.createDataFrame(
        [("FRA", 202401, d("2024-01-01"), 50.0, 200000.0, 1.0, 0.0)],
        "country_code string, isoyw int, iso_weekstartdate date, ili_case double, ili_pop_cov double, "
        "ari_case double, ari_pop_cov double")
    locs = spark.createDataFrame([("France", "FR", "FRA")], LOCS)
    got = surveillance.incidence_from_wide_counts(wide, locs).collect()
    assert [(r.target, r.value, r.truth_date, r.year_week) for r in got] == [
        ("ILI incidence", 25.0, d("2024-01-07"), "2024-W01")]


def test_ili_plus_network_choice(spark):
    rates = spark.createDataFrame(
        [("primary care syndromic", c, "2024-W05", "ILIconsultationrate", "total", 200.0, None, None)
         for c in ("France", "Malta", "Spain")],
        "survtype string, countryname string, yearweek string, indicator string, age string, value double, "
        "pathogen string, pathogentype string")
    vir = spark.createDataFrame(
        [(n, i, c, "2024-W05", "Influenza", "total", ind, v)
         for c in ("France", "Malta") for n, i, ind, v in
         [("sentinel", 1, "tests", 40.0), ("sentinel", 2, "detections", 10.0),
          ("non-sentinel", 1, "tests", 50.0), ("non-sentinel", 2, "detections", 5.0)]]
        + [("sentinel", 9, "Spain", "2024-W05", "Influenza", "total", "tests", 10.0)],
        "network string, line_no bigint, countryname string, yearweek string, pathogen string, "
        "pathogensubtype string, indicator string, value double")
    locs = spark.createDataFrame([("France", "FR", "FRA"), ("Malta", "MT", "MLT"), ("Spain", "ES", "ESP")], LOCS)
    got = {r.location_name: (r.value, r.source) for r in surveillance.ili_plus(rates, vir, locs).collect()}
    assert got == {"France": (50.0, "sentinel"), "Malta": (20.0, "non-sentinel"), "Spain": (None, "sentinel")}


def test_population_truncates(spark):
    pop = spark.createDataFrame([("FR", 2024, "0-4", 1.001), ("GB", 2024, "0-4", 5.0)],
                                "iso2_code string, pop_year int, age_grp string, pop_total double")
    locs = spark.createDataFrame([("France", "FR", "FRA")], LOCS)
    assert [r.population for r in surveillance.population_by_age(pop, locs).collect()] == [1000]


FORECAST = "model_id string, file_path string, origin_date date, target string, horizon int, " \
           "target_end_date date, location string, output_type string, output_type_id string, value double, " \
           "submitted_at timestamp"


PROJECTION = "file_path string, round_id string, scenario_id string, target string, location string, " \
             "pop_group string, horizon int, target_end_date date, output_type string, output_type_id string, " \
             "value double"


def test_deliveries_map_to_the_nearest_friday(spark):
    df = spark.createDataFrame([("2025-W22", d("2025-05-31")), ("2025-W22", d("2025-06-03")),
                                ("2025-W23", d("2025-06-06"))], "year_week string, received date")
    got = {(r.year_week, r.received): r.snapshot_date for r in surveillance.align_weeks(df, "received").collect()}
    assert got == {("2025-W22", d("2025-05-31")): d("2025-05-30"), ("2025-W22", d("2025-06-03")): d("2025-06-06"),
                   ("2025-W23", d("2025-06-06")): d("2025-06-06")}


def test_week_end_conventions_differ_when_the_year_starts_midweek(spark):
    df = spark.createDataFrame([("2025-W01",)], "w string")
    row = df.select(surveillance.week_end(F.col("w"), "iso").alias("iso"),
                    surveillance.week_end(F.col("w"), "monday").alias("monday")).first()
    assert (row.iso, row.monday) == (d("2025-01-05"), d("2025-01-12"))


def test_count_models_by_team(spark):
    rows = [("a", "arima", 1.0), ("b", "arima", 2.0), ("b", "naive", 3.0)]
    df = spark.createDataFrame(
        [(d("2025-05-28"), "t", 1, d("2025-06-01"), "L", team, model, "WIS", v) for team, model, v in rows],
        "origin_date date, target string, horizon int, target_end_date date, location string, team_id string, "
        "model_id string, metric string, value_absolute double")
    assert {r.n_models for r in scoring.count_models(df).collect()} == {2}
    assert {r.n_models for r in scoring.count_models(df, by_team=True).collect()} == {3}


def test_casecount_truth_publishes_only_targets_with_a_new_week(spark, tmp_path):
    from hubcast.plans import truth as truth_jobs

    folder = tmp_path / "tables"
    spark.createDataFrame([("Germany", "DE", "DEU"), ("England", "GB-ENG", "X09")],
                          "location_name string, iso2_code string, iso3_code string"
                          ).write.parquet(str(folder / "hub_locations.parquet"))
    counts = [
        # ILI reaches week 2025-W10 (new); ARI stops at 2025-W09, already published.
        ("DEU", 202510, d("2025-03-03"), "All", "ILI", 50.0, 100000.0),
        ("DEU", 202510, d("2025-03-03"), "All", "ILI", 70.0, 200000.0),  # a revised line: the larger count wins
        ("X09", 202510, d("2025-03-03"), "All", "ILI", 10.0, 0.0),       # no coverage: dropped
        ("DEU", 202509, d("2025-02-24"), "All", "ARI", 30.0, 100000.0),
        ("DEU", 202509, d("2025-02-24"), "0-4", "ILI", 99.0, 100000.0),  # not all ages
    ]
    spark.createDataFrame(counts, "country_code string, isoyw int, iso_weekstartdate date, agegroup_code string, "
                          "case_info string, reported_cases double, pop_cov double"
                          ).write.parquet(str(folder / "case_counts.parquet"))
    spark.createDataFrame([("ARI incidence", "DE", d("2025-03-02"), "2025-W09", 30.0, "casecount_feed", d("2025-03-07"))],
                          "target string, location string, truth_date date, year_week string, value double, "
                          "data_source string, snapshot_date date").write.parquet(str(folder / "target_truth.parquet"))
    got = truth_jobs.casecount_truth_job(spark, str(folder), as_of="2025-03-11").collect()
    assert [(r.target, r.location, r.truth_date, r.year_week, r.value, r.snapshot_date) for r in got] == [
        ("ILI incidence", "DE", d("2025-03-09"), "2025-W10", 35.0, d("2025-03-14"))]


def test_week_arithmetic_matches_python_calendar_for_forty_years(spark):
    texts = [f"{y}-W{w:02d}" for y in range(2000, 2041) for w in range(0, 55)]
    got = {r.w: (r.iso, r.valid, r.monday) for r in spark.createDataFrame([(t,) for t in texts], "w string").select(
        "w", iso_week_sunday(F.col("w")).alias("iso"), valid_iso_week(F.col("w")).alias("valid"),
        monday_week_sunday(F.col("w")).alias("monday")).collect()}
    for text in texts:
        year, week = int(text[:4]), int(text[6:])
        try:
            want_iso, want_valid = dt.date.fromisocalendar(year, week, 7), True
        except ValueError:
            want_iso, want_valid = None, False
        iso, valid, monday = got[text]
        assert valid == want_valid, text
        if want_valid:
            assert iso == want_iso, text
        if 1 <= week <= 53:
            first_monday = dt.datetime.strptime(f"{year}-W01-1", "%Y-W%W-%w").date()
            assert monday == first_monday + dt.timedelta(days=7 * (week - 1) + 6), text


def test_calendars_per_key_roll_forward_on_their_own(spark):
    from hubcast.operators import rounds

    def cal(hub, origin, latest):
        return [(hub, d(origin), h, 3, latest, d(origin) + dt.timedelta(days=7 * h - 3)) for h in (1, 2)]

    rows = cal("a", "2025-05-21", "False") + cal("a", "2025-05-28", " TRUE") + cal("b", "2025-06-11", "true")
    df = spark.createDataFrame(rows, "hub string, origin_date date, horizon int, submission_round int, "
                                     "is_latest string, target_end_date date")
    latest = {(r.hub, r.origin_date) for r in rounds.advance_round(df, keys=["hub"]).collect() if r.is_latest == "True"}
    assert latest == {("a", d("2025-06-04")), ("b", d("2025-06-18"))}
    rolled = rounds.advance_rounds_until(df, "2025-06-25", keys=["hub"]).collect()
    assert {(r.hub, r.origin_date) for r in rolled if r.is_latest == "True"} == {
        ("a", d("2025-06-25")), ("b", d("2025-06-25"))}
    assert sum(1 for r in rolled if r.hub == "a") == 2 * (2 + 4) and sum(1 for r in rolled if r.hub == "b") == 2 * 3
    assert all(r.target_end_date == r.origin_date + dt.timedelta(days=7 * r.horizon - 3) for r in rolled)


def test_unmatched_locations_are_kept_dropped_or_refused(spark):
    locs = spark.createDataFrame([("Germany", "DE", "DEU"), ("England", "GB-ENG", "X09")], LOCS)
    names = spark.createDataFrame([("Germany ",), ("Atlantis",)], "countryname string")
    kept = {r.countryname: r.location for r in surveillance.to_hub_locations(names, locs, "countryname").collect()}
    assert kept == {"Germany ": "DE", "Atlantis": None}
    dropped = surveillance.to_hub_locations(names, locs, "countryname", unmatched="drop").collect()
    assert [(r.countryname, r.location) for r in dropped] == [("Germany ", "DE")]
    codes = spark.createDataFrame([("X09",), ("DEU",)], "country_code string")
    got = {r.country_code: r.location for r in surveillance.to_hub_locations(codes, locs, "country_code", on="iso3").collect()}
    assert got == {"X09": "GB-ENG", "DEU": "DE"}
    with pytest.raises(ValueError, match="Atlantis"):
        surveillance.to_hub_locations(names, locs, "countryname", unmatched="error")
