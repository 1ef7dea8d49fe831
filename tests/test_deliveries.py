"""Deliveries of forecast files: the store, exact file names, files read back, and rounds that are stopped and go on.

All rows are made up for the tests.
"""

import datetime as dt
import os

import pytest

from hubcast.operators import  scoring, surveillance, truth
from hubcast.sources.hub_tables import table
from hubcast.sources.model_output import read_hub_folder, write_model_output

from compare import assert_same, spark_rows

DAY, LATER, END = dt.date(2025, 1, 1), dt.date(2025, 1, 8), dt.date(2025, 1, 5)
FORECAST = "model_id string, origin_date date, target string, horizon int, target_end_date date, location string, output_type string, output_type_id string, value double"
ODD_ROWS = [("a-m", DAY, "t", 1, END, "DE ", "quantile", "0.500", 1.5), ("a-m", DAY, 'say "x", y', None, None, "NA", "median", None, None), ("a-m", DAY, None, -1, END, " ", "quantile", "0.5", 1e-7),
            ("a-m", LATER, "t", 2, END, "FR", "quantile", "0.5", float("inf")), ("b-m x+y", DAY, "é", 1, END, "FR", "quantile", "0.5", 1e22)]


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_the_folder_reader_reads_what_the_library_writes(spark, tmp_path, fmt):
    rows = spark.createDataFrame(ODD_ROWS, FORECAST)
    write_model_output(rows, str(tmp_path / "out"), fmt)
    assert_same(spark_rows(read_hub_folder(spark, str(tmp_path / "out")).drop("file_path")), spark_rows(rows))


def scored(spark, rows):
    return spark.createDataFrame([(model, DAY, "t", None, END, place, score) for model, place, score in rows],
                                 "model_id string, origin_date date, target string, horizon int, target_end_date date, location string, interval_score double")


def test_pairwise_skill(spark):
    got = {row.model_id: row for row in scoring.pairwise_skill(scored(spark, [("A", "x", 2.0), ("B", "x", 4.0)]), "B").collect()}
    assert (round(got["A"].theta, 4), round(got["B"].theta, 4), got["A"].n_units, got["A"].n_opponents) == (0.7071, 1.4142, 1, 1)
    assert round(got["A"].relative_theta, 9) == 0.5
    # C shares no unit with A, D scored 0 only, and missing or infinite scores do not count.
    rows = [("A", "x", 2.0), ("B", "x", 4.0), ("B", "y", 3.0), ("C", "y", 3.0), ("D", "x", 0.0), ("A", "y", float("inf")), ("C", "x", None)]
    got = {row.model_id: (row.n_units, row.n_opponents, round(row.theta, 6), row.relative_theta) for row in scoring.pairwise_skill(scored(spark, rows), "none").collect()}
    assert got == {"A": (1, 1, round(0.5 ** 0.5, 6), None), "B": (2, 2, round(2 ** (1 / 3), 6), None), "C": (1, 1, 1.0, None), "D": (1, 0, 1.0, None)}


def test_sources_added_at_the_end_change_no_truth(spark):
    week = lambda source, place, value, day=LATER: (source, "t", place, END, "2025-W01", value, day)
    rows = [week("a", "x", 1.0), week("a", "x", 3.0), week("a", "y", None), week("b", "x", 9.0), week("b", "y", 5.0), week("b", "z", 7.0, DAY), week("c", "z", 2.0), week("c", "y", 8.0)]
    snapshots = spark.createDataFrame(rows, "data_source string, target string, location string, truth_date date, year_week string, value double, snapshot_date date")
    values = lambda sources: {row.location: (row.value, row.data_source) for row in truth.evaluation_truth(snapshots, sources).collect()}
    assert values(["a"]) == {"x": (3.0, "a")}
    assert values(["a", "b"]) == {"x": (3.0, "a"), "y": (5.0, "b")}
    assert values(["a", "b", "c"]) == values({"t": ["a", "b", "c"]}) == {"x": (3.0, "a"), "y": (5.0, "b"), "z": (2.0, "c")}


def test_population_of_a_band_needs_all_its_parts(spark):
    rows = [("DE", f"{age}-{age + 4}", 1) for age in range(0, 100, 5)] + [("DE", "100+", 1)] + [("FR", "0-4", 2), ("FR", "5-9", 3), ("FR", "10-14", None)]
    got = {(row.iso2_code, row.age): row.population for row in surveillance.population_by_band(spark.createDataFrame(rows, "iso2_code string, age_grp string, population long")).collect()}
    assert got == {("DE", "00-04"): 1, ("DE", "05-14"): 2, ("DE", "15-64"): 10, ("DE", "65+"): 8, ("DE", "total"): 21, ("FR", "00-04"): 2, ("FR", "05-14"): None, ("FR", "total"): None}


def test_a_nowcast_grows_like_earlier_reports(spark):
    day = lambda n: dt.date(2025, 1, 5) + dt.timedelta(days=n)
    # (place, week, snapshot, value): reports grew from 80 to 100 between delays 0 and 1, and never later.
    rows = [("x", 0, 3, 80.0), ("x", 0, 10, 100.0), ("x", 0, 17, 100.0), ("x", 14, 17, 40.0), ("x", 14, 17, 30.0), ("y", 7, 17, 6.0), ("y", 14, 17, None), ("z", 14, 17, float("inf"))]
    snapshots = spark.createDataFrame([("a", "t", place, day(week), "w", value, day(seen)) for place, week, seen, value in rows] + [("b", "t", "x", day(14), "w", 40.0, day(17))],
                                      "data_source string, target string, location string, truth_date date, year_week string, value double, snapshot_date date")
    got = {(row.data_source, row.location, row.truth_date): (row.delay, row.reported, row.factor, row.nowcast) for row in truth.nowcast(snapshots).collect()}
    assert got == {("a", "x", day(0)): (2, 100.0, 1.0, 100.0), ("a", "x", day(14)): (0, 40.0, 1.25, 50.0), ("a", "y", day(7)): (1, 6.0, 1.0, 6.0), ("b", "x", day(14)): (0, 40.0, 1.0, 40.0)}
