"""Rows that must not be lost, multiplied or relabelled; all rows are made up for the tests."""

import datetime as dt
import gzip

import pytest

from hubcast.operators import  scoring, surveillance
from hubcast.sources.feeds import read_feed

DAY = dt.date(2025, 1, 5)


def test_gzip_content_is_found_in_any_of_many_files(spark, tmp_path):
    for i in range(101):
        (tmp_path / f"{i:03}.csv").write_text("iso2_code,pop_year,age_grp,pop_total\nFR,2024,0-4,1.0\n")
    assert read_feed(spark, str(tmp_path), "pop_estimates").count() == 101
    (tmp_path / "999.csv").write_bytes(gzip.compress(b"iso2_code,pop_year,age_grp,pop_total\nFR,2024,0-4,1.0\n"))
    with pytest.raises(ValueError, match="999.csv is gzip-compressed"):
        read_feed(spark, str(tmp_path), "pop_estimates")


def test_one_rate_row_stays_one_when_a_country_has_two_spellings(spark):
    virology = spark.createDataFrame(
        [(network, i, name, "2025-W01", "Influenza", "total", indicator, value) for i, (name, indicator, value) in enumerate(
            [("France", "tests", 10.0), ("France", "detections", 5.0), ("France ", "tests", 20.0), ("France ", "detections", 1.0)]) for network in ("sentinel", "non-sentinel")],
        "network string, line_no long, countryname string, yearweek string, pathogen string, pathogensubtype string, indicator string, value double")
    rates = spark.createDataFrame([("primary care", "France", "2025-W01", "ILIconsultationrate", "total", 100.0, None, None)],
                                  "survtype string, countryname string, yearweek string, indicator string, age string, value double, pathogen string, pathogentype string")
    locations = spark.createDataFrame([("France", "FR", "FRA")], "location_name string, iso2_code string, iso3_code string")
    assert [row.value for row in surveillance.ili_plus(rates, virology, locations).collect()] == [50.0]


@pytest.mark.parametrize("base, score, skill", [(2.0, float("inf"), -10.0), (float("inf"), 2.0, 10.0), (4.0, 1.0, 2.0), (float("inf"), float("inf"), None)])
def test_infinite_scores_keep_their_row(spark, base, score, skill):
    team, model = scoring.BASELINE_MODEL.split("-", 1)
    contest = {name: {"origin_date": DAY, "target_end_date": DAY, "horizon": 1}.get(name, "x") for name in scoring.CONTEST}
    rows = [{**contest, "team_id": team, "model_id": model, "value_absolute": base}, {**contest, "team_id": "a", "model_id": "b", "value_absolute": score}]
    got = {row.team_id: row.value_relative for row in scoring.relative_skill(spark.createDataFrame(rows)).collect()}
    assert got.get("a") == skill
