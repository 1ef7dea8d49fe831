"""Current submission versions: newest upload per file, found over all of its rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from hubcast.operators import scoring
from hubcast.operators.submissions import current_submissions, drop_extreme_forecasts
from hubcast.sources import hub_tables

SCHEMA = ("model_id string, file_path string, origin_date date, target string, horizon int, "
          "target_end_date date, location string, output_type string, output_type_id string, "
          "value double, submitted_at timestamp")


def row(path, kind, level, value, ts):
    return ("a-b", path, dt.date(2025, 5, 28), "ILI incidence", 1, dt.date(2025, 6, 1), "DE", kind, level,
            value, dt.datetime(2025, 5, 26, ts))


def test_newest_upload_is_found_over_all_rows_even_when_filtered(spark):
    # The newer upload of f1 holds only a median row, so no quantile row of f1 is current.
    df = spark.createDataFrame([
        row("f1", "quantile", "0.5", 1.0, 1),
        row("f1", "median", None, 2.0, 2),
        row("f2", "quantile", "0.5", 3.0, 1),
        row("f2", "quantile", "0.5", 3.0, 1),
    ], SCHEMA)
    got = current_submissions(df, cluster_by=["location"], keep=F.col("output_type") == "quantile")
    assert [(r.file_path, r.value) for r in got.collect()] == [("f2", 3.0)]


def test_extreme_groups_drop_across_targets(spark):
    # Group maxima 30000 (kept), 30001 (dropped) and a missing value (dropped).
    rows = [
        ("m1", "p", None, "t1", 1, None, "L1", "quantile", "0.5", 30000.0, None),
        ("m1", "p", None, "t2", 1, None, "L1", "quantile", "0.5", 5.0, None),
        ("m1", "p", None, "t1", 1, None, "L2", "quantile", "0.5", 30001.0, None),
        ("m1", "p", None, "t2", 1, None, "L2", "quantile", "0.5", 1.0, None),
        ("m2", "p", None, "t1", 1, None, "L1", "quantile", "0.5", None, None),
        ("m2", "p", None, "t1", 2, None, "L1", "quantile", "0.5", 2.0, None),
        ("m3", "p", None, "t1", 1, None, "L1", "quantile", "0.5", float("nan"), None),
    ]
    got = drop_extreme_forecasts(spark.createDataFrame(rows, SCHEMA))
    assert sorted((r.model_id, r.location, r.target) for r in got.collect()) == [("m1", "L1", "t1"), ("m1", "L1", "t2")]


def forecasts_of(spark, data_dir):
    return hub_tables.table(spark, os.path.join(data_dir, "sf0.001"), "model_output")


def most_rows_of_a_task(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("keys", [None, scoring.TASK])
def test_rows_of_a_task_do_not_grow_with_the_table(spark, data_dir, monkeypatch, keys):
    monkeypatch.setattr(hub_tables, "ROWS_PER_TASK", 200)
    rows = current_submissions(forecasts_of(spark, data_dir), cluster_by=keys)
    assert most_rows_of_a_task(rows) < min(1000, rows.count() / 8)


def test_tasks_that_deal_out_rows_read_small_splits(spark, tmp_path):
    # Spark reckons each small file as 4 MB, so its usual splits would put 8 of these 64 into a task.
    path = str(tmp_path / "forecasts")
    one = spark.createDataFrame([row("f1", "quantile", "0.5", 1.0, 1)], SCHEMA)
    spark.range(0, 64, 1, 64).join(F.broadcast(one)).drop("id").write.parquet(path)
    forecasts = spark.read.parquet(path)
    assert current_submissions(forecasts).count() == 1
    assert most_rows_of_a_task(forecasts) <= 4
