"""Streams over split inputs and restarts; sinks round-trip and replace only what they write."""

import datetime as dt
import os

from pyspark.sql import functions as F
from hubcast.operators.submissions import current_submissions
from hubcast.operators.truth import current_truth, latest_snapshots
from hubcast.sources.hub_tables import table
from hubcast.sources.model_output import write_model_output
from hubcast.sources.sinks import publish_snapshot, write_by_key, write_chunked
from hubcast.streaming.intake import stream_forecast_intake
from hubcast.streaming.truth import stream_truth_snapshots, upsert_snapshots_in_order

from compare import assert_same, spark_rows


def split(df, folder, parts, name):
    """Write ``df`` as ``parts`` files into ``folder``, one file per random slice."""
    for i, piece in enumerate(df.randomSplit([1.0] * parts, seed=3)):
        piece.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"tmp-{name}-{i}"))
        written = [f for f in os.listdir(os.path.join(folder, f"tmp-{name}-{i}")) if f.endswith(".parquet")]
        os.rename(os.path.join(folder, f"tmp-{name}-{i}", written[0]), os.path.join(folder, f"{name}-{i}.parquet"))


def test_forecast_intake_over_batches_and_restart(spark, data_dir, tmp_path):
    rows = table(spark, os.path.join(data_dir, "sf0.001"), "model_output")
    src = str(tmp_path / "src")
    os.makedirs(src)
    split(rows.where(F.col("origin_date") < "2025-05-01"), src, 2, "early")
    first = stream_forecast_intake(spark, src, str(tmp_path / "store"), pattern="early-*.parquet", files_per_batch=1)
    assert first.count() > 0
    split(rows.where(~(F.col("origin_date") < "2025-05-01") | F.col("origin_date").isNull()), src, 3, "late")
    done = stream_forecast_intake(spark, src, str(tmp_path / "store"), pattern="*.parquet", files_per_batch=1)
    assert_same(spark_rows(done), spark_rows(current_submissions(rows)))


def test_forecast_intake_reads_a_table_of_parts(spark, data_dir, tmp_path):
    from hubcast.plans import io

    rows = table(spark, os.path.join(data_dir, "sf0.001"), "model_output").where("location = 'DE'")
    rows.repartition(3).write.parquet(str(tmp_path / "model_output.parquet"))
    assert_same(spark_rows(io.stream_forecast_intake(spark, str(tmp_path))), spark_rows(current_submissions(rows)))


def test_truth_stream_reads_a_table_of_parts(spark, data_dir, tmp_path):
    from hubcast.plans import io

    truth = table(spark, os.path.join(data_dir, "odd"), "target_truth")
    truth.repartition(3).write.parquet(str(tmp_path / "target_truth.parquet"))
    assert_same(spark_rows(io.stream_truth_snapshots(spark, str(tmp_path))), spark_rows(current_truth(truth)))


def test_truth_stream_and_ordered_upsert_equal_one_merge(spark, data_dir, tmp_path):
    truth = table(spark, os.path.join(data_dir, "odd"), "target_truth")
    src = str(tmp_path / "src")
    os.makedirs(src)
    split(truth, src, 3, "truth")
    want = spark_rows(current_truth(truth))
    assert_same(spark_rows(stream_truth_snapshots(spark, src, str(tmp_path / "stream"), files_per_batch=1)), want)
    root = str(tmp_path / "upsert")
    assert_same(spark_rows(upsert_snapshots_in_order(spark, truth, root)), want)
    assert_same(spark_rows(upsert_snapshots_in_order(spark, truth, root)), want)


def test_model_output_round_trip_and_partition_overwrite(spark, data_dir, tmp_path):
    rows = current_submissions(table(spark, os.path.join(data_dir, "odd"), "model_output"))
    cols = ["model_id", "origin_date", "target", "horizon", "target_end_date", "location", "output_type",
            "output_type_id", "value"]
    root = str(tmp_path / "model-output")
    back = write_model_output(rows, root)
    norm = F.when(F.col("output_type_id") == "", None).otherwise(F.col("output_type_id"))
    assert_same(spark_rows(back.withColumn("output_type_id", norm)), spark_rows(rows.select(*cols).withColumn("output_type_id", norm)))
    one = rows.where(F.col("origin_date") == rows.agg(F.max("origin_date")).first()[0]).withColumn("value", F.lit(1.0))
    again = write_model_output(one, root)
    assert again.count() == rows.count() - rows.join(one.select("model_id", "origin_date").distinct(),
                                                     ["model_id", "origin_date"], "left_semi").count() + one.count()


def test_snapshots_keep_older_dates(spark, data_dir, tmp_path):
    truth = table(spark, os.path.join(data_dir, "sf0.001"), "target_truth")
    newest = latest_snapshots(truth)
    root = str(tmp_path / "truth")
    older = newest.withColumn("snapshot_date", F.date_sub("snapshot_date", 7)).withColumn("value", F.lit(0.0))
    publish_snapshot(older, root)
    latest = publish_snapshot(newest, root)
    assert_same(spark_rows(latest.drop("snapshot_date")),
                spark_rows(newest.select("target", "location", "truth_date", "year_week", "value", "data_source")))
    stored = spark.read.parquet(os.path.join(root, "snapshots"))
    assert stored.select("snapshot_date").distinct().count() == 2


def test_chunked_export_and_export_by_key(spark, data_dir, tmp_path):
    rows = table(spark, os.path.join(data_dir, "sf0.001"), "model_output")
    manifest = write_chunked(rows, str(tmp_path / "parts"), max_records=5000).collect()
    assert sum(r.n_rows for r in manifest) == rows.count()
    assert max(r.n_rows for r in manifest) <= 5000 and len({r.part_path for r in manifest}) == len(manifest)
    blocks = write_chunked(rows, str(tmp_path / "blocks"), max_records=5000, fmt="parquet").collect()
    assert sum(r.n_rows for r in blocks) == rows.count() and max(r.n_rows for r in blocks) <= 5000
    proj = table(spark, os.path.join(data_dir, "sf0.001"), "scenario_output")
    chunks = write_by_key(proj, str(tmp_path / "chunks"), isolate=("target", "administered_doses")).collect()
    assert sum(r.n_rows for r in chunks) == proj.count()
    doses = proj.where(F.col("target") == "administered_doses").count()
    assert {r.chunk: r.n_rows for r in chunks}.get("administered_doses", 0) == doses


def test_exported_parts_are_compressed_and_keep_their_header(spark, data_dir, tmp_path):
    import gzip

    rows = table(spark, os.path.join(data_dir, "sf0.001"), "model_output")
    parts = write_chunked(rows, str(tmp_path / "parts"), max_records=5000).collect()
    for part in parts:
        with gzip.open(part.part_path.removeprefix("file:"), "rt") as lines:
            assert next(lines).rstrip("\n") == ",".join(rows.columns)
            assert sum(1 for _ in lines) == part.n_rows


def test_upsert_one_snapshot_at_a_time_and_resumed_equal_one_merge(spark, data_dir, tmp_path):
    truth = table(spark, os.path.join(data_dir, "odd"), "target_truth")
    want = spark_rows(current_truth(truth))
    stepwise = upsert_snapshots_in_order(spark, truth, str(tmp_path / "stepwise"), batch_size=1)
    assert_same(spark_rows(stepwise), want)
    dates = sorted(r[0] for r in truth.select("snapshot_date").distinct().collect())
    root = str(tmp_path / "resumed")
    # A first run that saw only the older half of the snapshots, then a run over all of them.
    upsert_snapshots_in_order(spark, truth.where(truth.snapshot_date <= dates[len(dates) // 2]), root)
    assert_same(spark_rows(upsert_snapshots_in_order(spark, truth, root)), want)


def test_hub_folder_lines_up_columns_by_header(spark, tmp_path):
    from hubcast.sources.model_output import read_hub_folder

    root = tmp_path / "model-output"
    (root / "a-m").mkdir(parents=True)
    (root / "b-m").mkdir()
    (root / "a-m" / "2025-05-28-a-m.csv").write_text(
        "origin_date,target,horizon,target_end_date,location,output_type,output_type_id,value\n"
        "2025-05-28,ILI incidence,1,2025-06-01,DE,quantile,0.5,1.5\n")
    # Another writer's order, a quoted header, and Namibia's code, which must not read as NULL.
    (root / "b-m" / "2025-05-28-b-m.csv").write_text(
        '"origin_date","target","target_end_date","horizon","location","output_type","output_type_id","value"\n'
        "2025-05-28,ILI incidence,2025-06-01,1,NA,median,,2.5\n")
    got = sorted((r.model_id, r.horizon, str(r.target_end_date), r.location, r.output_type_id, r.value)
                 for r in read_hub_folder(spark, str(root)).collect())
    assert got == [("a-m", 1, "2025-06-01", "DE", "0.5", 1.5), ("b-m", 1, "2025-06-01", "NA", None, 2.5)]


def test_hub_folder_reads_csv_and_parquet_submissions_together(spark, tmp_path):
    import pandas as pd

    from hubcast.sources.model_output import read_hub_folder

    root = tmp_path / "model-output"
    (root / "a-m").mkdir(parents=True)
    (root / "c-m").mkdir()
    (root / "a-m" / "2025-05-28-a-m.csv").write_text(
        "origin_date,target,horizon,target_end_date,location,output_type,output_type_id,value\n"
        "2025-05-28,ILI incidence,1,2025-06-01,DE,quantile,0.5,1.5\n")
    pd.DataFrame({"origin_date": [dt.date(2025, 5, 28)], "target": ["ILI incidence"], "horizon": [2],
                  "target_end_date": [dt.date(2025, 6, 8)], "location": ["FR"], "output_type": ["median"],
                  "output_type_id": pd.Series([None], dtype="string"), "value": [3.5]}).to_parquet(root / "c-m" / "2025-05-28-c-m.parquet")
    # Another writer's file with a 32-bit horizon.
    (root / "d-m").mkdir()
    spark.createDataFrame([(dt.date(2025, 5, 28), "ILI incidence", 3, dt.date(2025, 6, 15), "ES", "quantile", "0.5", 4.5)],
                          "origin_date date, target string, horizon int, target_end_date date, location string, "
                          "output_type string, output_type_id string, value double").toPandas().astype(
        {"horizon": "int32"}).to_parquet(root / "d-m" / "2025-05-28-d-m.parquet")
    got = sorted((r.model_id, r.horizon, r.location, r.value) for r in read_hub_folder(spark, str(root)).collect())
    assert got == [("a-m", 1, "DE", 1.5), ("c-m", 2, "FR", 3.5), ("d-m", 3, "ES", 4.5)]
    assert sorted(r.model_id for r in read_hub_folder(spark, str(root), fmt="parquet").collect()) == ["c-m", "d-m"]
