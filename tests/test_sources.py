"""Raw sources round-trip: feeds as CSV, round configurations as JSON, metadata as YAML."""

import gzip
import json
import os

import pytest
import yaml
from pyspark.sql import functions as F

from hubcast.sources.feeds import FEEDS, read_feed
from hubcast.sources.hub_tables import table
from hubcast.sources.metadata import read_metadata_documents

from compare import assert_same, spark_rows


def write_csv(df, path, **options):
    keep_spaces = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    df.coalesce(1).write.mode("overwrite").options(header=True, **keep_spaces, **options).csv(path)


def test_feeds_read_back_from_plain_and_gzip_csv(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "odd")
    rates = table(spark, folder, "surv_rates")
    write_csv(rates, str(tmp_path / "rates"))
    assert_same(spark_rows(read_feed(spark, str(tmp_path / "rates"), "surv_rates")),
                spark_rows(rates.select(*FEEDS["surv_rates"])))

    # Case counts as published: upper-case headers, gzip.
    counts = table(spark, folder, "case_counts")
    write_csv(counts.select([F.col(c).alias(c.upper()) for c in counts.columns]), str(tmp_path / "counts"),
              compression="gzip")
    assert any(f.endswith(".csv.gz") for f in os.listdir(tmp_path / "counts"))
    assert_same(spark_rows(read_feed(spark, str(tmp_path / "counts"), "case_counts")),
                spark_rows(counts.select(*FEEDS["case_counts"])))

    # Population with the published file's header names.
    pop = table(spark, folder, "pop_estimates")
    published = pop.select(F.col("iso2_code").alias("ISO2_code"), F.col("pop_year").alias("Time"),
                           F.col("age_grp").alias("AgeGrp"), F.col("pop_total").alias("PopTotal"))
    write_csv(published, str(tmp_path / "pop"))
    assert_same(spark_rows(read_feed(spark, str(tmp_path / "pop"), "pop_estimates")),
                spark_rows(pop.select(*FEEDS["pop_estimates"])))


def test_virology_lines_are_numbered_across_file_splits(spark, data_dir, tmp_path):
    virology = table(spark, os.path.join(data_dir, "sf0.01"), "virology_reports")
    columns = list(FEEDS["virology_reports"])
    sentinel = virology.where(F.col("network") == "sentinel")
    write_csv(sentinel.orderBy("line_no").select(*columns), str(tmp_path / "sentinel"))
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")  # several splits for one file
    try:
        back = read_feed(spark, str(tmp_path / "sentinel"), "virology_reports", network="sentinel")
        assert back.rdd.getNumPartitions() > 1
        assert_same(spark_rows(back), spark_rows(sentinel))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)


def test_metadata_documents_read_back_as_registry_rows(spark, data_dir, tmp_path):
    metadata = table(spark, os.path.join(data_dir, "odd"), "model_metadata")
    folder = tmp_path / "model-metadata"
    folder.mkdir()
    for r in metadata.collect():
        doc = {k: getattr(r, k) for k in ("team_abbr", "model_abbr", "team_model_designation")
               if getattr(r, k) is not None}
        if r.model_contributors is not None:
            doc["model_contributors"] = [{"name": "x", "email": p.email} for p in r.model_contributors]
        (folder / r.file_name).write_text(yaml.safe_dump(doc))
    # A document that does not parse (made up for the test): its fields read as NULL.
    (folder / "broken-doc.yml").write_text("team_abbr: [unclosed\n")
    (folder / "notes.txt").write_text("not a metadata document")
    got = read_metadata_documents(spark, str(folder))
    broken = spark.createDataFrame([("broken-doc.yml", None, None, None, None)], got.schema)
    assert_same(spark_rows(got), spark_rows(metadata.select(*got.columns).unionByName(broken)))


def test_gzip_content_named_csv_is_refused(spark, tmp_path):
    path = tmp_path / "population.csv"
    path.write_bytes(gzip.compress(b"ISO2_code,Time,AgeGrp,PopTotal\nFR,2024,0-4,1.0\n"))
    with pytest.raises(ValueError, match="is gzip-compressed; name it with a .gz extension"):
        read_feed(spark, str(path), "pop_estimates")
    renamed = tmp_path / "population.csv.gz"
    renamed.write_bytes(path.read_bytes())
    assert read_feed(spark, str(renamed), "pop_estimates").collect()[0].pop_total == 1.0
