"""Model metadata documents as a registry table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubcast.operators.submissions import normalised_metadata


def model_registry(metadata: DataFrame) -> DataFrame:
    """One row per document: stem, ``model_id``, designation, contributor count, parse status."""
    meta = normalised_metadata(metadata)
    stem = F.regexp_replace("file_name", r"\.(yml|yaml)$", "")
    emails = F.transform(F.coalesce(F.col("model_contributors.email"), F.array()), lambda e: F.trim(e))
    n = F.size(F.filter(emails, lambda e: e.isNotNull() & (e != "")))
    unreadable = F.col("team_abbr").isNull() | F.col("model_abbr").isNull() | F.col("designation").isNull()
    status = F.when(unreadable, F.lit("unreadable")).when(F.col("model_id") != stem, F.lit("name_mismatch"))
    return meta.select(
        "file_name", stem.alias("stem"), "model_id", "designation", n.cast("int").alias("n_contributors"),
        status.alias("parse_error"),
    )


DOCUMENT_SCHEMA = (
    "file_name string, team_abbr string, model_abbr string, team_model_designation string, "
    "model_contributors array<struct<email:string>>"
)


def _text(value):
    return None if value is None else str(value)


def _parse_documents(batches):
    """YAML text of each document to the registry's fields; unreadable documents give NULL fields."""
    import pandas as pd
    import yaml

    for pdf in batches:
        rows = []
        for name, text in zip(pdf["file_name"], pdf["value"]):
            try:
                doc = yaml.safe_load(text)
            except yaml.YAMLError:
                doc = None
            if not isinstance(doc, dict):
                doc = {}
            people = doc.get("model_contributors")
            emails = ([{"email": _text(p.get("email"))} for p in people if isinstance(p, dict)]
                      if isinstance(people, list) else None)
            rows.append({
                "file_name": name,
                "team_abbr": _text(doc.get("team_abbr")),
                "model_abbr": _text(doc.get("model_abbr")),
                "team_model_designation": _text(doc.get("team_model_designation")),
                "model_contributors": emails,
            })
        yield pd.DataFrame(rows, columns=["file_name", "team_abbr", "model_abbr", "team_model_designation",
                                          "model_contributors"])


def read_metadata_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A folder of model metadata documents (``.yml``/``.yaml``) as ``model_metadata`` rows.

    Each document is read whole as one row; the YAML is parsed per Arrow batch
    in ``mapInPandas``, since Spark has no YAML reader.  Documents are a few
    hundred bytes each, one per model.
    """
    docs = (
        spark.read.option("pathGlobFilter", "*.{yml,yaml}").text(folder, wholetext=True)
        .select(F.col("_metadata.file_name").alias("file_name"), "value")
    )
    return docs.mapInPandas(_parse_documents, DOCUMENT_SCHEMA)
