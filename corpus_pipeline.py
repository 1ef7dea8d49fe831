"""Raw documents to token ids, in stages that each read what the one before wrote.

Language identification drops texts in no known language, the n-gram join keeps one
document of each group of similar ones, decontamination drops documents with benchmark
passages, personal data is masked, and what is left is encoded.

Ids of documents may repeat or be null, so the first stage numbers the rows (``_row_id``).  The
table it writes fixes these numbers, and later stages keep or drop rows by them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubcast.llm import byte_bpe, decontamination, languages, ngram_join, personal_data
from hubcast.llm.queries import contaminated, tokenizer_file
from hubcast.session import run_folder
from hubcast.sources.hub_tables import table

# Texts in a learned language rarely fall below -1.6, those in others lie below -2.6.
LEAST_FIT = -2.0


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts without a letter, in a language or script that was not learned, and those where no language covers 40 % of the letters."""
    found = languages.language(spark, "text", languages.train(docs))
    kept = docs.withColumn("_row_id", F.monotonically_increasing_id()).withColumn("_found", found).where((F.col("_found.score") >= 0.4) & (F.col("_found.fit") >= LEAST_FIT))
    return kept.drop("_found")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each group of similar ones: that with the smallest id, and of several such rows the first; null ids come last."""
    ranked = docs.withColumn("_rank", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row_id"))
    groups = ngram_join.similar_groups(ranked, "_rank")
    copies = groups.where("_rank._row_id != component_id._row_id").select("_rank._row_id")
    return docs.join(copies, "_row_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents of which a twentieth or more is benchmark passages."""
    hits = decontamination.benchmark_hits(docs, table(spark, sf_dir, "benchmark"), "_row_id")
    return docs.join(hits.where(contaminated()).select("_row_id"), "_row_id", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data by its kind; ``n_chars`` follows the new text."""
    found = personal_data.personal_data(spark, "text", personal_data.train(docs))
    text = personal_data.masked(F.col("text"), F.col("_found.spans"))
    masked = docs.withColumn("_found", found).withColumn("text", text).drop("_found")
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Byte-level BPE ids of each text."""
    ids = byte_bpe.token_ids(spark, "text", tokenizer_file("byte_bpe_50k.tiktoken"))
    return docs.select("doc_id", "lang", "source", ids.alias("token_ids"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language identification", keep_known_languages),
    ("n-gram join", keep_one_of_similar),
    ("decontamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("byte-level encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; each stage's result stays in the shared work folder."""
    docs, root = table(spark, sf_dir, "documents"), run_folder(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{root}/stage={number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
