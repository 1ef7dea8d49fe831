"""The text operators over a folder with the tables ``documents``, ``benchmark`` and ``conversations``.

Each function returns one row per document (or conversation), with digests in place
of long results, so that results of two runs can be compared.  Tokenizer files come from the folder that
``TOKENIZER_DIR`` names unless another is given.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hubcast.llm import (alignment, byte_bpe, chat_format, decontamination, fertility, languages, minmax, ngram_filter, ngram_join, personal_data, phrases, sharding,
                         token_files)
from hubcast.session import cut_lineage, run_folder
from hubcast.sources.hub_tables import table


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file of ``folder``, which defaults to the one ``TOKENIZER_DIR`` names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def id_remainder(key: str, divisor: int) -> Column:
    """Remainder of the CRC-32 of a key's text: a split into folds that stays when rows are added."""
    return F.pmod(F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")), F.lit(divisor))


def sha256(text: Column) -> Column:
    """Lower-case hex digest of a text's UTF-8 bytes."""
    return F.sha2(text.cast("binary"), 256)


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Every conversation as one training text: its turns and the text to learn from, as read back from it."""
    formatted = cut_lineage(chat_format.format_trees(chat_format.threads(conversations)))
    read = formatted.select(F.col("conversation").alias("conv_id"), "formatted", chat_format.read_turns(F.col("formatted")).alias("turns"),
                            chat_format.read_trained_text(F.col("formatted"), F.col("loss_spans")).alias("trained"))
    lines = F.array_join(F.transform("turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), sha256(lines).alias("turns_sha256"),
                       F.length("trained").cast("long").alias("loss_chars"), sha256(F.col("trained")).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))


def byte_level_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE ids of every document, and the bytes that they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = table(spark, folder, "documents").select("doc_id", byte_bpe.token_ids(spark, "text", ranks).alias("ids"))
    decoded = encoded.select("doc_id", "ids", byte_bpe.decoded_bytes(spark, "ids", ranks).alias("decoded"))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), sha256(F.array_join("ids", " ")).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def span_list(spans: str | Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start.cast("string"), x.end.cast("string"))), ",")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of well-formed spans, and all spans."""
    docs = table(spark, folder, "documents")
    found = docs.select("doc_id", personal_data.personal_data(spark, "text", personal_data.train(docs)).alias("x")).select("doc_id", "x.*")
    others = [F.size(F.array_remove("found.kind", kind)) for kind in personal_data.KINDS]
    return found.select("doc_id", *[(F.size("found") - rest).cast("long").alias(f"n_{kind}") for kind, rest in zip(personal_data.KINDS, others)],
                        sha256(span_list("found")).alias("base_sha256"), span_list("spans").alias("spans"))


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under the model of n-gram counts; a seventh of the documents is held out."""
    docs = table(spark, folder, "documents")
    held_out = id_remainder("doc_id", 7) == 2
    scored = ngram_filter.score(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in a passage of a benchmark item; from a twentieth on it is contaminated."""
    hits = decontamination.benchmark_hits(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    ids = F.array_join(F.sort_array(F.transform("items", lambda item: item.cast("string"))), ",")
    return hits.select("doc_id", F.col("n_words").cast("long"), F.col("n_hit").cast("long"), F.size("items").cast("long").alias("n_items"),
                       sha256(ids).alias("items_sha256"), contaminated().alias("contaminated"))


def contaminated() -> Column:
    """Whether at least a twentieth of a document's words lies in benchmark passages."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return ngram_join.similar_groups(table(spark, folder, "documents"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the ids of all documents to binary files and lists what they hold, read back from them."""
    path = run_folder(spark, "token_files")
    token_files.write_token_files(table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json").decode(), end_id=2)
    return token_files.read_token_files(spark, path).select(
        F.col("key").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def balanced_shards(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Every document in one of ``shards`` shards of near-equal size."""
    rows = sharding.slotted(table(spark, folder, "documents"))
    sizes = cut_lineage(sharding.slot_sizes(rows))
    path = run_folder(spark, "slot_map")
    sharding.write_map(sharding.first_map(spark, shards), path, 1)
    sharding.write_map(sharding.rebalanced(sharding.read_map(spark, path, 1), sizes, shards), path, 2)
    return sharding.placed(rows, sharding.read_map(spark, path, 2), sizes).select(
        F.col("key").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labels of three quarters of them."""
    docs = table(spark, folder, "documents")
    held_out = id_remainder("doc_id", 4) == 2
    model = languages.train(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), languages.language(spark, "text", model).alias("x")).select(
        "doc_id", "held_out", F.col("x.lang").alias("lang_pred"), "x.score", F.size("x.spans").alias("n_spans"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the plain quality rules and split into tokens as others of their script do."""
    docs = table(spark, folder, "documents")
    measured = fertility.measures(spark, "text", tokenizer_file("piece_bpe_32k.model"))
    return fertility.verdicts(cut_lineage(docs.select("doc_id", measured.alias("x")).select("doc_id", "x.*"))).select(
        "doc_id", *fertility.COUNTS, "base_failed", "kept", "script", "n_tokens", *fertility.MEASURES)


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words go together most."""
    return phrases.collocations(table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to; the document with the smallest id of each is kept."""
    return minmax.near_duplicates(table(spark, folder, "documents")).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary overlap in every document."""
    return alignment.alignments(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model"))
