"""Token ids of documents in binary files, in ascending order of the document's id.

Files are Parquet with one row per block of documents.  A block ranks its ids by
frequency and writes each rank in as few whole bytes as it needs: ``lengths`` holds
four 2-bit byte counts per control byte, ``data`` the bytes themselves.  Frequent
ids take one byte, and a reader finds all byte counts of a block by one table lookup.
Spark commits the files, so tasks that are run again leave no partial ones.

A null text has no ids besides the end id.  Rows without a document id come
first; rows that share an id are ordered by text.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from hubcast.llm.text import PUNCTUATION, WordTable, held
from hubcast.sources.hub_tables import small

# Byte counts of the four values that a control byte describes.
_BYTE_COUNTS = 1 + (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8)


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit ``values``."""
    values = values.astype("<u4")
    sizes = 1 + (values > 0xFF) + (values > 0xFFFF) + (values > 0xFFFFFF)
    codes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    codes[:len(values)] = sizes - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    return control.tobytes(), values.view(np.uint8).reshape(-1, 4)[np.arange(4) < sizes[:, None]].tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` values behind control and data bytes."""
    sizes = _BYTE_COUNTS[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    values = np.zeros((count, 4), np.uint8)
    values[np.arange(4) < sizes[:, None]] = np.frombuffer(data, np.uint8)
    return values.view("<u4").reshape(-1)


class _WordEncoder:
    """Ids of texts by a tokenizer that lower-cases, drops white space and splits letters from punctuation, so words can be encoded one by one."""

    def __init__(self, tokenizer: str):
        self.whole = Tokenizer.from_str(tokenizer)
        self.letters = Tokenizer(self.whole.model)  # lower-case ASCII letters need no preparation
        self.words = WordTable(self._word, 128_000_000)

    def _word(self, word: bytes) -> bytes:
        stem = word.rstrip(PUNCTUATION)
        if len(stem) < len(word) and stem.decode().isalpha():
            return self.words[stem] + self.words[word[len(stem):]]
        tokenizer = self.letters if word.isalpha() and word.islower() else self.whole
        return array("I", tokenizer.encode(word.decode(), add_special_tokens=False).ids).tobytes()

    def encode(self, text: str | None) -> bytes:
        raw = (text or "").encode()
        # Special tokens are matched before lower-casing, so texts that may hold one keep their case.
        return self.words.join((raw if b"<|" in raw else raw.lower()).replace(b"\n", b" ").split(b" "))


def _block(shard: int, block: int, keys: list, encoded: list[bytes]) -> dict:
    ids = np.frombuffer(b"".join(encoded), "<u4")
    counts = np.bincount(ids)
    by_rank = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
    ranks = np.zeros(len(counts), np.uint32)
    ranks[by_rank] = np.arange(len(by_rank))
    control, data = pack(ranks[ids])
    return {"shard": shard, "block": block, "n_ids": len(ids), "keys": keys, "sizes": [len(x) // 4 for x in encoded],
            "by_rank": by_rank.astype("<u4").tobytes(), "lengths": control, "data": data}


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text",
                      block_ids: int = 1_000_000) -> None:
    """Encode ``docs`` with the tokenizer in the JSON text ``tokenizer`` and write its ids below ``path``.

    The tokenizer must lower-case, drop white space and split letters from punctuation.
    ``end_id`` follows the ids of each document.  A block closes with the
    document that takes it past ``block_ids`` ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    schema = T.StructType([
        T.StructField("shard", T.IntegerType()), T.StructField("block", T.IntegerType()), T.StructField("n_ids", T.LongType()),
        T.StructField("keys", T.ArrayType(docs.schema[key].dataType)), T.StructField("sizes", T.ArrayType(T.IntegerType())),
        *(T.StructField(name, T.BinaryType()) for name in ("by_rank", "lengths", "data")),
    ])
    end = np.array([end_id], "<u4").tobytes()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, number = held(_WordEncoder, shared.value), TaskContext.get().partitionId(), 0
        keys, encoded, size, arrow = [], [], 0, None
        for batch in batches:
            arrow = arrow or pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("n_ids", pa.int64()), ("keys", pa.list_(batch.schema.field(0).type)),
                                        ("sizes", pa.list_(pa.int32())), ("by_rank", pa.binary()), ("lengths", pa.binary()), ("data", pa.binary())])
            for name, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                keys.append(name)
                encoded.append(encoder.encode(body.as_py()) + end)
                size += len(encoded[-1]) // 4
                if size >= block_ids:
                    yield pa.RecordBatch.from_pylist([_block(shard, number, keys, encoded)], arrow)
                    keys, encoded, size, number = [], [], 0, number + 1
        if keys:
            yield pa.RecordBatch.from_pylist([_block(shard, number, keys, encoded)], arrow)

    ordered = docs.select(key, text).repartitionByRange(key).sortWithinPartitions(key, text)
    ordered.mapInArrow(blocks, schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files below ``path``: ``key``, ``start`` (ids of all documents before it) and ``ids``.

    ``ids`` holds the document's ids, with its end id, as little-endian 32-bit integers.
    """
    files = spark.read.parquet(path)
    schema = T.StructType([
        T.StructField("shard", T.IntegerType()), T.StructField("block", T.IntegerType()), T.StructField("at", T.LongType()),
        T.StructField("key", files.schema["keys"].dataType.elementType), T.StructField("ids", T.BinaryType()),
    ])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.schema.field("keys").type.value_type
            for row in range(batch.num_rows):
                shard, block, n_ids, sizes, by_rank, lengths, data = (batch.column(name)[row].as_py() for name in
                                                                     ("shard", "block", "n_ids", "sizes", "by_rank", "lengths", "data"))
                ids = np.frombuffer(by_rank, "<u4")[unpack(lengths, data, n_ids)].tobytes()
                ends = np.cumsum(sizes)
                starts = ends - sizes
                yield pa.RecordBatch.from_arrays([
                    pa.array([shard] * len(sizes), pa.int32()), pa.array([block] * len(sizes), pa.int32()), pa.array(starts, pa.int64()),
                    batch.column("keys")[row].values.cast(keys), pa.array([ids[4 * a:4 * b] for a, b in zip(starts, ends)], pa.binary()),
                ], ["shard", "block", "at", "key", "ids"])

    # Offsets of shards, then of blocks in a shard, so that no window spans all blocks.
    shards = files.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start"))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (files.select("shard", "block", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("block_start"))
              .join(shards, "shard"))
    rows = files.select("shard", "block", "n_ids", "keys", "sizes", "by_rank", "lengths", "data").mapInArrow(documents, schema)
    return rows.join(small(starts), ["shard", "block"]).select("key", (F.col("shard_start") + F.col("block_start") + F.col("at")).alias("start"), "ids")
