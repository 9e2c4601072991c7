"""Packing of documents into training sequences without padding.

Each document is cut into pieces whose lengths are powers of two, the longest
first, after the binary digits of its token count. Every piece is a sequence of
its own: none holds tokens of two documents and none needs padding. A training
loop takes batches from one ``length`` at a time, so all rows of a batch have
equal lengths.

A null text counts as empty and yields the closing id alone. Repeated rows are
packed once each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.batches import map_rows, texts_of
from kiln.llm.tokenizers import word_encoder
from kiln.sources.tables import read_table

SEQUENCES = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint"


def binary_lengths(n_tokens: int, longest: int) -> list[int]:
    """Powers of two, falling, that add up to ``n_tokens``; ``longest`` may repeat."""
    whole, rest = divmod(n_tokens, longest)
    return [longest] * whole + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def pack(docs: DataFrame, tokenizer: str = "word_bpe_49k.json", folder: str | None = None,
         end_id: int = 1, longest: int = 2048) -> DataFrame:
    """One row per sequence: its document, its place there and its token ids.

    ``ids`` holds little-endian unsigned 32-bit integers. ``longest`` must be a
    power of two. ``sequence_id`` is unique within the result.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    end = np.array([end_id], "<u4").tobytes()

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, starts, lengths, pieces, totals = [], [], [], [], []
        for row, data in enumerate(word_encoder(tokenizer, folder).encode(texts_of(batch))):
            data += end
            at = 0
            for length in binary_lengths(len(data) // 4, longest):
                rows.append(row)
                starts.append(at)
                lengths.append(length)
                pieces.append(data[at * 4:(at + length) * 4])
                totals.append(len(data) // 4)
                at += length
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()),
             pa.array(lengths, pa.int64()), pa.array(pieces, pa.binary()), pa.array(totals, pa.int64())],
            names=["doc_id", "start", "length", "ids", "doc_tokens"])

    rows = docs.select(F.col("doc_id").cast("bigint"), "text")
    return (map_rows(rows, cut, SEQUENCES)
            .withColumn("sequence_id", F.monotonically_increasing_id())
            .withColumn("offset", F.lit(0).cast("bigint")))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document went, with a checksum of its ids."""
    return (pack(read_table(spark, root, "documents"))
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                    "doc_tokens", "sequence_id", "offset"))
