"""Training sequences of binary length, each from one document.

A document's token ids are cut into pieces whose lengths are powers of two: as many of the
longest length as fit, then one for each binary digit of the rest.  A piece is a sequence of its
own and needs no padding.  Batches are drawn from buckets of equal length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.llm.tasks import map_arrow
from clinlake.llm.tokens import word_encoder, word_tokenizer_path
from clinlake.llm.words import text_slices

MAX_LENGTH = 2048
END_ID = 1
_SCHEMA = "doc_id long, start long, length long, doc_tokens long, token_ids binary"


def binary_lengths(tokens: int, longest: int) -> list[int]:
    """Powers of two, falling, that add up to ``tokens``; ``longest`` is one and may repeat."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << k for k in reversed(range(longest.bit_length() - 1)) if rest >> k & 1]


def _pieces(batches: Iterator[pa.RecordBatch], definition: str, longest: int) -> Iterator[pa.RecordBatch]:
    encoder, end = word_encoder(definition), np.array([END_ID], "<u4").tobytes()
    for part in text_slices(batches, "text"):
        rows = []
        for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
            ids, start = encoder.encode(text or "") + end, 0
            for length in binary_lengths(len(ids) // 4, longest):
                rows.append((doc_id, start, length, len(ids) // 4, ids[4 * start:4 * (start + length)]))
                start += length
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, t) for x, t in zip(zip(*rows), [pa.int64()] * 4 + [pa.binary()])],
            ["doc_id", "start", "length", "doc_tokens", "token_ids"])


def pack(docs: DataFrame, tokenizer_path: str | None = None, max_length: int = MAX_LENGTH,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every document into sequences of at most ``max_length`` tokens, a power of two.

    Returns one row per sequence: ``doc_id``, ``start`` (the document's tokens before it),
    ``length`` (its bucket), ``doc_tokens`` (with the end token), ``sequence_id`` (unique in one
    run) and ``token_ids`` (little-endian unsigned 32-bit numbers).  A null or empty text gives
    the end token alone.  Rows that repeat are packed each; a null id stays null.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    with open(tokenizer_path or word_tokenizer_path(), encoding="utf-8") as file:
        definition = file.read()
    docs = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    return (map_arrow(docs, _pieces, _SCHEMA, definition=definition, longest=max_length)
            .withColumn("sequence_id", F.monotonically_increasing_id()))


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences into one folder per length, from which a loader draws equal-length batches."""
    sequences.withColumn("bucket", F.col("length")).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(path)
