"""Build training sequences by power-of-two decomposition (Pouransari et al., "Dataset Decomposition", 2024).

Each document is split by the binary representation of its length: with a limit of 2048, 4,900 tokens become 2048 +
2048 + 512 + 256 + 32 + 4. Each segment is a separate sequence, and sequences of equal length form a bucket from which
full batches are sampled. As a result, no sequence crosses a document boundary or needs padding.
"""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardclock.llm.arrays import to_binary_array, concat_ranges, slice_texts_by_bytes
from wardclock.llm.encoding import Encoder
from wardclock.operators.joins import fits_in_broadcast
from wardclock.storage.workspace import new_folder

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
MAX_LENGTH = 2048

_ID_BYTES = 4


def pack_corpus_sequences(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack a corpus and return each segment's location in the training sequences, with a checksum of its token ids."""
    documents = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(documents, tokenizer_path, END_ID, MAX_LENGTH).drop(
        "token_ids"
    )


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | Path,
    eos_token_id: int,
    max_length: int = MAX_LENGTH,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the segments to the new directory ``output_dir``, partitioned by length, and return one row per segment.

    * ``sequence_id`` numbers the sequences consecutively from 0, longest bucket first. A segment fills its sequence, so
      its ``offset`` is always 0.
    * ``token_ids`` holds ``length`` token ids as little-endian unsigned 32-bit integers; ``ids_crc32`` is their CRC-32.
    * ``start`` is the token offset in document ``doc_id``, and ``doc_tokens`` is its token count, including EOS.

    Null or empty text produces one sequence containing only ``eos_token_id``; long text is never truncated. Every row
    is packed, even with a null or duplicate id. Other columns are ignored, and empty input produces no sequences.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    spark = documents.sparkSession
    output_dir = output_dir or new_folder(spark, "sequences")
    chunks = _encode_in_chunks(documents, tokenizer_path, eos_token_id, max_length)

    # Split each chunk into one segment per set bit of its size, with the higher bits' segments first.
    size, length = F.col("size"), F.col("length")
    segment_offset = size - size % (2 * length)
    segments = (
        chunks.withColumn(
            "length",
            F.explode(F.lit([1 << bit for bit in range(max_length.bit_length())])),
        )
        .filter(size.bitwiseAND(length) > 0)
        .select(
            "doc_id",
            (F.col("start") + segment_offset).alias("start"),
            "doc_tokens",
            F.col("token_ids")
            .substr(segment_offset * _ID_BYTES + 1, length * _ID_BYTES)
            .alias("token_ids"),
            length.cast("long"),
        )
    )
    segments.write.partitionBy("length").parquet(output_dir)

    # Number sequences in storage order. The running sum processes one row per file, avoiding a shuffle of the token ids.
    sequences = (
        spark.read.schema(segments.schema)
        .parquet(output_dir)
        .select("*", "_metadata.file_name", "_metadata.row_index")
    )
    preceding_rows = F.sum("count").over(
        Window.orderBy(F.desc("length"), "file_name")
    ) - F.col("count")
    file_offsets = (
        sequences.groupBy("file_name", "length")
        .count()
        .withColumn("before", preceding_rows)
        .groupBy("file_name")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("length", "before"))).alias(
                "first_ids"
            )
        )
    )
    return sequences.join(
        F.broadcast(file_offsets) if fits_in_broadcast(file_offsets) else file_offsets,
        "file_name",
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        (F.col("first_ids")[length] + F.col("row_index")).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
        "token_ids",
    )


def _encode_in_chunks(
    documents: DataFrame, tokenizer_path: str | Path, eos_token_id: int, max_length: int
) -> DataFrame:
    """Tokenize each document into rows of ``max_length`` tokens (the last may be shorter) to bound row size."""
    encoder = documents.sparkSession.sparkContext.broadcast(
        Encoder(Path(tokenizer_path).read_text("utf-8"))
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sub_batch in (
            batch[rows]
            for batch in batches
            for rows in slice_texts_by_bytes(batch["text"])
        ):
            token_ids, offsets = encoder.value.encode(sub_batch["text"], eos_token_id)
            doc_tokens = np.diff(offsets)
            chunk_counts = (doc_tokens + max_length - 1) // max_length
            doc_indices = np.repeat(np.arange(len(sub_batch)), chunk_counts)
            starts = (
                concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * max_length
            )
            bounds = np.append(offsets[doc_indices] + starts, len(token_ids))
            yield pa.record_batch(
                {
                    "doc_id": sub_batch["doc_id"].take(doc_indices),
                    "start": starts,
                    "doc_tokens": doc_tokens[doc_indices],
                    "size": np.diff(bounds).astype(np.int32),
                    "token_ids": to_binary_array(
                        token_ids.astype("<u4", copy=False), bounds
                    ),
                }
            )

    texts = documents.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )
    return texts.mapInArrow(
        encode, "doc_id long, start long, doc_tokens long, size int, token_ids binary"
    )
