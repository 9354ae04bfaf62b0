"""Store a corpus as compact binary files of token ids, in ascending ``doc_id`` order.

Each id is replaced by its corpus-wide frequency rank, so the 256 most frequent ids take one byte. Ranks are encoded
with Stream VByte (Lemire, Kurz and Rupp, 2018): each value's one to four significant bytes go in a data stream, and a
separate control byte stores (length - 1) for four values, with the first value in its lowest two bits.

Directory layout:

* ``ranks.bin``: the token id of each rank, as unsigned 32-bit integers.
* ``tokens-<number>.bin``: blocks of whole documents. A block is ``_HEADER`` followed by the document ids (signed 64
  bits), their token counts (unsigned 32 bits), one null flag byte per document (1 for a null id), the control bytes
  and the data bytes. All numbers are little-endian.
* ``manifest``: a Parquet table listing the token files. It is committed last, so it marks the directory as complete.
"""

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardclock.llm.arrays import (
    to_binary_array,
    to_flat_bytes,
    sizes_to_offsets,
    slice_texts_by_bytes,
)
from wardclock.llm.encoding import Encoder
from wardclock.storage import files
from wardclock.storage.workspace import new_folder, work_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2

# Magic bytes, document count, token count, body size in bytes, and the CRC-32 of the body.
_HEADER = struct.Struct("<4sIQQI")
_MAGIC_BYTES = b"SVB1"
_BLOCK_BYTES = 1 << 20

# Maps each control byte to a mask of which of its four values' sixteen bytes are stored in the data stream.
_VBYTE_MASKS = (
    np.arange(4) <= (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3)[:, :, None]
).reshape(256, 16)


def token_file_index(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read them back and return each document's offset, length and checksum."""
    documents = spark.read.parquet(f"{input_dir}/documents.parquet")
    output_dir = output_dir or new_folder(spark, "token-files")
    write_token_files(
        documents,
        output_dir,
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        EOS_TOKEN_ID,
    )
    tokens_df = read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def write_token_files(
    documents: DataFrame, output_dir: str, tokenizer_path: str | Path, eos_id: int
) -> None:
    """Tokenize each text, append ``eos_id``, and write the ids to ``output_dir``, which must not already exist.

    Null or empty texts encode to just ``eos_id``, and long texts produce oversized blocks. Every row is written:
    duplicate ids are ordered deterministically by content hash, and null ids sort last. Frequency ties go to the
    smaller token id. Other columns are ignored. Empty input produces a complete directory with no token files.
    """
    spark = documents.sparkSession
    if files.exists(spark, output_dir):
        raise FileExistsError(f"{output_dir} exists already")
    encoder = Encoder(Path(tokenizer_path).read_text("utf-8"))
    vocab_size = max(eos_id, encoder.largest_id) + 1
    id_type = np.min_scalar_type(vocab_size - 1)
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in slice_texts_by_bytes(batch["text"])
        ):
            ids, offsets = broadcast_encoder.value.encode(chunk["text"], eos_id)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "ids": to_binary_array(ids.astype(id_type), offsets),
                }
            )

    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for chunk in (
            batch["ids"][rows]
            for batch in batches
            for rows in slice_texts_by_bytes(batch["ids"], _BLOCK_BYTES)
        ):
            counts += np.bincount(
                to_flat_bytes(chunk)[0].view(id_type), minlength=vocab_size
            )
        seen_ids = np.flatnonzero(counts)
        yield pa.record_batch({"id": seen_ids, "uses": counts[seen_ids]})

    with work_folder(spark) as work_dir:
        texts_df = documents.select(
            F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
        )
        texts_df.mapInArrow(encode, "doc_id long, ids binary").write.parquet(
            f"{work_dir}/ids", compression="zstd"
        )
        encoded_df = spark.read.parquet(f"{work_dir}/ids")

        # At most one row per vocabulary id is collected to the driver.
        counts_df = (
            encoded_df.select("ids")
            .mapInArrow(count_ids, "id long, uses long")
            .groupBy("id")
            .sum("uses")
        )
        frequencies = dict(counts_df.collect())
        ids_by_rank = np.array(
            sorted(
                range(vocab_size), key=lambda token_id: -frequencies.get(token_id, 0)
            ),
            "<u4",
        )
        files.write_bytes(spark, f"{output_dir}/ranks.bin", ids_by_rank.tobytes())

        ranks = np.argsort(ids_by_rank).astype(np.uint32)
        write_file = partial(
            _write_file,
            uri=files.to_arrow_uri(spark, output_dir),
            ranks=ranks,
            id_type=id_type,
        )
        sorted_df = encoded_df.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("ids"))
        manifest = sorted_df.mapInArrow(
            write_file, "file string, n_documents long, n_tokens long"
        )
        manifest.write.parquet(f"{output_dir}/manifest")


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read token files into one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``.

    ``start`` is the document's token offset in the corpus, and ``token_ids`` holds the original tokenizer ids as
    little-endian unsigned 32-bit integers. A corrupt or truncated file fails the read.
    """
    manifest = spark.read.parquet(f"{input_dir}/manifest")
    ids_by_rank = np.frombuffer(
        files.read_bytes(spark, f"{input_dir}/ranks.bin"), "<u4"
    )
    # An unpartitioned window is safe here because the manifest has only one row per file.
    start = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    partitioned_df = manifest.withColumn("start", start).repartition(
        max(manifest.count(), 1)
    )
    read_files = partial(
        _read_files, uri=files.to_arrow_uri(spark, input_dir), ids_by_rank=ids_by_rank
    )
    return partitioned_df.mapInArrow(
        read_files, "doc_id long, start long, n_tokens long, token_ids binary"
    )


def _write_file(
    batches: Iterator[pa.RecordBatch], uri: str, ranks: np.ndarray, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    """Write one partition to a hidden temporary file and move it into place, so task retries are idempotent."""
    blocks = (
        batch[rows]
        for batch in batches
        for rows in slice_texts_by_bytes(batch["ids"], _BLOCK_BYTES)
    )
    first_block = next(blocks, None)
    if first_block is None:
        return
    file_system, output_dir = FileSystem.from_uri(uri)
    file_name = f"tokens-{TaskContext.get().partitionId():08d}.bin"
    temp_path = f"{output_dir}/.{uuid.uuid4().hex}"
    n_documents = n_tokens = 0
    with file_system.open_output_stream(temp_path) as stream:
        for block in chain([first_block], blocks):
            data, offsets = to_flat_bytes(block["ids"])
            ids = data.view(id_type)
            sections = [
                block["doc_id"].fill_null(0).to_numpy().astype("<i8"),
                (np.diff(offsets) // ids.itemsize).astype("<u4"),
                block["doc_id"].is_null().to_numpy(zero_copy_only=False),
                *vbyte_encode(ranks.take(ids)),
            ]
            body = b"".join(section.tobytes() for section in sections)
            stream.write(
                _HEADER.pack(
                    _MAGIC_BYTES, len(block), len(ids), len(body), zlib.crc32(body)
                )
                + body
            )
            n_documents, n_tokens = n_documents + len(block), n_tokens + len(ids)
    file_system.move(temp_path, f"{output_dir}/{file_name}")
    yield pa.record_batch(
        {"file": [file_name], "n_documents": [n_documents], "n_tokens": [n_tokens]}
    )


def _read_files(
    batches: Iterator[pa.RecordBatch], uri: str, ids_by_rank: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Decode the files listed in the given manifest rows, one block at a time."""
    file_system, input_dir = FileSystem.from_uri(uri)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        start = entry["start"]
        with file_system.open_input_stream(f"{input_dir}/{entry['file']}") as stream:
            for doc_ids, counts, ids in read_blocks(stream, ids_by_rank):
                offsets = sizes_to_offsets(counts)
                columns = [
                    doc_ids,
                    start + offsets[:-1],
                    counts,
                    to_binary_array(ids, offsets),
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "start", "n_tokens", "token_ids"]
                )
                start += len(ids)
        if start != entry["start"] + entry["n_tokens"]:
            raise ValueError(
                f"{entry['file']} does not hold the tokens that the manifest lists"
            )


def read_blocks(
    stream: BinaryIO, ids_by_rank: np.ndarray
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield (document ids, token counts, token ids) for each block of an open token file, e.g. to feed a trainer."""
    while header := stream.read(_HEADER.size):
        magic, n_documents, n_tokens, body_size, checksum = _HEADER.unpack(header)
        if (
            magic != _MAGIC_BYTES
            or zlib.crc32(body := stream.read(body_size)) != checksum
        ):
            raise ValueError("a block of the token file is damaged")
        section_sizes = [
            8 * n_documents,
            4 * n_documents,
            n_documents,
            (n_tokens + 3) // 4,
        ]
        doc_ids, counts, null_mask, control, data = np.split(
            np.frombuffer(body, np.uint8), np.cumsum(section_sizes)
        )
        ids = ids_by_rank.take(vbyte_decode(control, data, n_tokens))
        yield pa.array(doc_ids.view("<i8"), mask=null_mask.view(bool)), counts.view(
            "<u4"
        ).astype(np.int64), ids


def vbyte_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned 32-bit ``values`` as Stream VByte control bytes and data bytes."""
    values = np.ascontiguousarray(values, "<u4")
    codes = np.zeros((len(values) + 3) // 4 * 4, np.uint8)
    for bits in (8, 16, 24):
        codes[: len(values)] += values >= 1 << bits
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    byte_mask = _VBYTE_MASKS.take(control, axis=0).ravel()[: values.nbytes]
    return control, values.view(np.uint8).take(np.flatnonzero(byte_mask))


def vbyte_decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode ``count`` values from ``vbyte_encode`` output, placing data bytes with one lookup per control byte."""
    decoded_bytes = np.zeros(4 * count, np.uint8)
    byte_mask = _VBYTE_MASKS.take(control, axis=0).ravel()[: len(decoded_bytes)]
    decoded_bytes[np.flatnonzero(byte_mask)] = data
    return decoded_bytes.view("<u4")
