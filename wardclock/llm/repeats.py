"""Exact substring deduplication (Lee et al., 2022) using a distributed enhanced suffix array.

1. Store the corpus as compressed document blocks, giving every byte a stable address without requiring unique ids.
2. Split each block into overlapping passages so that identical text windows fall in passages with the same anchor.
   Sort only the anchor hashes to find the recurring anchors.
3. Shuffle only the passages with recurring anchors, partitioning by anchor to co-locate identical windows. Each task
   sorts its suffixes and scans the longest common prefix (LCP) interval tree for maximal repeats, comparing bytes
   rather than hashes.
4. Join the occurrences back to their blocks and remove all but the first occurrence of each repeat group.

Skewed anchors, which have too many occurrences for one task, are handled separately. Their passages are deduplicated,
the suffixes are sorted across the cluster, and the same tree is scanned in slices, so no task collects a whole group.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardclock.llm.arrays import (
    to_binary_array,
    slice_by_size,
    to_flat_bytes,
    sizes_to_offsets,
    concat_ranges,
    slice_texts_by_bytes,
)
from wardclock.llm.interval_tree import (
    DIVERSE,
    find_repeat_groups_by_suffix,
    find_left_diverse_intervals,
    find_ranked_repeat_groups,
)
from wardclock.operators.joins import fits_in_broadcast, join_lookup
from wardclock.storage.workspace import new_folder, stored

MIN_LENGTH = 100

# A byte is addressed by `block` and `place`, where place = (document index in the block << _ROW_SHIFT) + byte offset.
_ROW_SHIFT = 32
_BLOCK_BYTES = 1 << 20
_BATCH_ENTRIES = 1 << 20
_BATCH_PASSAGE_BYTES = 4 << 20
_BATCH_WINDOWS = 1 << 15
_CHUNK_SHIFT = 9

# Sentinel that sorts documents with a null id last.
_MAX_ID = 2**63 - 1

# Anchors are selected and hashed one machine word at a time.
_WORD_BYTES = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_MASK = np.uint64((1 << 32) - 1)

_PASSAGE_SCHEMA = "anchor long, lead long, passage binary, block long, doc_ids array<long>, places array<long>"
_SUFFIX_SCHEMA = "doc_id long, block long, place long, suffix binary, before long"

Batches = Iterator[pa.RecordBatch]


def count_corpus_repeated_bytes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the number of duplicate bytes and spans in each document, with a SHA-256 digest of the remaining text."""
    documents = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    return remove_duplicate_substrings(documents, MIN_LENGTH).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def find_corpus_repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return all occurrences of maximal repeats in the documents under ``corpus_dir``."""
    return find_duplicate_substrings(
        spark.read.parquet(f"{corpus_dir}/documents.parquet"), MIN_LENGTH
    )


def remove_duplicate_substrings(
    documents: DataFrame, min_length: int = MIN_LENGTH, crowd_size: int = 100_000
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that also starts earlier in the corpus.

    Occurrences are ordered by document id, then byte offset. Returns one row per input row with ``doc_id``, ``n_bytes``
    (the UTF-8 text size), ``removed`` (the merged byte ranges) and ``kept`` (the remaining bytes, which may begin or
    end mid-character). ``crowd_size`` is the skew threshold: anchors with more occurrences are split across tasks. It
    does not affect the result.

    Null text is treated as empty, and long text is not truncated. Each row is a separate document: rows with the same
    id are ranked in input order, and null ids sort last. Other columns are ignored, and empty input returns no rows.
    """
    blocks = _store_blocks(documents)
    passages, skewed_passages = _find_recurring_passages(blocks, min_length, crowd_size)
    find_ranges = partial(_find_duplicate_ranges, min_length=min_length)
    duplicate_ranges = passages.mapInArrow(
        find_ranges, "block long, starts array<long>, ends array<long>"
    )
    if skewed_passages is not None:
        copies, members = _deduplicate_skewed_passages(skewed_passages, min_length)
        earliest = stored(
            members.groupBy("group_id").agg(F.min("first").alias("earliest")),
            "earliest",
        )
        later_members = join_lookup(members, earliest, ["group_id"], "key").filter(
            F.col("first") != F.col("earliest")
        )
        duplicate_ranges = duplicate_ranges.union(
            copies.filter(F.col("is_later"))
            .select("block", "place", "length")
            .union(later_members.select("first.block", "first.place", "length"))
            .groupBy("block")
            .agg(
                F.collect_list("place"),
                F.collect_list(F.col("place") + F.col("length")),
            )
        )

    ranges_by_block = duplicate_ranges.groupBy("block").agg(
        F.flatten(F.collect_list("starts")).alias("starts"),
        F.flatten(F.collect_list("ends")).alias("ends"),
    )
    return blocks.join(ranges_by_block.hint("merge"), "block", "left").mapInArrow(
        _remove_byte_ranges,
        "doc_id long, n_bytes long, removed array<struct<start:long, end:long>>, kept binary",
    )


def find_duplicate_substrings(
    documents: DataFrame, min_length: int = MIN_LENGTH, crowd_size: int = 100_000
) -> DataFrame:
    """Return one row per occurrence of each maximal repeat of at least ``min_length`` bytes.

    A repeat is maximal if it cannot be extended in either direction. The output columns are ``group_id``, ``length``
    (in bytes), ``n_occurrences``, ``doc_id``, ``start`` (a byte offset) and ``is_first``. Repeats can be nested, so the
    output grows quadratically with the number of near duplicates or the length of a periodic text. These rows are only
    generated in the final step and are never shuffled or materialized. See ``remove_duplicate_substrings`` for edge
    cases and ``crowd_size``.

    Repeats found in passages are truncated at the passage boundary, so their start positions are looked up in the
    source text. Positions whose window is left-diverse (preceded by different bytes) supply the suffixes for a second
    interval tree, which recovers the full repeats.
    """
    blocks = _store_blocks(documents)
    passages, skewed_passages = _find_recurring_passages(blocks, min_length, crowd_size)
    ranges = passages.mapInArrow(
        partial(_find_occurrence_ranges, min_length=min_length),
        "block long, place long, end long",
    )
    if skewed_passages is not None:
        copies, members = _deduplicate_skewed_passages(skewed_passages, min_length)
        spans = stored(
            members.groupBy("passage_key", "shift").agg(F.max("length").alias("reach")),
            "spans",
        )
        position = F.col("place") + F.col("shift")
        copy_spans = join_lookup(copies, spans, ["passage_key"], "place")
        ranges = ranges.union(
            copy_spans.select("block", position, position + F.col("reach"))
        )

    # Merge overlapping and adjacent ranges. A repeat cannot extend past the merged range it starts in.
    block_window = Window.partitionBy("block").orderBy("place")
    has_gap = F.col("place") > F.max("end").over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts = stored(
        ranges.groupBy("block", "place")
        .agg(F.max("end").alias("end"))
        .withColumn("is_apart", has_gap)
        .withColumn("stretch", F.count_if("is_apart").over(block_window))
        .select(
            "block",
            "place",
            F.max("end").over(Window.partitionBy("block", "stretch")).alias("end"),
        ),
        "starts",
    )
    windows = _read_block_spans(
        blocks, starts.withColumn("end", F.col("place") + min_length)
    )
    windows = stored(
        windows.select("block", "place", "before", F.sha1("suffix").alias("window")),
        "windows",
    )
    is_diverse = (F.min("before") == DIVERSE) | (F.min("before") != F.max("before"))
    left_diverse = stored(
        windows.groupBy("window").agg(is_diverse.alias("opens")).filter(F.col("opens")),
        "openings",
    )
    repeat_starts = starts.join(
        join_lookup(windows, left_diverse, ["window"], "place"),
        ["block", "place"],
        "left_semi",
    )

    suffixes = stored(_read_block_spans(blocks, repeat_starts), "suffixes")
    address = F.array("doc_id", "block", "place")
    groups, ranks = find_ranked_repeat_groups(
        suffixes.withColumns({"copies": F.lit(1), "first": address}), min_length
    )
    keyed = suffixes.select(F.sha1("suffix").alias("key"), "doc_id", "block", "place")
    occurrences = _with_row_number(
        keyed.join(ranks.hint("merge"), "key").drop("key"),
        "rank",
        "doc_id",
        "block",
        "place",
    )

    # Each group is a range of row numbers. Bin the range join by chunk so groups expand only after the last shuffle.
    rank_starts = occurrences.groupBy("rank").agg(F.min("number").alias("low"))
    low = F.col("low")
    high = F.col("low") + F.col("n_occurrences") - 1
    chunks = F.explode(
        F.sequence(F.shiftright(low, _CHUNK_SHIFT), F.shiftright(high, _CHUNK_SHIFT))
    )
    group_chunks = (
        groups.join(rank_starts.hint("merge"), "rank")
        .drop("rank")
        .withColumn("chunk", chunks)
    )
    return (
        group_chunks.join(
            occurrences.withColumn("chunk", F.shiftright("number", _CHUNK_SHIFT)).hint(
                "merge"
            ),
            "chunk",
        )
        .filter(F.col("number").between(low, high))
        .select(
            "group_id",
            "length",
            "n_occurrences",
            F.nullif("doc_id", F.lit(_MAX_ID)).alias("doc_id"),
            F.col("place").bitwiseAND((1 << _ROW_SHIFT) - 1).alias("start"),
            (
                (F.col("block") == F.col("first")[1])
                & (F.col("place") == F.col("first")[2])
            ).alias("is_first"),
        )
    )


def _with_row_number(df: DataFrame, *order_by: str) -> DataFrame:
    """Materialize ``df`` and add a global zero-based row ``number``, collecting only per-partition statistics."""
    sorted_df = df.orderBy(*order_by).withColumns(
        {"task": F.spark_partition_id(), "id": F.monotonically_increasing_id()}
    )
    sorted_df = stored(sorted_df, "numbered")
    stats = sorted(sorted_df.groupBy("task").agg(F.min("id"), F.count("*")).collect())
    starts = accumulate((count for _, _, count in stats), initial=0)
    offsets = {
        partition: start - first_id
        for (partition, first_id, _), start in zip(stats, starts, strict=False)
    }
    offset = F.lit(
        [offsets.get(partition, 0) for partition in range(max(offsets, default=0) + 1)]
    )[F.col("task")]
    return sorted_df.select(*df.columns, (F.col("id") + offset).alias("number"))


def _read_block_spans(blocks: DataFrame, spans: DataFrame) -> DataFrame:
    """Read each byte range ``[place, end)`` from its ``block``, along with the preceding byte."""

    def read_spans(batches: Batches) -> Batches:
        for block, texts, (positions, ends) in _decode_blocks(
            batches, "places", "ends"
        ):
            data, offsets = to_flat_bytes(texts["text"])
            rows, offsets_in_doc, sizes = (
                *np.divmod(positions, 1 << _ROW_SHIFT),
                ends - positions,
            )
            starts = offsets[rows] + offsets_in_doc
            doc_ids = texts["doc_id"].fill_null(_MAX_ID).to_numpy()[rows]
            prev_bytes = np.where(
                offsets_in_doc > 0, data[starts - 1].astype(np.int64), DIVERSE
            )
            for chunk in slice_by_size(sizes, _BATCH_PASSAGE_BYTES):
                suffixes = to_binary_array(
                    data[concat_ranges(starts[chunk], sizes[chunk])],
                    sizes_to_offsets(sizes[chunk]),
                )
                columns = [
                    doc_ids[chunk],
                    np.full(len(suffixes), block),
                    positions[chunk],
                    suffixes,
                    prev_bytes[chunk],
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "block", "place", "suffix", "before"]
                )

    block_spans = spans.groupBy("block").agg(
        F.collect_list("place").alias("places"), F.collect_list("end").alias("ends")
    )
    return blocks.join(block_spans.hint("merge"), "block").mapInArrow(
        read_spans, _SUFFIX_SCHEMA
    )


def _store_blocks(documents: DataFrame) -> DataFrame:
    """Materialize the documents as blocks of compressed ``content``, with ``block`` ids assigned in input order."""

    def encode_blocks(batches: Batches) -> Batches:
        options = pa.ipc.IpcWriteOptions(
            compression=pa.Codec("zstd", 3), use_threads=False
        )
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in slice_texts_by_bytes(batch["text"], _BLOCK_BYTES)
        ):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, chunk.schema, options=options) as writer:
                writer.write_batch(chunk)
            yield pa.record_batch({"content": [sink.getvalue().to_pybytes()]})

    spark = documents.sparkSession
    texts = documents.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )
    blocks = texts.mapInArrow(encode_blocks, "content binary").withColumn(
        "block", F.monotonically_increasing_id()
    )
    path = new_folder(spark, "text-blocks")
    # Keep row groups small, because these rows are large and a reader loads a whole row group into memory.
    blocks.write.option("parquet.block.size", 16 * _BLOCK_BYTES).parquet(
        path, compression="none"
    )
    return spark.read.parquet(path)


def _find_recurring_passages(
    blocks: DataFrame, min_length: int, crowd_size: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return passages with non-skewed recurring anchors (sorted by anchor) and those with skewed anchors (or None)."""
    if min_length < _WORD_BYTES:
        raise ValueError(f"min_length must be at least {_WORD_BYTES}")
    spark = blocks.sparkSession
    work_dir = new_folder(spark, "anchors")

    def count_anchors(batches: Batches) -> Batches:
        for block, texts, _ in _decode_blocks(batches):
            anchors, counts = np.unique(
                extract_passages(*to_flat_bytes(texts["text"]), min_length).anchors,
                return_counts=True,
            )
            yield pa.record_batch(
                {
                    "anchor": anchors,
                    "block": np.full(len(anchors), block),
                    "uses": counts,
                }
            )

    def filter_recurring(batches: Batches) -> Batches:
        # Keep the first and last rows, which may have duplicates in another batch. A false positive costs one passage.
        for batch in batches:
            is_duplicate = np.concatenate(
                [[True], np.diff(batch["anchor"].to_numpy()) == 0, [True]]
            )
            yield batch.filter(
                is_duplicate[1:] | is_duplicate[:-1] | (batch["uses"].to_numpy() > 1)
            )

    # Including block in the sort key spreads a skewed anchor across as many partitions as it needs.
    anchor_counts = blocks.mapInArrow(
        count_anchors, "anchor long, block long, uses long"
    ).orderBy("anchor", "block")
    anchor_counts.mapInArrow(filter_recurring, anchor_counts.schema).write.parquet(
        f"{work_dir}/recurring"
    )
    recurring = spark.read.parquet(f"{work_dir}/recurring")
    totals = recurring.groupBy("anchor").agg(F.sum("uses").alias("uses"))
    totals.filter(F.col("uses") > crowd_size).select("anchor").write.parquet(
        f"{work_dir}/crowds"
    )
    skewed_anchors = spark.read.parquet(f"{work_dir}/crowds")

    def get_passages(anchors: DataFrame) -> DataFrame:
        # Use a left join, like the final join, so that both reuse the same shuffle of the blocks.
        block_anchors = anchors.groupBy("block").agg(
            F.collect_list("anchor").alias("anchors")
        )
        extract = partial(_extract_candidate_passages, min_length=min_length)
        return blocks.join(block_anchors.hint("merge"), "block", "left").mapInArrow(
            extract, _PASSAGE_SCHEMA
        )

    skewed_passages = None
    if not skewed_anchors.isEmpty():
        if fits_in_broadcast(skewed_anchors):
            skewed_anchors = F.broadcast(skewed_anchors)
        get_passages(
            recurring.join(skewed_anchors, "anchor", "left_semi")
        ).write.parquet(f"{work_dir}/crowded")
        skewed_passages = spark.read.parquet(f"{work_dir}/crowded")
        recurring = recurring.join(skewed_anchors, "anchor", "left_anti")
    return (
        get_passages(recurring).repartition("anchor").sortWithinPartitions("anchor"),
        skewed_passages,
    )


def _deduplicate_skewed_passages(
    passages: DataFrame, min_length: int
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate skewed anchors' passages by ``passage_key``, scan them for repeats and return two DataFrames.

    * Copies: every occurrence of each passage, with its ``length`` and an ``is_later`` flag set on all but the first.
    * Members: each repeat in a passage, with its byte offset (``shift``) and its address in the ``first`` copy.
    """
    occurrences = F.arrays_zip(
        F.col("doc_ids").alias("doc_id"), F.col("places").alias("place")
    )
    address = F.struct("doc_id", "block", "place")
    key = F.sha1("passage").alias("passage_key")
    copies = passages.select(
        "passage",
        key,
        F.length("passage").alias("length"),
        "block",
        F.inline(occurrences),
    )
    aggregations = F.min(address).alias("first"), F.count("*").alias("copies")
    deduped = stored(
        copies.groupBy("passage", "passage_key").agg(*aggregations), "originals"
    )

    offset = F.col("shift")
    prev_byte = F.conv(F.hex(F.substring("passage", offset, 1)), 16, 10).cast("long")
    suffixes = (
        deduped.withColumn(
            "shift", F.explode(F.sequence(F.lit(0), F.length("passage") - min_length))
        )
        .withColumn("suffix", F.substr("passage", offset + 1))
        .withColumn("before", F.when(offset > 0, prev_byte).otherwise(DIVERSE))
        .withColumn(
            "first", F.col("first").withField("place", F.col("first.place") + offset)
        )
    )
    groups = stored(find_repeat_groups_by_suffix(suffixes, min_length), "groups")
    keyed = suffixes.select(
        F.sha1("suffix").alias("key"), "passage_key", "shift", "first"
    )
    joined = join_lookup(
        copies.drop("passage"),
        deduped.select("passage_key", "first"),
        ["passage_key"],
        "place",
    )
    return joined.withColumn("is_later", address != F.col("first")), join_lookup(
        keyed, groups, ["key"], "passage_key"
    )


def _decode_blocks(
    batches: Batches, *list_columns: str
) -> Iterator[tuple[int, pa.RecordBatch, list[np.ndarray]]]:
    """Yield each row's block id, its decoded ``doc_id`` and ``text`` columns, and the values of ``list_columns``."""
    for batch in batches:
        for row, block in enumerate(batch["block"].to_pylist()):
            content = batch["content"][row].as_buffer()
            texts = pa.ipc.open_stream(
                content, options=pa.ipc.IpcReadOptions(use_threads=False)
            ).read_next_batch()
            yield block, texts, [
                batch[name][row : row + 1].flatten().to_numpy() for name in list_columns
            ]


def _extract_candidate_passages(batches: Batches, min_length: int) -> Batches:
    """Extract each block's passages for the requested anchors, emitting duplicates once with a list of positions."""
    candidate_batches = (batch.filter(batch["anchors"].is_valid()) for batch in batches)
    for block, texts, (requested_anchors,) in _decode_blocks(
        candidate_batches, "anchors"
    ):
        data, offsets = to_flat_bytes(texts["text"])
        passages = extract_passages(data, offsets, min_length)
        candidates = np.array(passages)[:, np.isin(passages.anchors, requested_anchors)]
        content, doc_ids = data.tobytes(), texts["doc_id"].fill_null(_MAX_ID).to_numpy()
        for chunk in slice_by_size(candidates[2] - candidates[1], _BATCH_PASSAGE_BYTES):
            rows, starts, ends, anchor_offsets, anchors = candidates[:, chunk]
            passage_bytes = [
                content[start:end]
                for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
            ]
            encoded = pa.array(passage_bytes, pa.binary()).dictionary_encode()
            codes = encoded.indices.to_numpy()
            positions = (rows << _ROW_SHIFT) + starts - offsets[rows]
            _, first_idx = np.unique(codes, return_index=True)
            _, *occurrences = _collect_lists_by_key(codes, doc_ids[rows], positions)
            columns = [
                anchors[first_idx],
                anchor_offsets[first_idx],
                encoded.dictionary,
                np.full(len(first_idx), block),
                *occurrences,
            ]
            yield pa.record_batch(
                columns, ["anchor", "lead", "passage", "block", "doc_ids", "places"]
            )


def _remove_byte_ranges(batches: Batches) -> Batches:
    """Remove the possibly overlapping byte ranges ``[starts, ends)`` from each block's documents."""
    for _, texts, (starts, ends) in _decode_blocks(batches, "starts", "ends"):
        data, offsets = to_flat_bytes(texts["text"])
        starts, ends = np.sort(starts), np.sort(ends)
        has_gap = starts[1:] > ends[:-1]
        starts = np.append(starts[:1], starts[1:][has_gap])
        ends = np.append(ends[:-1][has_gap], ends[-1:])
        rows = starts >> _ROW_SHIFT
        starts = starts - (rows << _ROW_SHIFT)
        ends = ends - (rows << _ROW_SHIFT)
        range_offsets = np.searchsorted(rows, np.arange(len(offsets)))
        removed = pa.StructArray.from_arrays([starts, ends], ["start", "end"])

        boundaries = np.column_stack([starts, ends]) + offsets[rows, None]
        run_lengths = np.diff(boundaries.ravel(), prepend=0, append=len(data))
        retained_bytes = data[
            np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        ]
        yield pa.record_batch(
            {
                "doc_id": texts["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": pa.ListArray.from_arrays(
                    pa.array(range_offsets, pa.int32()), removed
                ),
                "kept": to_binary_array(
                    retained_bytes,
                    offsets - sizes_to_offsets(ends - starts)[range_offsets],
                ),
            }
        )


def _collect_lists_by_key(keys: np.ndarray, *columns: np.ndarray) -> list[pa.Array]:
    """Return the sorted distinct ``keys``, followed by each column's values collected into one list per key."""
    order = np.argsort(keys, kind="stable")
    unique_keys, sizes = np.unique(keys, return_counts=True)
    offsets = pa.array(sizes_to_offsets(sizes), pa.int32())
    return [
        pa.array(unique_keys),
        *(pa.ListArray.from_arrays(offsets, column[order]) for column in columns),
    ]


class Passages(NamedTuple):
    """Parallel arrays holding each passage's document index, byte range, anchor offset (``leads``) and anchor hash."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    leads: np.ndarray
    anchors: np.ndarray


def extract_passages(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> Passages:
    """Split the concatenated texts in ``data`` into passages that never cross a document boundary.

    A window's anchor is its minimizer (Roberts et al., 2004): the substring, a third of the window long, whose first
    machine word has the lowest hash. It depends only on the window's own bytes. Adjacent windows usually share an
    anchor, and a passage is a run of windows that do. Every window belongs to exactly one passage.
    """
    n_windows = len(data) - window_size + 1
    n_candidates = _max_anchor_offset(window_size) + 1
    if n_windows <= 0:
        return Passages(*[np.zeros(0, np.int64)] * 5)
    words = np.ndarray(len(data) - _WORD_BYTES + 1, "<u8", data, strides=(1,))
    run_batches = []
    for batch_start in range(0, n_windows, _BATCH_WINDOWS):
        chunk = words[
            batch_start : min(batch_start + _BATCH_WINDOWS, n_windows)
            + n_candidates
            - 1
        ]
        minimizers = (chunk * _HASH_MULTIPLIER) & ~_LOW_32_MASK | np.arange(
            len(chunk), dtype=np.uint64
        )
        span = 1
        while span < n_candidates:
            step = min(span, n_candidates - span)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            span = span + step
        changes = np.flatnonzero(np.append(True, minimizers[1:] != minimizers[:-1]))
        run_batches.append(
            np.array([changes, (minimizers[changes] & _LOW_32_MASK).astype(np.int64)])
            + batch_start
        )
    runs = np.concatenate(run_batches, axis=1)
    first_windows, positions = runs[:, np.diff(runs[1], prepend=-1) != 0]

    rows = np.searchsorted(offsets, positions, "right") - 1
    starts = np.maximum(first_windows, offsets[rows])
    ends = np.minimum(
        np.append(first_windows[1:], n_windows) + window_size - 1, offsets[rows + 1]
    )
    rows, starts, ends, positions = np.array([rows, starts, ends, positions])[
        :, ends - starts >= window_size
    ]

    last_word = window_size - _max_anchor_offset(window_size) - _WORD_BYTES
    hashes = np.zeros(len(positions), np.uint64)
    for word_offset in [*range(0, last_word, _WORD_BYTES), last_word]:
        hashes = (hashes ^ words[positions + word_offset]) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
    return Passages(rows, starts, ends, positions - starts, hashes.view(np.int64))


def _max_anchor_offset(window_size: int) -> int:
    """Return the maximum number of bytes a passage can have on either side of its anchor."""
    return window_size - max(window_size // 3, _WORD_BYTES)


class RepeatGroups(NamedTuple):
    """Repeat ``lengths`` and occurrence counts (``sizes``), with string indices and offsets flattened by group."""

    lengths: np.ndarray
    sizes: np.ndarray
    strings: np.ndarray
    offsets: np.ndarray


def find_maximal_repeats(
    strings: Sequence[bytes],
    anchor_offsets: np.ndarray,
    anchors: np.ndarray,
    min_length: int,
) -> Iterator[RepeatGroups]:
    """Yield maximal repeats of at least ``min_length`` bytes among passages, one suffix array slice at a time.

    The passages are aligned in a matrix so that their anchors start in the same column. Sufficiently long matching
    substrings then also start in the same column, which splits the suffix array into one independent slice per column.
    """
    anchor_column = _max_anchor_offset(min_length)
    width = anchor_column + min_length
    starts = anchor_column - anchor_offsets
    ends = starts + np.fromiter(map(len, strings), np.int64, len(strings))
    padded = (
        (bytes(start) + text).ljust(width, b"\0")
        for start, text in zip(starts.tolist(), strings, strict=True)
    )
    matrix = np.frombuffer(b"".join(padded), np.uint8).reshape(-1, width)
    unique_anchors, buckets = np.unique(anchors, return_inverse=True)

    # A repeat can only start where two passages diverge when compared backwards from their anchor.
    order, lcp, same_bucket = _sort_with_common_prefixes(
        buckets, matrix[:, :anchor_column][:, ::-1], anchor_offsets
    )
    may_start = np.zeros((anchor_column + 1, len(unique_anchors)), bool)
    may_start[anchor_column - lcp[same_bucket], buckets[order[1:][same_bucket]]] = True

    for column in np.flatnonzero(may_start.any(axis=1)):
        rows = np.flatnonzero(
            may_start[column][buckets]
            & (starts <= column)
            & (ends - column >= min_length)
        )
        order, lcp, _ = _sort_with_common_prefixes(
            buckets[rows], matrix[rows, column:], ends[rows] - column
        )
        suffixes = rows[order]
        prev_bytes = np.where(
            starts[suffixes] < column,
            matrix[suffixes, column - 1].astype(np.int64),
            DIVERSE,
        )
        depths = np.where(lcp >= min_length, lcp, 0)
        if intervals := list(
            find_left_diverse_intervals(depths.tolist(), prev_bytes.tolist())
        ):
            lengths, interval_starts, interval_ends = np.array(intervals).T
            members = suffixes[
                concat_ranges(interval_starts, interval_ends - interval_starts)
            ]
            yield RepeatGroups(
                lengths,
                interval_ends - interval_starts,
                members,
                column - starts[members],
            )


def _sort_with_common_prefixes(
    buckets: np.ndarray, rows: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort zero-padded rows within buckets. Return the order, and adjacent rows' LCP lengths and same-bucket flags."""
    # The trailing sentinel column prevents empty rows and ends the comparison when two rows are identical.
    padded = np.zeros((len(rows), rows.shape[1] + 1), np.uint8)
    padded[:, :-1] = rows
    order = np.lexsort((lengths, padded.view(f"S{padded.shape[1]}").ravel(), buckets))
    padded = padded[order]
    lengths = lengths[order]
    buckets = buckets[order]
    mismatches = padded[1:] != padded[:-1]
    mismatches[:, -1] = True
    lcp = np.minimum(mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1]))
    return order, lcp, buckets[1:] == buckets[:-1]


class _Occurrences:
    """All passage occurrences for a set of anchors, arranged as input strings for a suffix array.

    Each distinct passage contributes at most two strings: one for its first occurrence and one for all the others.
    """

    def __init__(self, passages: pa.RecordBatch) -> None:
        encoded = passages["passage"].dictionary_encode()
        parent_idx = passages["places"].value_parent_indices().to_numpy()
        doc_ids = passages["doc_ids"].flatten().to_numpy()
        positions = passages["places"].flatten().to_numpy()
        blocks = passages["block"].to_numpy()[parent_idx]
        codes = encoded.indices.to_numpy()[parent_idx]
        corpus_order = np.lexsort((positions, blocks, doc_ids))
        ranks = np.argsort(codes[corpus_order], kind="stable")
        order = corpus_order[ranks]
        self.doc_ids = doc_ids[order]
        self.blocks = blocks[order]
        self.places = positions[order]

        is_first = np.diff(codes[order], prepend=-1) != 0
        self.firsts = np.flatnonzero(is_first | np.roll(is_first, 1))
        self.counts = np.diff(self.firsts, append=len(order))
        self.ranks = ranks[self.firsts]
        self._strings = passages.select(["passage", "lead", "anchor"]).take(
            parent_idx[order[self.firsts]]
        )

    def groups(self, min_length: int) -> Iterator[tuple[RepeatGroups, np.ndarray]]:
        """Yield the maximal repeats with a mask marking the earliest member of each group."""
        texts, anchor_offsets, anchors = self._strings.columns
        for groups in find_maximal_repeats(
            texts.to_pylist(), anchor_offsets.to_numpy(), anchors.to_numpy(), min_length
        ):
            ranks = self.ranks[groups.strings]
            min_ranks = np.minimum.reduceat(ranks, sizes_to_offsets(groups.sizes)[:-1])
            yield groups, ranks == np.repeat(min_ranks, groups.sizes)

    def of_strings(self, string_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of all occurrences of the given strings, and each one's parent index in ``string_ids``."""
        counts = self.counts[string_ids]
        return concat_ranges(self.firsts[string_ids], counts), np.repeat(
            np.arange(len(string_ids)), counts
        )


def _rebatch_by_anchor(batches: Batches) -> Iterator[_Occurrences]:
    """Rebatch passages sorted by anchor so that no anchor spans multiple batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        anchors = batch["anchor"].to_numpy()
        if last_anchor_start := int(np.searchsorted(anchors, anchors[-1])):
            yield _Occurrences(pa.concat_batches([*pending, batch[:last_anchor_start]]))
            pending = []
        pending.append(batch[last_anchor_start:])
    if pending:
        yield _Occurrences(pa.concat_batches(pending))


def _find_duplicate_ranges(batches: Batches, min_length: int) -> Batches:
    """Yield the byte ranges of all but each group's first occurrence. Ranges within a passage always overlap."""
    for occurrences in _rebatch_by_anchor(batches):
        starts = np.full(len(occurrences.firsts), min_length)
        ends = np.zeros(len(occurrences.firsts), np.int64)
        for groups, is_earliest in occurrences.groups(min_length):
            is_later = ~is_earliest
            np.minimum.at(starts, groups.strings[is_later], groups.offsets[is_later])
            np.maximum.at(
                ends,
                groups.strings[is_later],
                (groups.offsets + groups.lengths.repeat(groups.sizes))[is_later],
            )
        repeated = np.flatnonzero(ends)
        idx, parent_idx = occurrences.of_strings(repeated)
        ranges = (
            occurrences.places[idx] + starts[repeated][parent_idx],
            occurrences.places[idx] + ends[repeated][parent_idx],
        )
        yield pa.record_batch(
            _collect_lists_by_key(occurrences.blocks[idx], *ranges),
            ["block", "starts", "ends"],
        )


def _find_occurrence_ranges(batches: Batches, min_length: int) -> Batches:
    """Yield the byte range of every occurrence in each repeat group."""
    for occurrences in _rebatch_by_anchor(batches):
        for groups, _ in occurrences.groups(min_length):
            lengths = groups.lengths.repeat(groups.sizes)
            for chunk in slice_by_size(
                occurrences.counts[groups.strings], _BATCH_ENTRIES
            ):
                idx, parent_idx = occurrences.of_strings(groups.strings[chunk])
                positions = occurrences.places[idx] + groups.offsets[chunk][parent_idx]
                ends = positions + lengths[chunk][parent_idx]
                yield pa.record_batch(
                    {"block": occurrences.blocks[idx], "place": positions, "end": ends}
                )
