"""LCP interval tree traversal over sorted suffixes, either in a single task or distributed over a suffix table.

Spark sorts the table, and each task scans its partition one slice at a time. An interval strictly inside a slice is
complete, while one that touches a slice boundary may continue in the adjacent slice. Such an interval depends only on
each suffix's longest common prefix (LCP) with the slice's first or last suffix, so suffixes are truncated to that
prefix, called a stub. Most stubs are duplicates, and deduplicating them leaves a smaller table whose tree holds exactly
the missing intervals. This avoids skew when many suffixes share a prefix.
"""

from collections.abc import Callable, Iterator
from functools import partial
from hashlib import sha1
from itertools import accumulate, groupby, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wardclock.operators.joins import join_lookup
from wardclock.storage.workspace import stored

# Sentinel preceding byte: marks the start of a string, which matches no byte, or multiple distinct preceding bytes.
DIVERSE = -1

_BATCH_ROWS = 1 << 12

# A suffix `key` with either a repeat group that prefixes it, or its `stub` key and the truncated suffix row.
_SCAN_SCHEMA = pa.schema(
    {
        "key": pa.string(),
        "group_id": pa.string(),
        "length": pa.int64(),
        "n_occurrences": pa.int64(),
        "stub": pa.string(),
        "suffix": pa.binary(),
        "before": pa.int64(),
        "copies": pa.int64(),
    }
)

# Either a suffix `key` with its `rank`, or a group or stub with the minimum `rank` and `first` of its members.
_RANK_SCHEMA = pa.schema(
    {
        **{field.name: field.type for field in _SCAN_SCHEMA if field.name != "stub"},
        "rank": pa.int64(),
        "first": pa.list_(pa.int64()),
    }
)

Batches = Iterator[pa.RecordBatch]


def find_left_diverse_intervals(
    lcp_lengths: list[int], preceding_bytes: list[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield the prefix length, start index and end index of each sorted-suffix interval that is a maximal repeat.

    Sorted suffixes that share a prefix form an interval. The intervals nest into a tree, which is traversed bottom-up
    in a single pass with a stack (Abouelhoda, Kurtz and Ohlebusch, 2004). Every interval's prefix is right-maximal. It
    is also left-maximal if the bytes preceding its suffixes are not all equal.

    ``lcp_lengths[i]`` is the LCP length of suffixes ``i`` and ``i + 1``. Children are yielded before their parent.
    """
    stack = [[0, 0, DIVERSE]]
    for index, (depth, preceding_byte) in enumerate(
        zip([*lcp_lengths, 0], preceding_bytes, strict=False)
    ):
        start = index
        while depth < stack[-1][0]:
            length, start, interval_byte = stack.pop()
            if interval_byte != preceding_byte:
                preceding_byte = DIVERSE
            if preceding_byte == DIVERSE:
                yield length, start, index + 1
        if depth > stack[-1][0]:
            stack.append([depth, start, preceding_byte])
        elif stack[-1][2] != preceding_byte:
            stack[-1][2] = DIVERSE


def find_repeat_groups_by_suffix(
    suffixes: DataFrame, min_length: int, max_suffixes: float = np.inf
) -> DataFrame:
    """Pair each maximal repeat of at least ``min_length`` bytes with the SHA-1 ``key`` of every suffix it prefixes.

    Each row of ``suffixes`` has the ``suffix`` bytes, the preceding byte (``before``) and a number of ``copies``. Each
    repeat has a ``group_id`` (the SHA-1 of its bytes), a ``length`` and ``n_occurrences``. Above ``max_suffixes``
    distinct suffixes, truncation no longer shrinks the table enough, so suffixes sharing a prefix are scanned together.
    """
    sorted_suffixes, count, is_last = _sort_distinct(suffixes, min_length, max_suffixes)
    group_cols = ["group_id", "length", "n_occurrences"]
    scan = partial(
        _scan_slices,
        scan=_iter_members,
        schema=_SCAN_SCHEMA,
        min_length=min_length,
        is_last=is_last,
    )
    scanned = stored(
        sorted_suffixes.mapInArrow(scan, from_arrow_schema(_SCAN_SCHEMA)), "intervals"
    )
    complete = scanned.dropna(subset="group_id").select("key", *group_cols)
    if is_last:
        return complete
    spanning = stored(
        find_repeat_groups_by_suffix(
            scanned.dropna(subset="suffix"), min_length, count / 2
        ),
        "spanning",
    )
    stubs = scanned.dropna(subset="stub").select("key", "stub")
    return complete.union(
        join_lookup(stubs, spanning.toDF("stub", *group_cols), ["stub"], "key").select(
            complete.columns
        )
    )


def find_ranked_repeat_groups(
    suffixes: DataFrame, min_length: int, max_suffixes: float = np.inf
) -> tuple[DataFrame, DataFrame]:
    """Return one row per repeat of ``find_repeat_groups_by_suffix``, and the sort ``rank`` of each suffix ``key``.

    A repeat's members are contiguous in sort order, so they need not be listed: they are the ``n_occurrences`` copies
    starting at its ``rank``. Each row of ``suffixes`` also has a numeric array, ``first``, and each repeat gets the
    minimum over its members.
    """
    is_ranked = "rank" in suffixes.columns
    min_aggs = [
        F.min(name).alias(name)
        for name in ("first", "rank")
        if name in suffixes.columns
    ]
    sorted_suffixes, count, is_last = _sort_distinct(
        suffixes, min_length, max_suffixes, *min_aggs
    )
    if not is_ranked:
        sorted_suffixes = sorted_suffixes.withColumn(
            "rank", F.monotonically_increasing_id()
        )
    scan = partial(
        _scan_slices,
        scan=_iter_ranks,
        schema=_RANK_SCHEMA,
        min_length=min_length,
        is_last=is_last,
    )
    scanned = stored(
        sorted_suffixes.mapInArrow(scan, from_arrow_schema(_RANK_SCHEMA)), "intervals"
    )
    groups = scanned.dropna(subset="group_id").select(
        "group_id", "length", "n_occurrences", "rank", "first"
    )
    if not is_last:
        groups = groups.union(
            find_ranked_repeat_groups(
                scanned.dropna(subset="suffix"), min_length, count / 2
            )[0]
        )
    return groups, scanned.dropna(subset="key").select("key", "rank")


def _sort_distinct(
    suffixes: DataFrame, min_length: int, max_suffixes: float, *extra_aggs: Column
) -> tuple[DataFrame, int, bool]:
    """Return the sorted distinct suffixes, their count, and whether they had to be partitioned by prefix."""
    preceding_byte = (
        F.when(F.min("before") == F.max("before"), F.min("before"))
        .otherwise(DIVERSE)
        .alias("before")
    )
    distinct = stored(
        suffixes.groupBy("suffix").agg(
            preceding_byte, F.sum("copies").alias("copies"), *extra_aggs
        ),
        "suffixes",
    )
    count = distinct.count()
    if 0 < count <= max_suffixes:
        return distinct.orderBy("suffix"), count, False
    return (
        distinct.repartition(F.substring("suffix", 1, min_length)).sortWithinPartitions(
            "suffix"
        ),
        count,
        True,
    )


def _scan_slices(
    batches: Batches, scan: Callable, schema: pa.Schema, min_length: int, is_last: bool
) -> Batches:
    slices = (batch.to_pylist() for batch in batches)
    if is_last:
        by_prefix = groupby(
            (entry for entries in slices for entry in entries),
            lambda entry: entry["suffix"][:min_length],
        )
        slices = (list(entries) for _, entries in by_prefix)
    rows = (row for entries in slices for row in scan(entries, min_length, is_last))
    while batch_rows := list(islice(rows, _BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)


def _iter_members(
    entries: list[dict], min_length: int, is_whole: bool
) -> Iterator[dict]:
    """Yield the members of each complete interval in a sorted slice and, unless ``is_whole``, the slice's stubs."""
    keys = [sha1(entry["suffix"]).hexdigest() for entry in entries]
    for members, row in _scan_slice(entries, min_length, is_whole):
        stub = {"stub": sha1(row["suffix"]).hexdigest()} if "suffix" in row else {}
        yield from ({**row, **stub, "key": key} for key in keys[members])


def _iter_ranks(entries: list[dict], min_length: int, is_whole: bool) -> Iterator[dict]:
    """Yield the suffix ranks and complete intervals of a sorted slice and, unless ``is_whole``, its stubs."""
    yield from (
        {"key": sha1(entry["suffix"]).hexdigest(), "rank": entry["rank"]}
        for entry in entries
    )
    ranks = [entry["rank"] for entry in entries]
    first_values = [entry["first"] for entry in entries]
    for members, row in _scan_slice(entries, min_length, is_whole):
        yield {**row, "rank": min(ranks[members]), "first": min(first_values[members])}


def _scan_slice(
    entries: list[dict], min_length: int, is_whole: bool
) -> Iterator[tuple[slice, dict]]:
    """Yield each complete interval and each stub of a sorted slice, with the range of entries it covers."""
    suffixes = [entry["suffix"] for entry in entries]
    lcp_lengths = [
        _common_prefix_length(left, right) for left, right in pairwise(suffixes)
    ]
    cumulative_copies = [0, *accumulate(entry["copies"] for entry in entries)]

    # Scan a suffix with multiple copies twice, since it is itself a repeat.
    scan_indices = [
        index
        for index, entry in enumerate(entries)
        for _ in range(min(entry["copies"], 2))
    ]
    depths = (
        len(suffixes[left]) if left == right else lcp_lengths[left]
        for left, right in pairwise(scan_indices)
    )
    depths = [depth if depth >= min_length else 0 for depth in depths]
    for length, start, stop in find_left_diverse_intervals(
        depths, [entries[index]["before"] for index in scan_indices]
    ):
        first = scan_indices[start]
        last = scan_indices[stop - 1]
        if is_whole or 0 < first <= last < len(entries) - 1:
            count = cumulative_copies[last + 1] - cumulative_copies[first]
            group = {
                "group_id": sha1(suffixes[first][:length]).hexdigest(),
                "length": length,
                "n_occurrences": count,
            }
            yield slice(first, last + 1), group
    if is_whole:
        return

    lcp_with_first = accumulate([len(suffixes[0]), *lcp_lengths], min)
    lcp_with_last = reversed(
        list(accumulate([len(suffixes[-1]), *reversed(lcp_lengths)], min))
    )
    for index, (entry, *boundary_lcps) in enumerate(
        zip(entries, lcp_with_first, lcp_with_last, strict=True)
    ):
        if max(boundary_lcps) >= min_length:
            yield slice(index, index + 1), {
                **entry,
                "suffix": entry["suffix"][: max(boundary_lcps)],
            }


def _common_prefix_length(left: bytes, right: bytes) -> int:
    size = min(len(left), len(right))
    mismatches = np.frombuffer(left, np.uint8, size) != np.frombuffer(
        right, np.uint8, size
    )
    return int(mismatches.argmax()) if mismatches.any() else size
