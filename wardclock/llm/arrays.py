"""NumPy and Arrow utilities for executor-side code: variable-length array helpers and an LRU word cache."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Maximum bytes of text a task processes at once, regardless of Spark's batch size. A longer text gets its own slice.
SLICE_BYTES = 4 << 20

# Odd multipliers with good bit mixing, from the SplitMix64 generator.
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_SCRAMBLE = np.uint64(0xBF58476D1CE4E5B9)


def hash64(first: np.ndarray, second: np.ndarray | int = 1) -> np.ndarray:
    """Compute a 64-bit hash of each uint64 value, or of each ordered pair of values."""
    hashes = first * _SPREAD
    hashes += second
    hashes ^= hashes >> np.uint64(32)
    hashes *= _SCRAMBLE
    return hashes


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_texts_by_bytes(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split non-null strings or binaries into consecutive slices of at most ``max_bytes``, or one oversized value."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), max_bytes)


def to_flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null strings or binaries, and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap ``values`` in a zero-copy Arrow binary array with one element per segment defined by ``offsets``."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


class WordCache:
    """LRU cache of per-word ``compute`` results, backed by Arrow arrays that use a fraction of a dict's memory.

    When broadcast, each Python worker populates its own copy and reuses it across all its tasks in a job.
    The least recently used words are evicted once the cache exceeds ``capacity`` words or ``max_bytes`` of word data.
    The byte limit is needed because a text without spaces is one long word.
    """

    def __init__(
        self,
        compute: Callable[[list[str]], pa.Array],
        result_type: pa.DataType,
        capacity: int = 1_500_000,
        max_bytes: int = 24 << 20,
    ) -> None:
        self._compute = compute
        self._capacity = capacity
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._results = pa.array([], result_type)
        self._last_used = np.zeros(0, np.int32)
        self._clock = 0

    def __len__(self) -> int:
        return len(self._words)

    def look_up(self, words: pa.Array) -> pa.Array:
        """Return the result for each of ``words``, computing only the distinct words that are not cached."""
        encoded = words.cast(pa.string()).dictionary_encode()
        slots = self._slots_of(encoded.dictionary)
        return self._results.take(slots).take(encoded.indices)

    def _slots_of(self, distinct_words: pa.Array) -> np.ndarray:
        """Return the cache slot for each of ``distinct_words``, computing and inserting any cache misses."""
        self._make_room()
        self._clock += 1
        # Probing a small hash table of the requested words is cheaper than building a large one of all cached words.
        match_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        hit_slots = np.flatnonzero(match_indices >= 0)
        self._last_used[hit_slots] = self._clock
        slots = np.full(len(distinct_words), -1)
        slots[match_indices[hit_slots]] = hit_slots

        miss_indices = np.flatnonzero(slots < 0)
        if len(miss_indices):
            slots[miss_indices] = len(self) + np.arange(len(miss_indices))
            new_words = distinct_words.take(miss_indices)
            self._results = pa.concat_arrays(
                [self._results, self._compute(new_words.to_pylist())]
            )
            self._words = pa.concat_arrays([self._words, new_words])
            self._last_used = np.append(
                self._last_used, np.full(len(miss_indices), self._clock, np.int32)
            )
        # Arrow's allocator would otherwise retain the memory of replaced arrays, several times that of the live ones.
        pa.default_memory_pool().release_unused()
        return slots

    def _make_room(self) -> None:
        sizes = pc.binary_length(self._words).to_numpy()
        if len(self) > self._capacity or sizes.sum() > self._max_bytes:
            recent_slots = np.argsort(-self._last_used, kind="stable")[
                : self._capacity * 2 // 3
            ]
            recent_slots = recent_slots[
                sizes_to_offsets(sizes[recent_slots])[1:] <= self._max_bytes * 2 // 3
            ]
            self._words, self._results = self._words.take(
                recent_slots
            ), self._results.take(recent_slots)
            self._last_used = self._last_used[recent_slots]
