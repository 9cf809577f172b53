"""Shared executor-side helpers that convert Arrow text to NumPy arrays of bytes, words and n-gram hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

# A slice's intermediate arrays use about 20 times as much memory as its text.
SLICE_BYTES = 2 * 1024**2

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """The flattened words of multiple texts. Text i spans ``bounds[i]`` to ``bounds[i + 1]`` (exclusive)."""

    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    vocabulary: list[bytes]

    def hashes(self) -> np.ndarray:
        return hash_values(self.vocabulary)[self.codes]


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str | int = "text",
    size: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``size`` bytes of text to limit task memory."""
    for batch in batches:
        _, offsets = get_bytes_and_offsets(batch[column])
        split_points = [
            *np.flatnonzero(run_start_mask(offsets[:-1] // size)),
            batch.num_rows,
        ]
        for start, end in zip(split_points, split_points[1:]):
            yield batch.slice(start, end - start)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary())
    if values.null_count:
        values = values.fill_null(b"")
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array over ``data``, split at ``offsets`` (in elements, not bytes)."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def as_list(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list; several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, tab, LF, VT, FF and CR."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split on ASCII whitespace. Each word gets a vocabulary code and byte span in ``get_bytes_and_offsets(texts)``."""
    data, text_offsets = get_bytes_and_offsets(texts)
    in_word = ~is_space(data)
    word_before = np.append(False, in_word)
    word_after = np.append(in_word, False)
    is_boundary = word_before != word_after
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(is_boundary & word_after)
    ends = np.flatnonzero(is_boundary & word_before)
    encoded = to_binary_array(
        data[in_word], sizes_to_offsets(ends - starts)
    ).dictionary_encode()
    word_offsets = np.searchsorted(starts, text_offsets)
    return TokenizedTexts(
        word_offsets,
        starts,
        ends,
        encoded.indices.to_numpy(),
        as_list(encoded.dictionary),
    )


def hash_values(values: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def chain(state: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Combine each sequence's running hash with the hash of its next element."""
    state = state * _ODD_MULTIPLIER
    state ^= state >> np.uint64(29)
    state += following
    return state


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` elements starting at each position.

    Use ``get_remaining_lengths`` to skip windows that cross a text boundary.
    """
    padded = np.append(hashes, np.zeros(width, np.uint64))
    state = hashes
    for shift in range(1, width):
        state = chain(state, padded[shift : shift + len(hashes)])
    return state


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def get_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the text that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def get_remaining_lengths(offsets: np.ndarray) -> np.ndarray:
    """Return, for each element, the number of elements remaining in its text, including itself."""
    return np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    return np.append(True, values[1:] != values[:-1])[: len(values)]
