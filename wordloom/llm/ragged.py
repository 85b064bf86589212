"""Small array helpers for the Arrow batches that operators work on inside tasks.

Spark partitions and shuffles the data; these functions only turn the strings
of one batch into flat NumPy arrays with one offset per row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that one step works on, which bounds a task's memory.
SLICE_BYTES = 16 << 20


def text_slices(batches: Iterator[pa.RecordBatch], size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``size`` bytes of ``text`` (one row at least)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        steps = np.cumsum(sizes, dtype=np.int64) // size
        starts = np.flatnonzero(np.diff(steps, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(sizes)]):
            yield batch.slice(start, end - start)


def words_of(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Words (runs of anything but ASCII white space) of each text.

    Returns the code of every word in text order, the distinct words the codes
    point to, and the offsets of each text's first word (one more than texts).
    """
    split = pc.ascii_split_whitespace(texts)
    coded = split.flatten().dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    offsets = split.offsets.to_numpy().astype(np.int64)
    offsets -= offsets[0]
    blank = pc.index(coded.dictionary, pa.scalar("", coded.dictionary.type)).as_py()
    if blank >= 0:
        full = codes != blank
        offsets = np.concatenate([[0], np.cumsum(full)])[offsets]
        codes = codes[full]
    return codes, coded.dictionary, offsets


def row_of(offsets: np.ndarray) -> np.ndarray:
    """Row number of every element, given each row's offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sum_rows(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of each row's elements."""
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return total[offsets[1:]] - total[offsets[:-1]]


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``flat[start:start + length]`` of every pair."""
    ends = np.cumsum(lengths)
    shift = np.repeat(starts - (ends - lengths), lengths)
    return flat[np.arange(len(shift)) + shift]


def mix(values: np.ndarray, seed: int | np.ndarray = 0) -> np.ndarray:
    """Spread 64-bit integers evenly (the splitmix64 finaliser)."""
    with np.errstate(over="ignore"):
        x = values.astype(np.uint64) + np.asarray(seed).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Rows ``data[offsets[i]:offsets[i + 1]]`` as a column of byte strings."""
    ends = (offsets * data.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(pa.binary())
