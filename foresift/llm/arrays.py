"""NumPy helpers for ragged arrays: many short sequences stored as flat values, with ``offsets`` marking each start."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Constants of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective uint64 hash in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each sequence, or 0 for an empty one."""
    totals = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=totals.dtype)
    return totals


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    return is_run_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal rows."""
    return np.append(np.flatnonzero(changes(*columns)), len(columns[0]))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. For integers, this is several times faster than ``np.unique``."""
    values = np.sort(values)
    return values[changes(values)]


def chunk_ranges(offsets: np.ndarray, max_elements: int) -> Iterator[tuple[int, int]]:
    """Yield ranges of sequences totalling at most ``max_elements``. An oversized sequence gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            int(np.searchsorted(offsets, offsets[start] + max_elements, "right")) - 1,
            start + 1,
        )
        yield start, end
        start = end


def sliding_uint64(data: np.ndarray, order: str = "<") -> np.ndarray:
    """Return the 8-byte window at each offset, including ``len(data)``, as a uint64. The end is zero-padded."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, f"{order}u8", padded, strides=(1,))


def to_blobs(
    values: np.ndarray, offsets: np.ndarray, arrow_type: pa.DataType = pa.binary()
) -> pa.Array:
    """Pack each sequence into a binary value, which transfers to the JVM in one copy rather than per element."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(arrow_type, len(offsets) - 1, buffers)


def from_blobs(
    blobs: pa.Array | pa.ChunkedArray, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a string or binary column, which must not contain nulls."""
    blobs = blobs.combine_chunks() if isinstance(blobs, pa.ChunkedArray) else blobs
    if not len(blobs):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = blobs.buffers()
    is_large = blobs.type in (pa.large_string(), pa.large_binary())
    offsets = np.frombuffer(
        offsets, np.int64 if is_large else np.int32, blobs.offset + len(blobs) + 1
    )[blobs.offset :]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]).astype(np.int64) // values.itemsize


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per sequence."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def from_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a numeric list column."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), offsets - offsets[0]
