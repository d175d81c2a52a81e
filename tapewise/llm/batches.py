"""Process Arrow text batches in size-bounded slices, without creating a Python object per word."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 8 * 2**20

ArrayFunction = Callable[[pa.Array], pa.Array]


def apply_to_texts(
    func: ArrayFunction, text: Column, return_type: str, slice_bytes: int = SLICE_BYTES
) -> Column:
    """Apply ``func`` as an Arrow UDF. It must map an array of non-null texts to one ``return_type`` value per text."""

    @arrow_udf(return_type)
    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            # Workers are reused across tasks, and Arrow's pool retains memory freed by earlier batches and other steps.
            pa.default_memory_pool().release_unused()
            yield from (
                func(texts[text_slice])
                for text_slice in text_slices(texts, slice_bytes)
            )

    return apply_in_slices(text)


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return consecutive slices of whole texts, each exceeding ``slice_bytes`` by at most one text."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    _, first_indices = np.unique(starts // slice_bytes, return_index=True)
    return [
        slice(*bounds) for bounds in pairwise([*first_indices.tolist(), len(texts)])
    ]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to Arrow-style offsets: the start of each value, followed by the end of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based offsets of a string or binary array without nulls."""
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at ``offsets`` into a zero-copy binary array."""
    buffers = [
        None,
        pa.array(offsets * data.itemsize, pa.int32()).buffers()[1],
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def concat_groups(values: pa.Array, group_offsets: np.ndarray) -> pa.Array:
    """Concatenate each group of consecutive binary values into a single value."""
    data, offsets = get_bytes_and_offsets(values)
    return split_bytes(data, offsets[group_offsets])


def to_python_list(values: pa.Array) -> list:
    """Convert an Arrow array to a list via NumPy, which is many times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def extend_hashes(hashes: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Return the updated 64-bit hashes after appending one item to each sequence."""
    mixed = hashes + items
    mixed += np.uint64(0x9E3779B97F4A7C15)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def rolling_hashes(items: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` unsigned integers."""
    hashes = np.zeros(max(len(items) - width + 1, 0), np.uint64)
    for shift in range(width):
        hashes = extend_hashes(hashes, items[shift : shift + len(hashes)])
    return hashes
