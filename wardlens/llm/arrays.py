"""NumPy and Arrow helpers for working on many texts at once inside a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text is handled in chunks of this size, which bounds the working arrays and keeps them in cache.
CHUNK_BYTES = 1 << 19

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive parts starts, and where the last ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each element of some consecutive parts, the number of its part."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integer ranges of the given starts and lengths, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it. The first row does."""
    changed = np.zeros(len(columns[0]), dtype=bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def dense_ids(values: np.ndarray | pa.Array) -> np.ndarray:
    """Number the distinct values from 0, in order of appearance."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to ``limit`` at most. A larger item stands alone."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def chunk_by_text_size(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, so that each holds one ``text`` or at most ``limit`` bytes."""
    for batch in batches:
        for rows in bounded_slices(pc.binary_length(batch["text"]).to_numpy(), limit):
            yield batch[rows]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Recut sorted batches so that no group is divided. The caller bounds the size of a group."""
    held: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*held, batch])
        last = np.flatnonzero(changes(*(rows[key].to_numpy() for key in keys)))[-1]
        if last:
            yield rows[:last]
        held = [rows[last:]]
    yield from held


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of some non-null texts, and the offsets of each text in them."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    if not offsets[-1]:
        return np.zeros(0, dtype=np.uint8), offsets
    texts = texts.cast(pa.large_binary())
    _, starts, data = texts.buffers()
    first = np.frombuffer(starts, dtype=np.int64)[texts.offset]
    return np.frombuffer(data, dtype=np.uint8)[first : first + offsets[-1]], offsets


def from_bytes(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType | None = None
) -> pa.Array:
    """The reverse of ``byte_view``, as binary values unless ``kind`` is ``pa.string()``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind or pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Cut flat values into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words between ASCII white space, and for each the number of its text."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(is_word),
        parent_indices(parts.value_lengths().to_numpy())[is_word],
    )


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values with the finalizer of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_substrings(
    data: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
) -> np.ndarray:
    """A 64-bit polynomial hash of each ``data[start:end]``, at constant cost per substring."""
    sums, rebase = compute_prefix_hashes(data)
    return (sums[ends] - sums[starts]) * rebase[starts]


def compute_prefix_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every prefix, and the factors that move a hash 0, 1, 2... places to the left."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    powers = np.cumprod(np.broadcast_to(np.uint64(_HASH_BASE), len(data)))
    np.cumsum(powers * data + powers, out=sums[1:])
    rebase = np.ones(len(data) + 1, dtype=np.uint64)
    np.cumprod(
        np.broadcast_to(np.uint64(_HASH_BASE_INVERSE), len(data)), out=rebase[1:]
    )
    return sums, rebase
