"""Vectorized kernels for ``repeats`` that process one size-bounded batch at a time.

The rank of a position identifies the substring of the current width that starts there: it is the
position of that substring's first occurrence. Within a repeated passage, position and rank increase
together, so a *run* (position, length, rank) encodes ``length`` consecutive positions and ranks.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import TaskContext

from wardlens.llm import arrays

Batches = Iterable[pa.RecordBatch]

# Runs are split at rank multiples of this size to bound how many distinct runs can overlap.
RANK_BLOCK = 256
# Maximum number of distinct segments per anchor that a single task ranks together.
ANCHOR_ROWS = 10_000
# Seeds are copied for comparison, which takes up to the seed width times the segment size in bytes.
_SEED_BYTES = 8 << 20

# A position stores the partition id in its high bits and an offset in this many low bits.
# Hash-based ranks are greater than any position.
_TASK_BITS = 38
_FIRST_HASH_RANK = 1 << 62


def stretches(batches: Batches, width: int) -> Iterator[pa.RecordBatch]:
    """Group each text's consecutive ``width``-byte substrings into ranges that share an anchor.

    A range in which the anchor recurs may contain an internal duplicate, so it is emitted twice.
    """
    for chunk in arrays.chunk_by_text_size(batches):
        data, offsets = arrays.byte_view(chunk["text"])
        row_idx, start, count, anchor, anchor_recurs = _segment_by_anchor(
            data, offsets, width, gram=-(-width // 3)
        )
        start = start - offsets[row_idx]
        columns = {"start": start, "end": start + count + width - 1, "anchor": anchor}
        batch = pa.record_batch({"doc": chunk["doc"].take(row_idx), **columns})
        yield batch.take(arrays.parent_indices(1 + anchor_recurs))


def cut_regions(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Merge each text's sorted ``stretches`` into regions with globally unique byte positions."""
    position = TaskContext.get().partitionId() << _TASK_BITS
    for chunk in arrays.chunk_by_text_size(batches):
        data, offsets = arrays.byte_view(chunk["text"])
        row_idx, start, end = _flatten_struct_lists(chunk["stretches"])
        # Pad each text and each region by one position so neighbours are never merged.
        shift = offsets[row_idx] + row_idx
        first, last = _merge_intervals(start + shift, end + shift)
        row_idx, start, size = row_idx[first], start[first], end[last] - start[first]
        positions = position + arrays.lengths_to_offsets(size + 1)
        position = positions[-1]
        text = _extract_substrings(data, offsets[row_idx] + start, size)
        columns = {"start": start, "region": positions[:-1], "text": text}
        yield pa.record_batch({"doc": chunk["doc"].take(row_idx), **columns})


def seed_segments(batches: Batches, width: int) -> Iterator[pa.RecordBatch]:
    """Split regions into overlapping segments so that identical seeds share an anchor."""
    for chunk in arrays.chunk_by_text_size(batches):
        data, offsets = arrays.byte_view(chunk["text"])
        row_idx, start, count, anchor, _ = _segment_by_anchor(
            data, offsets, width, gram=-(-width // 5)
        )
        segment_idx, split_offset, count = _split_at_multiples(
            np.zeros_like(count), count, width
        )
        row_idx = row_idx[segment_idx]
        start = start[segment_idx] + split_offset
        region = chunk["region"].to_numpy()[row_idx]
        yield pa.record_batch(
            {
                "region": region,
                "position": region + start - offsets[row_idx],
                "anchor": anchor[segment_idx],
                "text": _extract_substrings(data, start, count + width - 1),
            }
        )


def rank_seeds(batches: Batches, width: int) -> Iterator[pa.RecordBatch]:
    """Rank the seeds of distinct segments. Input must be partitioned and sorted by anchor."""
    for batch in arrays.rebatch_by_group(
        arrays.chunk_by_text_size(batches, _SEED_BYTES // width), "anchor"
    ):
        yield _seed_runs_by_content(batch, width)


def name_seeds(batches: Batches, width: int) -> Iterator[pa.RecordBatch]:
    """Rank the seeds of skewed anchors consistently across tasks, without coordination.

    Each row carries the ``earliest`` segment for its anchor. A seed found in that segment uses its
    position there as the rank, which keeps shared content in one run. Other seeds use their hash.
    """
    for batch in arrays.chunk_by_text_size(batches, _SEED_BYTES // width):
        yield _seed_runs_by_earliest(batch, width)


def pair_ranks(
    batches: Batches, offset: int, min_series: int
) -> Iterator[pa.RecordBatch]:
    """Pair each rank with the rank ``offset`` bytes ahead, unless either is known to be unique.

    A pair is encoded as its first ``rank`` and the ``gap`` to the second, which is constant within
    a run. A full-length repeat spans ``min_series`` ranked positions, so shorter series are
    dropped. Identical runs in a region share a row; otherwise periodic text would produce one row
    per period.
    """
    for batch in arrays.rebatch_by_group(batches, "region"):
        region, start, end, rank = _filter_long_series(
            _to_absolute_runs(batch), min_series
        )
        first_overlap = np.searchsorted(end - offset, start, "right")
        n_overlaps = np.searchsorted(start - offset, end) - first_overlap
        left_idx = arrays.parent_indices(n_overlaps)
        right_idx = arrays.concat_ranges(first_overlap, n_overlaps)
        position = np.maximum(start[left_idx], start[right_idx] - offset)
        length = np.minimum(end[left_idx], end[right_idx] - offset) - position
        left_rank = rank[left_idx] + position - start[left_idx]
        right_rank = rank[right_idx] + position + offset - start[right_idx]
        pair_idx, split_offset, length = _split_at_multiples(
            left_rank % RANK_BLOCK, length, RANK_BLOCK
        )
        yield _group_positions(
            position[pair_idx] + split_offset,
            region=region[left_idx][pair_idx],
            rank=left_rank[pair_idx] + split_offset,
            gap=(right_rank - left_rank)[pair_idx],
            length=length,
        )


def rank_pairs(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Assign one new rank to equal rank pairs, found where runs of one block and gap overlap."""
    for batch in arrays.rebatch_by_group(batches, "block", "gap"):
        group_id = np.cumsum(
            arrays.changes(batch["block"].to_numpy(), batch["gap"].to_numpy())
        )
        low = group_id * RANK_BLOCK + batch["rank"].to_numpy() % RANK_BLOCK
        high = low + batch["length"].to_numpy()
        boundaries, boundary_idx = np.unique(
            np.concatenate([low, high]), return_inverse=True
        )
        first, last = np.split(boundary_idx, 2)
        row_idx = arrays.parent_indices(last - first)
        interval_idx = arrays.concat_ranges(first, last - first)
        runs = _rank_repeated_runs(
            batch,
            row_idx,
            boundaries[interval_idx] - low[row_idx],
            np.diff(boundaries)[interval_idx],
            interval_idx,
        )
        yield batch.select(["rank", "gap", "length", "salts"]).append_column(
            "runs", runs
        )


def covered_spans(batches: Batches, width: int) -> Iterator[pa.RecordBatch]:
    """Yield the maximal spans of each region covered by its remaining ``width``-byte substrings."""
    for batch in arrays.rebatch_by_group(batches, "region"):
        region, start, end, _ = _to_absolute_runs(batch)
        end = end + width - 1
        first, last = _merge_intervals(start, end)
        columns = {
            "offset": (start - region)[first],
            "length": end[last] - start[first],
        }
        yield pa.record_batch({"region": region[first], **columns})


def _segment_by_anchor(
    data: np.ndarray, offsets: np.ndarray, width: int, gram: int
) -> tuple:
    """Group consecutive ``width``-byte substrings by anchor.

    The anchor is a substring's minimizer, the smallest hash of its ``gram``-byte n-grams, so equal
    substrings share it. Returns each group's row index, start, substring count, anchor and whether
    the anchor recurs.
    """
    if len(data) < width:
        return (np.zeros(0, dtype=np.int64),) * 5
    anchors = gram_hashes = arrays.hash_substrings(
        data, slice(-gram), slice(gram, None)
    ).view(np.int64)
    window_size, target_size = 1, width - gram + 1
    while step := min(window_size, target_size - window_size):
        anchors = np.minimum(anchors[:-step], anchors[step:])
        window_size = window_size + step
    stops = np.maximum(offsets[1:] - width + 1, offsets[:-1])
    boundaries = np.unique(
        np.concatenate([np.flatnonzero(arrays.changes(anchors)), offsets, stops])
    )
    row_idx = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < stops[row_idx]
    start = boundaries[:-1][in_bounds]
    stop = boundaries[1:][in_bounds]
    anchor_hits = np.flatnonzero(gram_hashes[target_size - 1 :] == anchors)
    anchor_recurs = np.searchsorted(anchor_hits, stop) > np.searchsorted(
        anchor_hits, start, "right"
    )
    return row_idx[in_bounds], start, stop - start, anchors[start], anchor_recurs


def _seed_runs_by_content(batch: pa.RecordBatch, width: int) -> pa.RecordBatch:
    data, row_idx, offset, start = _seeds(batch, width)
    content_ids = arrays.dense_ids(_extract_windows(data, start, width))
    runs = _rank_repeated_runs(
        batch, row_idx, offset, np.ones_like(offset), content_ids
    )
    return batch.select(["anchor", "digest", "salts"]).append_column("runs", runs)


def _seed_runs_by_earliest(batch: pa.RecordBatch, width: int) -> pa.RecordBatch:
    _, first_row_per_anchor = np.unique(batch["anchor"].to_numpy(), return_index=True)
    earliest = pa.RecordBatch.from_struct_array(
        batch["earliest"].take(first_row_per_anchor)
    )
    data, row_idx, offset, start = _seeds(earliest, width)
    reference_seeds = _extract_windows(data, start, width)
    positions = pa.array(earliest["position"].to_numpy()[row_idx] + offset)

    data, row_idx, offset, start = _seeds(batch, width)
    matched_positions = positions.take(
        pc.index_in(_extract_windows(data, start, width), reference_seeds)
    )
    hashes = arrays.hash_substrings(data, start, start + width)
    rank = pc.coalesce(
        matched_positions, pa.array((hashes >> 2).view(np.int64) + _FIRST_HASH_RANK)
    ).to_numpy()
    runs = _build_run_lists(len(batch), row_idx, offset, np.ones_like(offset), rank)
    return batch.select(["anchor", "digest", "salts"]).append_column("runs", runs)


def _seeds(batch: pa.RecordBatch, width: int) -> tuple:
    """Return the segments' byte buffer and each seed's row, offset in the row and buffer offset."""
    data, offsets = arrays.byte_view(batch["text"])
    count = np.diff(offsets) - width + 1
    row_idx = arrays.parent_indices(count)
    offset = arrays.concat_ranges(0, count)
    return data, row_idx, offset, offsets[row_idx] + offset


def _extract_windows(data: np.ndarray, start: np.ndarray, width: int) -> pa.Array:
    buffer = pa.py_buffer(sliding_window_view(data, width)[start])
    return pa.Array.from_buffers(pa.binary(width), len(start), [None, buffer])


def _rank_repeated_runs(
    batch: pa.RecordBatch, row_idx, offset, length, kind
) -> pa.ListArray:
    """Rank row slices by the first position of their ``kind``, dropping those that occur once."""
    rank = np.full(kind.max() + 1, _FIRST_HASH_RANK)
    np.minimum.at(rank, kind, batch["position"].to_numpy()[row_idx] + offset)
    is_repeated = np.bincount(kind, batch["copies"].to_numpy()[row_idx])[kind] > 1
    return _build_run_lists(
        len(batch),
        row_idx[is_repeated],
        offset[is_repeated],
        length[is_repeated],
        rank[kind[is_repeated]],
    )


def _build_run_lists(size: int, row_idx, offset, length, rank) -> pa.ListArray:
    first, length = _merge_adjacent_runs(row_idx, offset, length, rank)
    fields = {"offset": offset[first], "length": length, "rank": rank[first]}
    runs = pa.record_batch(fields).to_struct_array()
    return arrays.to_list_array(runs, np.bincount(row_idx[first], minlength=size))


def _group_positions(position: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Group by ``columns`` and collect each group's ``positions`` in input order."""
    order = np.lexsort(list(columns.values())[::-1])
    first = np.flatnonzero(
        arrays.changes(*(column[order] for column in columns.values()))
    )
    positions = arrays.to_list_array(
        position[order], np.diff(np.append(first, len(order)))
    )
    group_keys = {name: column[order[first]] for name, column in columns.items()}
    return pa.record_batch(group_keys | {"positions": positions})


def _to_absolute_runs(batch: pa.RecordBatch) -> tuple:
    """Return (region, start, end, rank) of the maximal runs in complete regions, in text order."""
    position = batch["positions"].flatten().to_numpy()
    order = np.argsort(position)
    row_idx = arrays.parent_indices(batch["positions"].value_lengths().to_numpy())[
        order
    ]
    parent_idx, offset, length, rank = _flatten_struct_lists(
        batch["runs"].take(row_idx)
    )
    region = batch["region"].to_numpy()[row_idx[parent_idx]]
    start = position[order[parent_idx]] + offset
    first, length = _merge_adjacent_runs(region, start, length, rank)
    return region[first], start[first], start[first] + length, rank[first]


def _filter_long_series(runs: tuple, min_series: int) -> tuple:
    """Filter ``_to_absolute_runs`` output to contiguous series of ``min_series``+ positions."""
    _, start, end, _ = runs
    first, last = _merge_intervals(start, end)
    in_long_series = np.repeat(end[last] - start[first] >= min_series, last - first + 1)
    return tuple(column[in_long_series] for column in runs)


def _merge_adjacent_runs(
    group_id, start, length, rank
) -> tuple[np.ndarray, np.ndarray]:
    """Merge runs contiguous in position and rank, returning first indices and total lengths."""
    offsets = arrays.lengths_to_offsets(length)
    first = np.flatnonzero(arrays.changes(group_id, start - offsets[:-1], rank - start))
    return first, np.diff(offsets[np.append(first, len(length))])


def _merge_intervals(
    start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each group of overlapping or adjacent intervals.

    Both ``start`` and ``end`` must be sorted in ascending order.
    """
    first = np.flatnonzero(np.append(True, start[1:] > end[:-1]))
    return first, np.append(first[1:], len(start)) - 1


def _split_at_multiples(start: np.ndarray, length: np.ndarray, size: int) -> tuple:
    """Split intervals at multiples of ``size`` into (parent index, offset in parent, length)."""
    count = (start + length - 1) // size - start // size + 1
    parent_idx = arrays.parent_indices(count)
    block = arrays.concat_ranges(start // size, count)
    low = np.maximum(start[parent_idx], block * size)
    high = np.minimum((start + length)[parent_idx], (block + 1) * size)
    return parent_idx, low - start[parent_idx], high - low


def _flatten_struct_lists(lists: pa.ListArray) -> tuple:
    """Flatten lists of structs into their parent row indices followed by one array per field."""
    fields = (field.to_numpy() for field in lists.flatten().flatten())
    return arrays.parent_indices(lists.value_lengths().to_numpy()), *fields


def _extract_substrings(
    data: np.ndarray, start: np.ndarray, size: np.ndarray
) -> pa.Array:
    return arrays.from_bytes(
        data[arrays.concat_ranges(start, size)], arrays.lengths_to_offsets(size)
    )
