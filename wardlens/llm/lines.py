"""Exact and fuzzy line-level deduplication based on edit distance.

Two lines within k edits become equal after deleting at most k characters from each (Bocek et al.,
"Fast Similarity Search in Large Dictionaries", 2007). Each line emits its deletion variants as
hashed keys, lines that share a key become candidate pairs, and their edit distance is verified.

Exact duplicates are collapsed first, so the number of lines that share a variant is bounded by the
alphabet size and line length, regardless of corpus size.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from wardlens.llm import arrays
from wardlens.llm.documents import (
    join_document_result,
    evaluate_once,
    document_key,
    stage,
    temp_column_name,
    text_or_empty,
    with_text_metrics,
)
from wardlens.llm.salting import join_salted, with_salt, aggregate_salted
from wardlens.runtime.scratch import IterationScratch
from wardlens.runtime.sizing import SHUFFLE_PARTITIONS

_VARIANTS_PER_BATCH = 1 << 18


def is_blank(text: Column) -> Column:
    """Return whether the text is empty or contains only ASCII whitespace."""
    return ~text.rlike(r"\S")


def drop_repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_length: int = 1
) -> DataFrame:
    """Remove from each ``text`` the lines within ``max_edits`` of an earlier line in the corpus.

    Lines are split on line feeds and ordered by document, then by line number. An edit inserts,
    deletes or replaces a code point. An earlier line counts even if it is itself removed. Blank
    lines are always kept. By default all other lines are fuzzy matched; lines shorter than
    ``min_length`` code points only match exact duplicates. A line of n characters has about
    n ** max_edits variants, so use a bound of 1 for long lines.

    Adds ``n_lines`` and ``removed_lines``, the zero-based indices of the removed lines. A null text
    becomes an empty string, which counts as one blank line. Rows with the same id and text are
    treated as one document and get the same result. See ``documents`` for other edge cases.
    """
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    lines_col = split(text_or_empty(), "\n")
    scratch = IterationScratch()
    numbered_lines = docs.select(document_key(), lines_col.alias("lines")).select(
        "doc", posexplode_outer("lines").alias("number", "text")
    )
    distinct_lines = (
        numbered_lines.filter(~is_blank(col("text")))
        .groupBy("text")
        .agg(F.min(struct("doc", "number")).alias("place"))
    )
    with scratch.step():
        lines = stage(distinct_lines.withColumn("line", monotonically_increasing_id()))
        if max_edits:
            long_lines = lines.filter(length("text") >= min_length)
            lines = lines.join(
                _find_near_duplicate_lines(long_lines, max_edits), "line", "left_anti"
            )
    by_document = lines.groupBy(col("place.doc").alias("doc"))
    with scratch.step():
        first_occurrences = stage(
            by_document.agg(collect_list("place.number").alias("numbers"))
        )

    temp_col = temp_column_name()
    joined = join_document_result(docs, first_occurrences, col("numbers"), temp_col)
    rebuilt = joined.withColumn(
        temp_col,
        evaluate_once(lines_col, partial(_rebuild_text, coalesce(temp_col, array()))),
    )
    fields = ("text", "n_lines", "removed_lines")
    return rebuilt.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def _rebuild_text(firsts: Column, lines: Column) -> Column:
    indices = sequence(lit(0), size(lines) - 1)

    def build_result(removed_indices: Column) -> Column:
        retained_lines = transform(
            array_except(indices, removed_indices), lambda idx: lines[idx]
        )
        return struct(
            array_join(retained_lines, "\n").alias("text"),
            size(lines).cast("long").alias("n_lines"),
            removed_indices.alias("removed_lines"),
        )

    removal_candidates = array_except(indices, firsts)
    return evaluate_once(
        F.filter(removal_candidates, lambda idx: ~is_blank(lines[idx])), build_result
    )


def _find_near_duplicate_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the ids of the distinct input lines within ``max_edits`` of an earlier line."""
    lines = stage(
        lines.join(_filter_candidate_lines(lines, max_edits), "line", "left_semi")
    )
    gap_names = [f"gap_{edit}" for edit in range(max_edits)]
    variants = (
        lines.select("line", "text")
        # Each line expands about 100x here, so use more partitions than the input size suggests.
        .repartition(SHUFFLE_PARTITIONS.of(lines.sparkSession), "line").mapInArrow(
            partial(_deletion_variants, gap_names=gap_names),
            ", ".join(
                ["line bigint", "variant bigint", *(f"{gap} int" for gap in gap_names)]
            ),
        )
    )
    shared_variants = (
        variants.withColumn("lines", count("*").over(Window.partitionBy("variant")))
        .filter("lines > 1")
        .select("line", "variant", array_compact(array(*gap_names)).alias("gaps"))
        .join(lines.select("line", "place", length("text").alias("length")), "line")
    )
    candidates = _generate_candidate_pairs(shared_variants, max_edits).join(
        lines.select("line", "text"), "line"
    )
    partner_lines = lines.select(
        col("line").alias("partner"), col("text").alias("partner_text")
    )

    def verify_pairs(batch: pa.RecordBatch) -> dict:
        texts = zip(batch["text"].to_pylist(), batch["partner_text"].to_pylist())
        return {
            "is_near": [
                within_edit_distance(left, right, max_edits) for left, right in texts
            ]
        }

    pairs = candidates.join(partner_lines, "partner")
    verified = with_text_metrics(
        pairs, "is_near boolean", verify_pairs, col("partner_text")
    )
    return verified.filter("is_near").select("line")


def within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Return whether the edit distance is at most ``max_edits``, in time linear in the length.

    Spark's ``levenshtein`` takes minutes for two very long lines, even with a threshold.
    """
    if abs(len(left) - len(right)) > max_edits or not max_edits:
        return left == right
    prefix_len = len(commonprefix([left, right]))
    skips = ((1, 1), (1, 0), (0, 1))
    return any(
        within_edit_distance(
            left[prefix_len + i :], right[prefix_len + j :], max_edits - 1
        )
        for i, j in skips
    )


def _filter_candidate_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """Prefilter to lines that could share a variant, so most lines skip variant generation.

    Split the common variant of two near-duplicate lines into ``max_edits + 1`` blocks. By the
    pigeonhole principle, at least one block has no edit, so both lines contain that block, shifted
    by the deletions before it.
    """
    n_blocks, signatures = max_edits + 1, []
    for n_deleted in range(n_blocks):
        variant_length = col("length") - n_deleted
        for block in range(n_blocks):
            start, end = (
                floor(variant_length * boundary / n_blocks)
                for boundary in (block, block + 1)
            )
            shifts = {0: [0], max_edits: [n_deleted]}.get(block, range(n_deleted + 1))
            for shift in shifts:
                content = substring("text", start + shift + 1, end - start)
                signatures.append(xxhash64(variant_length, lit(block), content))
    lines_with_length = lines.withColumn("length", length("text").cast("long"))
    salted_blocks = with_salt(
        lines_with_length.select("line", explode(array(*signatures)).alias("block")),
        "line",
    )
    shared_blocks = aggregate_salted(salted_blocks, ["block"]).filter("copies > 1")
    return stage(join_salted(salted_blocks, shared_blocks, ["block"]).select("line"))


def _generate_candidate_pairs(variants: DataFrame, max_edits: int) -> DataFrame:
    """Pair each line with the earlier lines to verify it against, avoiding an all-pairs join.

    Two lines with a common variant are near-duplicates if ``max_edits`` gap positions in it cover
    the deletions of both. Each gap list is therefore padded to that size in every possible way.
    All lines with the same variant and gaps are then near-duplicates of each other, so the earliest
    can represent the group.
    """
    gap_positions = sequence(lit(0), col("length"))
    variants = variants.withColumn("length", col("length") - size("gaps"))
    for _ in range(max_edits):
        padded_gaps = transform(
            gap_positions, lambda gap: sort_array(array_append("gaps", gap))
        )
        gap_combinations = when(size("gaps") < max_edits, padded_gaps).otherwise(
            array("gaps")
        )
        variants = variants.withColumn("gaps", explode(gap_combinations))
    earliest = min_by("line", "place").over(Window.partitionBy("variant", "gaps"))
    return (
        variants.select("line", earliest.alias("partner"))
        .filter("line != partner")
        .distinct()
    )


def _deletion_variants(
    batches: Iterable[pa.RecordBatch], gap_names: list[str]
) -> Iterator[pa.RecordBatch]:
    """Yield each line's variant hashes and gap positions, with up to one deletion per gap."""
    for chunk in arrays.chunk_by_text_size(batches, _VARIANTS_PER_BATCH):
        for line_idx, hashes, gaps in _DeletionVariantHasher(
            chunk["text"].to_pylist()
        ).up_to(len(gap_names)):
            columns = [pa.array(gap, pa.int32()) for gap in gaps]
            columns += [pa.nulls(len(line_idx), pa.int32())] * (
                len(gap_names) - len(gaps)
            )
            keys = {
                "line": chunk["line"].take(line_idx),
                "variant": hashes.view(np.int64),
            }
            yield pa.record_batch(keys | dict(zip(gap_names, columns)))


class _DeletionVariantHasher:
    """Hash the deletion variants of lines using prefix sums, without materializing the strings."""

    def __init__(self, lines: list[str]):
        code_points = np.frombuffer("".join(lines).encode("utf-32-le"), dtype=np.uint32)
        self._offsets = arrays.lengths_to_offsets(
            np.array([len(line) for line in lines])
        )
        self._sums, self._rebase = arrays.compute_prefix_hashes(code_points)

    def up_to(self, max_deletions: int) -> Iterator[tuple]:
        """Yield (line index, hash, gaps) batches. Each gap is an array of variant positions."""
        line_idx = np.arange(len(self._offsets) - 1)
        empty_prefix_hash = np.zeros(len(line_idx), dtype=np.uint64)
        return self._extend(
            line_idx, self._offsets[:-1], empty_prefix_hash, [], max_deletions
        )

    def _extend(
        self, line_idx, suffix_start, prefix_hash, gaps: list, max_deletions: int
    ) -> Iterator[tuple]:
        """Yield the current variants, then recurse with one more deletion in the suffix.

        ``prefix_hash`` covers the characters kept before ``suffix_start``. The suffix is unedited.
        """
        start = self._offsets[line_idx] + len(gaps)
        end = self._offsets[line_idx + 1]
        yield line_idx, prefix_hash + (
            self._sums[end] - self._sums[suffix_start]
        ) * self._rebase[start], gaps
        if len(gaps) == max_deletions:
            return
        suffix_lengths = end - suffix_start
        for batch_slice in arrays.bounded_slices(suffix_lengths, _VARIANTS_PER_BATCH):
            row = batch_slice.start + arrays.parent_indices(suffix_lengths[batch_slice])
            delete_pos = arrays.concat_ranges(
                suffix_start[batch_slice], suffix_lengths[batch_slice]
            )
            segment_hash = (
                self._sums[delete_pos] - self._sums[suffix_start[row]]
            ) * self._rebase[start[row]]
            next_gaps = [*(gap[row] for gap in gaps), delete_pos - start[row]]
            yield from self._extend(
                line_idx[row],
                delete_pos + 1,
                prefix_hash[row] + segment_hash,
                next_gaps,
                max_deletions,
            )
