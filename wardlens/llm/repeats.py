"""Remove long repeated substrings by ranking the corpus's suffixes with prefix doubling.

This is the suffix array construction of Manber and Myers (1993), with unique suffixes discarded
as in Dementiev et al. (2008). Each iteration pairs a position's rank with the rank at a growing
offset, sorts the pairs in Spark and reranks them. It stops when all suffixes are unique or the
ranks represent ``min_length`` bytes. Only equality matters here, so suffixes are ordered by first
occurrence rather than lexicographically.

Shuffling one row per byte would be too expensive, so two lossless optimizations are applied. Text
that cannot contain a long repeat is filtered out before the first iteration, and consecutive
positions with consecutive ranks are run-length encoded (see ``rank_runs``).
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    size,
    sort_array,
    struct,
    xxhash64,
)

from wardlens.llm import rank_runs
from wardlens.llm.documents import (
    join_document_result,
    document_key,
    repartition_for_write,
    stage,
    text_or_empty,
    with_text_metrics,
)
from wardlens.llm.salting import join_salted, with_salt, aggregate_salted
from wardlens.operators.joins import lookup
from wardlens.runtime.scratch import IterationScratch
from wardlens.runtime.session import configured
from wardlens.runtime.sizing import SHUFFLE_PARTITIONS, output_file_count

_RANKED = "salts array<smallint>, runs array<struct<offset: bigint, length: bigint, rank: bigint>>"
_PAIR = "rank bigint, gap bigint, length bigint"
_PLACED_PAIR = f"region bigint, {_PAIR}, positions array<bigint>"

# Spark's default batches hold thousands of full texts. Each batch is copied several times off-heap
# when sent to Python, and Spark neither tracks nor spills that memory.
_SMALL_BATCHES = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}
_ROW_GROUP_BYTES = 2 << 20


def with_repeated_spans(
    docs: DataFrame, min_length: int = 400, seed_length: int = 64
) -> DataFrame:
    """Add ``spans``: the maximal byte ranges [start, end) covered by repeated substrings.

    A substring is repeated if it is ``min_length`` UTF-8 bytes long and also starts at another
    position, in the same document or a different one. All occurrences count, including overlapping
    ones, and none crosses a document boundary. The initial ranks represent ``seed_length`` bytes,
    which does not affect the result.

    Null, empty and shorter texts get no spans. A duplicate row counts as a second occurrence of
    its text, so both rows are fully covered. See ``documents`` for other edge cases.
    """
    if min_length < 2 or seed_length < 1:
        raise ValueError("min_length must be at least 2 and seed_length at least 1")
    with configured(
        docs.sparkSession, _SMALL_BATCHES | _small_split_settings(docs.sparkSession)
    ):
        spans = _find_spans_by_document(docs, min_length, seed_length)
    docs_with_spans = join_document_result(docs, spans, col("spans"), "spans")
    return docs_with_spans.withColumn("spans", coalesce("spans", array()))


def with_kept_bytes(docs_with_spans: DataFrame) -> DataFrame:
    """Add ``kept``: the exact bytes outside ``spans``, which may not be valid UTF-8."""

    def extract_kept_bytes(batch: pa.RecordBatch) -> dict:
        return {"kept": [b"".join(parts) for parts in _parts_between_spans(batch)]}

    return with_text_metrics(
        docs_with_spans, "kept binary", extract_kept_bytes, col("spans")
    )


def remove_spans(docs_with_spans: DataFrame) -> DataFrame:
    """Remove ``spans`` from each ``text``, dropping any character split by a span boundary."""

    def strip_spans(batch: pa.RecordBatch) -> dict:
        return {
            "text": [
                "".join(part.decode(errors="ignore") for part in parts)
                for parts in _parts_between_spans(batch)
            ]
        }

    return with_text_metrics(docs_with_spans, "text string", strip_spans, col("spans"))


def _parts_between_spans(batch: pa.RecordBatch) -> Iterator[list[bytes]]:
    for text, spans in zip(
        batch["text"].cast(pa.binary()).to_pylist(), batch["spans"].to_pylist()
    ):
        bounds = [0, *(bound for span in spans for bound in span.values()), len(text)]
        yield [text[start:end] for start, end in zip(bounds[::2], bounds[1::2])]


def _small_split_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that split reads of a few large scratch files across many tasks."""
    return {
        "parquet.block.size": str(_ROW_GROUP_BYTES),
        # Hashes and positions have high cardinality, so dictionary encoding would be wasted work.
        "parquet.enable.dictionary": "false",
        "spark.sql.files.minPartitionNum": str(SHUFFLE_PARTITIONS.of(spark)),
    }


def _find_spans_by_document(
    docs: DataFrame, min_length: int, seed_length: int
) -> DataFrame:
    """Compute and stage the ``spans`` of each ``doc`` that has at least one."""
    files = output_file_count(docs)
    regions = _find_candidate_regions(docs, min_length, files)
    width = min(seed_length, -(-min_length // 2))
    ranked = _compute_seed_ranks(regions, width, files)
    scratch = IterationScratch()
    while offset := min(width, min_length - width):
        build_pairs = partial(
            rank_runs.pair_ranks, offset=offset, min_series=min_length - width + 1
        )
        with scratch.step():
            pairs = stage(
                repartition_for_write(
                    ranked.mapInArrow(build_pairs, _PLACED_PAIR), files
                )
            )
        ranked = _rerank_pairs(pairs)
        width = width + offset
        if pairs.isEmpty():
            break

    find_spans = partial(rank_runs.covered_spans, width=min_length)
    region_spans = ranked.mapInArrow(
        find_spans, "region bigint, offset bigint, length bigint"
    )
    span = expr("struct(start + offset AS start, start + offset + length AS end)")
    by_document = region_spans.join(regions.drop("text"), "region").groupBy("doc")
    spans = by_document.agg(sort_array(collect_set(span)).alias("spans"))
    with scratch.step():
        return stage(repartition_for_write(spans, files))


def _find_candidate_regions(docs: DataFrame, width: int, files: int) -> DataFrame:
    """Return the text regions that may contain a repeat, given that equal strings share anchors."""
    texts = docs.select(document_key(), text_or_empty())
    location_schema = f"doc {texts.schema['doc'].dataType.simpleString()}, start bigint"
    find_stretches = partial(rank_runs.stretches, width=width)
    scratch = IterationScratch()
    stretches = texts.mapInArrow(
        find_stretches, f"{location_schema}, end bigint, anchor bigint"
    )
    with scratch.step():
        stretches = stage(repartition_for_write(stretches, files))
    stretches = with_salt(stretches, "doc")
    duplicate_anchors = aggregate_salted(stretches, ["anchor"]).filter("copies > 1")
    stretches_agg = sort_array(collect_set(struct("start", "end"))).alias("stretches")
    candidates = (
        join_salted(stretches, duplicate_anchors, ["anchor"])
        .groupBy("doc")
        .agg(stretches_agg)
    )
    with scratch.step():
        candidates = stage(repartition_for_write(candidates, files))
    schema = f"{location_schema}, region bigint, text binary"
    regions = texts.join(candidates, "doc").mapInArrow(rank_runs.cut_regions, schema)
    with scratch.step():
        return stage(repartition_for_write(regions, files))


def _compute_seed_ranks(regions: DataFrame, width: int, files: int) -> DataFrame:
    """Rank the positions of all regions by their first ``width`` bytes."""
    split_segments = partial(rank_runs.seed_segments, width=width)
    key = ["anchor", "digest"]
    segments = regions.select("region", "text").mapInArrow(
        split_segments, "region bigint, position bigint, anchor bigint, text binary"
    )
    segments = with_salt(segments.withColumn("digest", xxhash64("text")), "region")
    distinct_segments = aggregate_salted(
        segments, [*key, "text"], F.min("position").alias("position")
    )
    schema = f"anchor bigint, digest bigint, {_RANKED}"
    scratch = IterationScratch()
    # These are the two largest shuffles, so each is released before the next one is written.
    with scratch.step():
        distinct_segments = stage(repartition_for_write(distinct_segments, files))
        skewed_anchors = stage(
            repartition_for_write(_find_skewed_anchors(distinct_segments, files), files)
        )
    with scratch.step():
        skewed_segments = lookup(distinct_segments, skewed_anchors, ["anchor"], "inner")
        unskewed_segments = lookup(
            distinct_segments, skewed_anchors, ["anchor"], "left_anti"
        )
        sorted_segments = unskewed_segments.repartition("anchor").sortWithinPartitions(
            "anchor"
        )
        ranked = sorted_segments.mapInArrow(
            partial(rank_runs.rank_seeds, width=width), schema
        )
        skewed_ranked = skewed_segments.mapInArrow(
            partial(rank_runs.name_seeds, width=width), schema
        )
        ranked = stage(repartition_for_write(ranked.union(skewed_ranked), files))
    return _propagate_ranks(
        segments.withColumn("positions", array("position")), ranked, key
    )


def _find_skewed_anchors(distinct_segments: DataFrame, files: int) -> DataFrame:
    """Return anchors with too many distinct segments for one task, with their ``earliest`` one."""
    anchor_counts = distinct_segments.groupBy("anchor").agg(
        count("*").alias("segments"), F.min("position").alias("position")
    )
    skewed_anchors = anchor_counts.filter(col("segments") > rank_runs.ANCHOR_ROWS)
    positions = stage(repartition_for_write(skewed_anchors.select("position"), files))
    earliest = lookup(distinct_segments, positions, ["position"], "left_semi")
    return earliest.select("anchor", struct("position", "text").alias("earliest"))


def _rerank_pairs(pairs: DataFrame) -> DataFrame:
    """Sort the distinct runs of rank pairs and assign each position the rank of its pair."""
    pairs = with_salt(pairs, "region")
    key = ["rank", "gap", "length"]
    min_position = expr("min(positions[0]) AS position")
    sorted_pairs = (
        aggregate_salted(
            pairs, key, min_position, expr("sum(size(positions)) AS occurrences")
        )
        .selectExpr(*key, "position", "salts", "occurrences AS copies")
        .withColumn("block", expr(f"rank div {rank_runs.RANK_BLOCK}"))
        .repartition("block", "gap")
        .sortWithinPartitions("block", "gap")
    )
    ranked = sorted_pairs.mapInArrow(rank_runs.rank_pairs, f"{_PAIR}, {_RANKED}")
    return _propagate_ranks(pairs, ranked, key)


def _propagate_ranks(
    salted_df: DataFrame, ranked: DataFrame, key: list[str]
) -> DataFrame:
    """Join the new ranks back to every matching row and repartition the runs by region."""
    repeated = join_salted(salted_df, ranked.filter(size("runs") > 0), key)
    runs = repeated.select("region", "positions", "runs")
    return runs.repartition("region").sortWithinPartitions("region")
