"""SimHash document fingerprints from weighted terms, and near-duplicate search over them.

The search uses the permuted block tables of Manku et al., "Detecting Near-Duplicates for Web
Crawling" (2007). Everything here runs in the JVM.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    bit_count,
    col,
    concat,
    explode,
    explode_outer,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from wardlens.llm import simhash
from wardlens.llm.documents import evaluate_once, stage, text_or_empty
from wardlens.llm.salting import join_salted, with_salt, aggregate_salted

_MAX_WEIGHTED_TERM_LENGTH = 12
_MAX_WEIGHTED_TERM_COUNT = 3


def fingerprint_documents(docs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return ``doc_id``, ``passthrough_cols`` and a 64-bit ``fingerprint`` for each document.

    Terms are the distinct lowercased words. A term's weight is its count (capped at 3) times its
    length (capped at 12). Length is a proxy for rarity, so stop words do not dominate the bits
    and a fingerprint still depends only on its own text.

    A null, empty or blank text gets fingerprint 0. Rows with the same id, text and passthrough
    columns are deduplicated. See ``documents`` for other edge cases. The result is staged, so it
    is cheap to read repeatedly.
    """
    output_struct = struct(
        *(name for name in ("doc_id", *passthrough_cols) if name != "fingerprint")
    )
    terms = evaluate_once(
        sort_array(simhash.words(lower(text_or_empty()))), _cap_term_occurrences
    )
    terms_df = docs.select(output_struct, xxhash64(text_or_empty()), terms).toDF(
        "kept", "digest", "terms"
    )
    weighted_terms_df = terms_df.select(
        "kept", "digest", explode_outer("terms").alias("term")
    ).withColumns(
        {
            "hash": when(col("term").isNotNull(), xxhash64("term")),
            "weight": least(length("term"), lit(_MAX_WEIGHTED_TERM_LENGTH)),
        }
    )
    return stage(
        simhash.vote(weighted_terms_df, ["kept", "digest"]).select(
            "kept.*", "fingerprint"
        )
    )


def _cap_term_occurrences(words: Column) -> Column:
    """Keep at most ``_MAX_WEIGHTED_TERM_COUNT`` occurrences of each word in a sorted array."""
    return F.filter(
        words,
        lambda word, i: ~word.eqNullSafe(get(words, i - _MAX_WEIGHTED_TERM_COUNT)),
    )


def block_masks(radius: int, blocks: int) -> list[int]:
    """Return the prefix bit mask of each table for a fingerprint split into ``blocks`` blocks.

    Fingerprints within the Hamming radius differ in at most ``radius`` blocks, so there is one
    table per combination of ``blocks - radius`` blocks. Masking those blocks is equivalent to
    permuting them to the front as a prefix.
    """
    if not 0 <= radius < blocks <= simhash.FINGERPRINT_BITS:
        raise ValueError("There must be more blocks than the radius, and at most 64")
    boundaries = [
        1 << (simhash.FINGERPRINT_BITS * block // blocks) for block in range(blocks + 1)
    ]
    single_block_masks = [high - low for low, high in zip(boundaries, boundaries[1:])]
    return [
        sum(prefix_masks)
        for prefix_masks in combinations(single_block_masks, blocks - radius)
    ]


def find_near_duplicate_pairs(
    fingerprints: DataFrame, radius: int = 3, blocks: int = 6, tile_rows: int = 256
) -> DataFrame:
    """Return all pairs of distinct fingerprints within the Hamming radius.

    Each pair appears once, with ``fingerprint`` < ``neighbour``. Documents with identical
    fingerprints are not paired, and null fingerprints never match.
    """
    neighbours_df = _find_neighbours(
        _distinct_fingerprints(fingerprints), radius, blocks, tile_rows
    )
    pairs_df = neighbours_df.select(
        "fingerprint", explode("neighbours.fingerprint").alias("neighbour")
    )
    distance = simhash.distance(col("fingerprint"), col("neighbour"))
    return pairs_df.filter("fingerprint < neighbour").withColumn("distance", distance)


def with_near_duplicate_stats(
    fingerprints: DataFrame, radius: int = 3, blocks: int = 6, tile_rows: int = 256
) -> DataFrame:
    """Add ``n_close``, the number of other rows within the Hamming radius, and ``first_close_id``.

    ``first_close_id`` is the smallest id within the radius, including the row's own. Both columns
    are null for a null fingerprint.
    """
    distinct_df = _distinct_fingerprints(fingerprints)
    neighbour_stats_df = _find_neighbours(
        distinct_df, radius, blocks, tile_rows
    ).select(
        "fingerprint",
        expr("aggregate(neighbours.rows, 0L, (sum, rows) -> sum + rows) AS rows"),
        array_min("neighbours.first_id").alias("first_id"),
    )
    by_fingerprint = distinct_df.unionByName(
        neighbour_stats_df, allowMissingColumns=True
    ).groupBy("fingerprint")
    stats_df = by_fingerprint.agg(
        (F.sum("rows") - 1).alias("n_close"),
        F.min("first_id").alias("first_close_id"),
        F.max("salts").alias("salts"),
    )
    input_struct = struct(fingerprints.drop("n_close", "first_close_id")["*"]).alias(
        "own"
    )
    salted_df = with_salt(
        fingerprints.select("doc_id", "fingerprint", input_struct), "doc_id"
    )
    joined_df = join_salted(salted_df, stats_df, ["fingerprint"], "left")
    return joined_df.select("own.*", "n_close", "first_close_id")


def _distinct_fingerprints(fingerprints: DataFrame) -> DataFrame:
    salted_df = with_salt(
        fingerprints.select("doc_id", "fingerprint").filter("fingerprint IS NOT NULL"),
        "doc_id",
    )
    distinct_df = aggregate_salted(
        salted_df, ["fingerprint"], F.min("doc_id").alias("first_id")
    )
    return stage(distinct_df.withColumnRenamed("copies", "rows"))


def _find_neighbours(
    distinct_df: DataFrame, radius: int, blocks: int, tile_rows: int
) -> DataFrame:
    """Return fingerprints with bounded-size ``neighbours`` arrays.

    A fingerprint may span several rows, but each of its neighbours appears exactly once.
    """
    masks = block_masks(radius, blocks)
    member_struct = struct("fingerprint", "rows", "first_id")
    tiles_df = simhash.build_collision_tiles(
        distinct_df.drop("salts"), masks, member_struct, tile_rows
    )

    def is_new_neighbour(probe: Column, candidate: Column) -> Column:
        diff_bits = probe.bitwiseXOR(candidate)
        masked_diffs = transform(
            simhash.mask_array(masks), lambda mask: diff_bits.bitwiseAND(mask)
        )
        is_first_table = array_position(masked_diffs, 0) == col("table") + 1
        return (bit_count(diff_bits) <= radius) & (diff_bits != 0) & is_first_table

    def search_tile(probes_col: str, candidates_col: str) -> Column:
        def match_probe(probe: Column) -> Column:
            neighbours = F.filter(
                candidates_col,
                lambda candidate: is_new_neighbour(probe, candidate["fingerprint"]),
            )
            return struct(probe.alias("fingerprint"), neighbours.alias("neighbours"))

        return transform(f"{probes_col}.fingerprint", match_probe)

    reverse_matches = when(col("is_diagonal"), array()).otherwise(
        search_tile("right", "left")
    )
    matches_df = tiles_df.select(
        inline(concat(search_tile("left", "right"), reverse_matches))
    )
    return matches_df.filter(size("neighbours") > 0)
