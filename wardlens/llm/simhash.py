"""64-bit SimHash fingerprints (Charikar, 2002) and their LSH tables, in pure Spark SQL."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bit_count,
    ceil,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    lower,
    lpad,
    pmod,
    posexplode,
    sequence,
    split,
    xxhash64,
)

from wardlens.llm.salting import join_salted, with_salt, aggregate_salted

FINGERPRINT_BITS = 64

# Each sum packs the counters for two bits, 32 positions apart. A text's total weight is < 2 ** 31.
_LANE_BITS = 32
_BOTH_LANES = 1 | 1 << _LANE_BITS


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return array_remove(split(text, r"[\x20\x09-\x0D]"), "")


def vote(terms: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's ``fingerprint`` from rows with a ``hash`` and an integer ``weight``.

    Each term adds its weight for the bits set in its hash and subtracts it for the others. A bit
    is 1 if its sum is positive, so a tie or the absence of terms gives 0.
    """
    lane_aggs = [
        expr(
            f"sum((shiftrightunsigned(hash, {lane}) & {_BOTH_LANES}) * weight) AS lane_{lane}"
        )
        for lane in range(_LANE_BITS)
    ]
    weight_sums = terms.groupBy(*by).agg(F.sum("weight").alias("total"), *lane_aggs)

    def compute_bit(bit_idx: int) -> Column:
        half, lane = divmod(bit_idx, _LANE_BITS)
        bit_weight = (
            f"shiftright(lane_{lane}, {half * _LANE_BITS}) & {(1 << _LANE_BITS) - 1}"
        )
        return expr(f"if(2 * ({bit_weight}) > total, shiftleft(1L, {bit_idx}), 0L)")

    fingerprint = reduce(
        lambda acc, i: acc.bitwiseOR(compute_bit(i)),
        range(1, FINGERPRINT_BITS),
        compute_bit(0),
    )
    return weight_sums.select(*by, fingerprint.alias("fingerprint"))


def distance(left: Column, right: Column) -> Column:
    """Return the Hamming distance between two fingerprints."""
    return bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - distance(left, right) / FINGERPRINT_BITS


def to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return lower(lpad(F.hex(fingerprint), FINGERPRINT_BITS // 4, "0"))


def mask_array(masks: Sequence[int]) -> Column:
    """Convert unsigned 64-bit masks to an array column of signed longs."""
    signed = (
        mask - (1 << FINGERPRINT_BITS) if mask >> (FINGERPRINT_BITS - 1) else mask
        for mask in masks
    )
    return array(*(lit(mask).cast("long") for mask in signed))


def build_collision_tiles(
    fingerprints: DataFrame, masks: Sequence[int], member: Column, tile_rows: int
) -> DataFrame:
    """Bucket distinct fingerprints into one hash table per mask and return the collisions.

    Each row has its ``table`` and two arrays of ``member`` to compare, ``left`` and ``right``.
    For most buckets, both hold the whole bucket and ``is_diagonal`` is true. A larger bucket is
    split into parts of about ``tile_rows``, with one row per pair of parts. This spreads it across
    many tasks while each collision still appears in exactly one row of its table.
    """
    bucket_cols = ["table", "key"]
    keyed = fingerprints.select("*", posexplode(mask_array(masks)).alias(*bucket_cols))
    keyed = with_salt(keyed.withColumn("key", expr("key & fingerprint")), "fingerprint")
    collisions = aggregate_salted(keyed, bucket_cols).filter("copies > 1")
    part_counts = collisions.select(
        *bucket_cols, "salts", ceil(col("copies") / tile_rows).alias("parts")
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode per table, so it would
    # otherwise broadcast all those rows.
    tile_members = join_salted(keyed, part_counts.hint("merge"), bucket_cols).select(
        *bucket_cols,
        member.alias("member"),
        pmod(xxhash64("fingerprint"), "parts").alias("part"),
        explode(sequence(lit(0), col("parts") - 1)).alias("other"),
    )
    tiles = tile_members.groupBy(
        *bucket_cols,
        least("part", "other").alias("low"),
        greatest("part", "other").alias("high"),
    ).agg(
        expr("collect_list(member) FILTER (WHERE part <= other) AS left"),
        expr("collect_list(member) FILTER (WHERE part >= other) AS right"),
    )
    return tiles.selectExpr("table", "left", "right", "low = high AS is_diagonal")
