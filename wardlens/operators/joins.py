"""Skew-safe joins between a fact table and a dimension table that may be too large to broadcast."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from wardlens.runtime.scratch import materialize, materialize_if_needed
from wardlens.runtime.sizing import (
    BROADCAST_BYTES,
    GROUP_ROWS,
    SHUFFLE_PARTITIONS,
    TASK_ROWS,
    fits_broadcast,
    is_small_input,
    task_count,
)

_MAX_HOT_KEYS = 1000
# Salts are hash-partitioned across tasks, so several per task are needed to balance the load.
_SALTS_PER_TASK = 4

# These block parameters give the Bloom filter a false positive rate of about 1 in 70.
_WORDS_PER_BLOCK = 4
_KEYS_PER_BLOCK = 25
_BLOCK_BYTES = 72


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Run a ``left``, ``inner``, ``left_semi`` or ``left_anti`` join that handles skewed fact keys.

    The dimension is broadcast if its measured size allows. Otherwise only its hot-key rows are
    broadcast, and the remaining facts use a shuffle join. If even those rows are too large to
    broadcast, the hot keys are salted across tasks.
    """
    if is_small_input(facts) and is_small_input(dimension):
        return join_on(facts, dimension, on, how, nulls_match=nulls_match)
    dimension = materialize_if_needed(
        dimension.select(*on) if how in ("left_semi", "left_anti") else dimension
    )
    if fits_broadcast(dimension):
        return join_on(facts, broadcast(dimension), on, how, nulls_match=nulls_match)
    fact_count, is_hot_key = _profile_keys(facts, on)
    if is_hot_key is None:
        return _shuffle_join(facts, dimension, on, how, fact_count, nulls_match)
    if not fits_broadcast(hot_dimension_df := dimension.filter(is_hot_key)):
        return salted_join(
            facts, dimension, on, how, is_hot_key, nulls_match=nulls_match
        )
    hot_joined_df = join_on(
        facts.filter(is_hot_key),
        broadcast(hot_dimension_df),
        on,
        how,
        nulls_match=nulls_match,
    )
    return hot_joined_df.union(
        _shuffle_join(
            facts.filter(~is_hot_key), dimension, on, how, fact_count, nulls_match
        )
    )


def sparse_lookup(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Run a ``lookup`` against a potentially large dimension that matches few of the facts.

    If the dimension is too large to broadcast, a Bloom filter of its keys is broadcast instead.
    Only facts that pass the filter are shuffled and joined on the actual keys; the rest cannot match.
    """
    if is_small_input(facts):
        return join_on(facts, dimension, on, how, nulls_match=nulls_match)
    dimension = materialize_if_needed(
        dimension.select(*on) if how in ("left_semi", "left_anti") else dimension
    )
    if fits_broadcast(dimension):
        return join_on(facts, broadcast(dimension), on, how, nulls_match=nulls_match)
    candidates_df, unmatched_df = _split_by_bloom_filter(facts, dimension, on)
    joined_df = lookup(
        materialize(candidates_df), dimension, on, how, nulls_match=nulls_match
    )
    if how in ("inner", "left_semi"):
        return joined_df
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


def bloom_prefilter(
    facts: DataFrame, dimension: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return all facts whose key is in the dimension (null-safe), possibly with false positives.

    This avoids the shuffle join of ``sparse_lookup`` when both sides are grouped by key anyway.
    """
    if is_small_input(facts):
        return join_on(facts, dimension, on, "left_semi", nulls_match=True)
    keys_df = materialize_if_needed(dimension.select(*on))
    if fits_broadcast(keys_df):
        return join_on(facts, broadcast(keys_df), on, "left_semi", nulls_match=True)
    return _split_by_bloom_filter(facts, keys_df, on)[0]


def join_on(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str, *, nulls_match: bool
) -> DataFrame:
    """Join on same-named columns, keeping the left keys. ``nulls_match`` makes it null-safe."""
    if not nulls_match:
        return left.join(right, list(on), how)
    right_aliases = {key: f"_right_{key}" for key in on}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def detect_hot_keys(facts: DataFrame, on: Sequence[str]) -> Column | None:
    """Return a predicate matching keys with too many rows for one task, or None if there are none.

    A frequent-items sketch finds candidates, and an exact count removes its many false positives.
    """
    return _profile_keys(facts, on)[1]


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str,
    is_hot_key: Column | None,
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join without profiling the inputs, salting the keys found by ``detect_hot_keys``.

    The salt is the fact's input partition ID, so each task gets about one input partition's hot
    rows. A row hash would send duplicate rows to the same task, and a random salt would change
    when a failed task is retried.
    """
    if is_hot_key is None:
        return join_on(facts, dimension, on, how, nulls_match=nulls_match)
    num_salts = SHUFFLE_PARTITIONS.of(facts.sparkSession) * _SALTS_PER_TASK
    facts = facts.withColumn(
        "_salt", when(is_hot_key, spark_partition_id() % num_salts).otherwise(0)
    )
    max_salt = when(is_hot_key, num_salts - 1).otherwise(0)
    dimension = dimension.withColumn("_salt", explode(sequence(lit(0), max_salt)))
    return join_on(facts, dimension, [*on, "_salt"], how, nulls_match=nulls_match).drop(
        "_salt"
    )


def _key_hash(facts: DataFrame, on: Sequence[str]) -> Column:
    return xxhash64(*[col(key).cast(facts.schema[key].dataType) for key in on])


def _profile_keys(facts: DataFrame, on: Sequence[str]) -> tuple[int, Column | None]:
    """Return the fact row count and the hot-key predicate described in ``detect_hot_keys``."""
    spark = facts.sparkSession
    key_hash = _key_hash(facts, on)
    min_support = 1 / min(SHUFFLE_PARTITIONS.of(spark) * _SALTS_PER_TASK, _MAX_HOT_KEYS)
    keys_df = facts.select(key_hash.alias("key"))
    candidates = keys_df.stat.freqItems(["key"], min_support).first()[0]
    candidate_key = when(col("key").isin(candidates), col("key"))
    counts = dict(keys_df.groupBy(candidate_key).count().collect())
    fact_count = sum(counts.values())
    threshold = max(min_support * fact_count, GROUP_ROWS.of(spark))
    hot_keys = [key for key in candidates if counts.get(key, 0) > threshold]
    return fact_count, key_hash.isin(hot_keys) if hot_keys else None


def _shuffle_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str,
    fact_count: int,
    nulls_match: bool,
) -> DataFrame:
    """Run ``join_on``, with more partitions than the session default if ``fact_count`` needs them."""
    spark = facts.sparkSession
    if fact_count <= TASK_ROWS.of(spark) * SHUFFLE_PARTITIONS.of(spark):
        return join_on(facts, dimension, on, how, nulls_match=nulls_match)
    num_partitions = task_count(spark, fact_count)
    if not nulls_match:
        return _repartitioned_join(facts, dimension, list(on), how, num_partitions)
    # Null-safe keys would trigger another shuffle. Join on a struct instead, where nulls compare equal.
    join_keys = {"_hash": _key_hash(facts, on), "_key": struct(*on)}
    left, right = (df.withColumns(join_keys).drop(*on) for df in (facts, dimension))
    joined_df = _repartitioned_join(left, right, list(join_keys), how, num_partitions)
    dimension_columns = [
        column for column in joined_df.columns if column not in left.columns
    ]
    return joined_df.select("*", "_key.*").select(*facts.columns, *dimension_columns)


def _repartitioned_join(
    left: DataFrame, right: DataFrame, on: list[str], how: str, num_partitions: int
) -> DataFrame:
    left = left.repartition(num_partitions, *on)
    right = right.repartition(num_partitions, *on)
    if how not in ("left_semi", "left_anti"):
        return left.join(right, on, how)
    # Use a left join, because the optimizer would push a semi or anti join below the repartition.
    flagged_df = left.join(right.distinct().withColumn("_found", lit(True)), on, "left")
    return flagged_df.filter("_found" if how == "left_semi" else "_found IS NULL").drop(
        "_found"
    )


def _split_by_bloom_filter(
    facts: DataFrame, dimension: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split the facts into possible matches and definite non-matches using a blocked Bloom filter.

    The filter has one row per block, and a key sets one bit in each word of its block. Its size is
    capped at the broadcast limit, beyond which the false positive rate rises.
    """
    max_blocks = BROADCAST_BYTES.of(facts.sparkSession) // _BLOCK_BYTES
    num_blocks = max(min(dimension.count() // _KEYS_PER_BLOCK, max_blocks), 1)
    block_id = expr(f"pmod(shiftright(_hash, {6 * _WORDS_PER_BLOCK}), {num_blocks})")
    bit_masks = {
        f"_word_{i}": expr(f"shiftleft(1L, int(shiftright(_hash, {6 * i}) & 63))")
        for i in range(_WORDS_PER_BLOCK)
    }
    key_hash = _key_hash(facts, on).alias("_hash")
    words = (bit_or(mask).alias(word) for word, mask in bit_masks.items())
    bloom_df = materialize(
        dimension.select(key_hash).groupBy(block_id.alias("_block")).agg(*words)
    )
    probed_df = facts.select("*", key_hash).join(
        broadcast(bloom_df), block_id == col("_block"), "left"
    )
    might_match = reduce(
        and_,
        (zeroifnull(word).bitwiseAND(mask) != 0 for word, mask in bit_masks.items()),
    )
    return probed_df.filter(might_match).select(*facts.columns), probed_df.filter(
        ~might_match
    ).select(*facts.columns)
