"""Test weighted SimHash fingerprints and block-table search against brute-force references."""

import re
from collections import Counter
from itertools import combinations
from random import Random

import pytest
import xxhash

from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import collect_sorted_tuples
from wardlens.llm.fingerprints import (
    find_near_duplicate_pairs,
    fingerprint_documents,
    with_near_duplicate_stats,
)
from wardlens.sources.tables import local_table

FINGERPRINTS_SCHEMA = "doc_id bigint, fingerprint bigint"


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def fingerprint(text):
    votes = [0] * 64
    for word, count in Counter(
        re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    ).items():
        word_hash = xxhash.xxh64_intdigest(word.encode(), 42)
        weight = min(len(word), 12) * min(count, 3)
        votes = [
            vote + (weight if word_hash >> bit & 1 else -weight)
            for bit, vote in enumerate(votes)
        ]
    return to_signed_int64(sum(1 << bit for bit, vote in enumerate(votes) if vote > 0))


def test_edge_case_rows_match_reference_simhash(spark):
    rows = [
        (None, "No id"),
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "ab CD"),
        (5, "É é é " + "x" * 30),
    ]
    rows += [(6, generate_text(6, 100_000)), (7, "twice")]
    docs = with_conflicting_columns(documents(spark, [*rows, (7, "twice")]))
    expected = [(i, "mine", "mine", fingerprint(text)) for i, text in rows]
    assert (
        collect_sorted_tuples(fingerprint_documents(docs, "hash", "kept")) == expected
    )


@pytest.mark.parametrize("radius, blocks, tile_rows", [(3, 6, 256), (5, 7, 4)])
def test_search_matches_brute_force(spark, radius, blocks, tile_rows):
    rng = Random(radius)
    centres = [rng.getrandbits(64) for _ in range(3)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        for _ in range(120)
    )
    rows = list(
        enumerate(to_signed_int64(rng.choice(centres) ^ mask) for mask in flip_masks)
    )
    fingerprints_df = local_table(spark, rows, FINGERPRINTS_SCHEMA)

    pairs = combinations(sorted({bits for _, bits in rows}), 2)
    expected = [(*pair, distance(*pair)) for pair in pairs if distance(*pair) <= radius]
    assert (
        collect_sorted_tuples(
            find_near_duplicate_pairs(fingerprints_df, radius, blocks, tile_rows)
        )
        == expected
    )

    neighbour_ids = [
        [i for i, other in rows if distance(bits, other) <= radius] for _, bits in rows
    ]
    stats_df = with_near_duplicate_stats(fingerprints_df, radius, blocks, tile_rows)
    assert collect_sorted_tuples(stats_df) == [
        (*row, len(ids) - 1, ids[0]) for row, ids in zip(rows, neighbour_ids)
    ]


def test_search_with_nulls_and_duplicate_rows(spark):
    rows = [
        (None, 0, "a", "b"),
        (1, None, "a", "b"),
        (2, 1, "a", "b"),
        (2, 1, "a", "b"),
    ]
    stats_df = with_near_duplicate_stats(
        local_table(spark, rows, f"{FINGERPRINTS_SCHEMA}, salt string, n_close string")
    )
    expected = [
        (None, 0, "a", 2, 2),
        (1, None, "a", None, None),
        *[(2, 1, "a", 2, 2)] * 2,
    ]
    assert collect_sorted_tuples(stats_df) == expected


def test_empty_corpus(spark):
    assert (
        with_near_duplicate_stats(fingerprint_documents(documents(spark, []))).collect()
        == []
    )
