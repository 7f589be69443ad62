"""Test that covering LSH finds the same connected components as an all-pairs comparison."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    documents,
    generate_text,
    load_texts,
    with_conflicting_columns,
)
from tests.support import settings, collect_sorted_tuples
from wardlens.llm import queries
from wardlens.llm.covering import (
    covering_masks,
    drop_near_duplicates,
    cluster_near_duplicates,
)

ONE_TILE_PER_BATCH = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_components(fingerprints):
    component_ids = {}
    for root in sorted(fingerprints):
        queue = [] if root in component_ids else [root]
        component_ids.setdefault(root, root)
        for node in queue:
            for candidate in fingerprints.keys() - component_ids.keys():
                if (fingerprints[node] ^ fingerprints[candidate]).bit_count() <= 4:
                    component_ids[candidate] = root
                    queue.append(candidate)
    return component_ids


def make_near_duplicate_chain(count):
    """Generate synthetic near-duplicates, each differing from the previous one by one word."""
    rng = Random(2)
    words = generate_text(2, 400).split()
    texts = []
    for step in range(count):
        words[rng.randrange(400)] = f"edit{step}"
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("radius", range(5))
def test_masks_cover_every_bit_difference_within_radius(radius):
    bits = [1 << bit for bit in range(64)]
    uncovered = np.fromiter(map(sum, combinations(bits, radius)), np.uint64)
    for mask in covering_masks(radius):
        assert mask.bit_count() >= 32
        uncovered = uncovered[uncovered & np.uint64(mask) != 0]
    assert len(uncovered) == 0


@pytest.mark.parametrize("tile_rows", [3, 1024])
def test_clusters_of_incrementally_edited_texts_match_brute_force(spark, tile_rows):
    rng = Random(1)
    words = generate_text(1, 400).split()
    texts = []
    for step in range(150):
        words[rng.randrange(400)] = f"edit{step}"
        texts.append(" ".join(words))
    rng.shuffle(texts)
    expected = brute_force_components(dict(enumerate(map(fingerprint, texts))))
    assert 1 < len(set(expected.values())) < 50
    clusters = cluster_near_duplicates(documents(spark, texts), tile_rows=tile_rows)
    assert dict(collect_sorted_tuples(clusters, "doc_id", "component_id")) == expected


def test_transitive_clusters_span_arrow_batches(spark):
    texts = make_near_duplicate_chain(40)
    expected = brute_force_components(dict(enumerate(map(fingerprint, texts))))
    with settings(spark, ONE_TILE_PER_BATCH):
        clusters = cluster_near_duplicates(documents(spark, texts))
        assert (
            dict(collect_sorted_tuples(clusters, "doc_id", "component_id")) == expected
        )


def test_edge_case_rows(spark):
    long_text = generate_text(1, 100_000)
    rows = [
        (1, None),
        (2, " \n"),
        (3, "Two  WORDS"),
        (4, "two\twords"),
        (5, "É"),
        (6, "é"),
    ]
    rows += [
        (7, long_text),
        (8, long_text + " more"),
        (9, "twice"),
        (9, "twice"),
        (9, "same id"),
    ]
    rows += [(None, "without an id"), (10, "without an id")]
    docs = with_conflicting_columns(documents(spark, rows))
    clusters = collect_sorted_tuples(
        cluster_near_duplicates(docs), "doc_id", "component_id", "fingerprint"
    )
    assert [row[1] for row in clusters] == [None, 1, 1, 3, 3, 5, 6, 7, 7, 9, 9, None]
    assert {(i, bits % 2**64) for i, _, bits in clusters} == {
        (i, fingerprint(t)) for i, t in rows
    }
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_tuples(deduped_df, "doc_id", "doc") == [
        (i, "mine") for i in (None, 1, 3, 5, 6, 7, 9, 9)
    ]


def test_empty_corpus(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_near_duplicates_query_matches_brute_force(spark, data_dir):
    fingerprints = {
        doc_id: fingerprint(text) for doc_id, text in load_texts(data_dir).items()
    }
    component_ids = brute_force_components(fingerprints)
    expected = [
        (i, f"{fingerprints[i]:016x}", component_ids[i]) for i in sorted(fingerprints)
    ]
    assert collect_sorted_tuples(queries.near_duplicates(spark, data_dir)) == expected
