"""Near-duplicate clustering on SimHash fingerprints, with no false negatives.

Candidate pairs come from covering locality-sensitive hashing (Pagh, "Locality-sensitive Hashing
without False Negatives", 2016): its masks guarantee that any two fingerprints within the Hamming
radius collide under at least one mask.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import cycle
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode_outer,
    get,
    greatest,
    lit,
    size,
    transform,
    translate,
    xxhash64,
)

from wardlens.llm import arrays, simhash
from wardlens.llm.documents import (
    evaluate_once,
    document_key,
    stage,
    temp_column_name,
    text_or_empty,
)
from wardlens.llm.salting import join_salted, with_salt, aggregate_salted
from wardlens.operators.graphs import components_by_stars

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_COMPARISONS_PER_BATCH = 1 << 18


def covering_masks(radius: int) -> list[int]:
    """Return ``2 ** (radius + 1) - 1`` masks such that any ``radius`` bits are excluded by one.

    Each bit position is assigned a non-zero binary vector of length ``radius + 1``. Each such
    vector also defines a mask: the bits whose assigned vector is not orthogonal to it. The vectors
    of ``radius`` bits cannot span the space, so some vector is orthogonal to all of them. Each mask
    keeps about half of the bits.
    """
    if radius < 0:
        raise ValueError("The radius must not be negative")
    vectors = range(1, 2 << radius)
    bit_vectors = list(
        zip(
            range(simhash.FINGERPRINT_BITS),
            cycle(Random(0).sample(vectors, len(vectors))),
        )
    )
    return [
        sum(
            1 << bit
            for bit, bit_vector in bit_vectors
            if (bit_vector & vector).bit_count() % 2
        )
        for vector in vectors
    ]


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4, tile_rows: int = 1024
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns one row per document, with columns ``doc``, ``doc_id``, ``fingerprint``,
    ``component_id`` and ``is_first``.

    A fingerprint is the bitwise majority vote of the XXH64 hashes of all shingles, after
    lowercasing A-Z. Two documents share an edge if the Hamming distance between their fingerprints
    is at most ``radius``. Each component is identified by its first document, the one with the
    smallest ID.

    A text shorter than a shingle counts as one shingle. A text that is null or has no words gets
    fingerprint 0 and is matched like any other. Rows with the same ID and text are deduplicated.
    See ``documents`` for how other edge cases are handled.
    """
    fingerprints = with_salt(stage(_shingle_fingerprints(docs, shingle_words)), "doc")
    distinct_fingerprints = stage(aggregate_salted(fingerprints, ["fingerprint"]))
    tiles = simhash.build_collision_tiles(
        distinct_fingerprints.select("fingerprint"),
        covering_masks(radius),
        col("fingerprint"),
        tile_rows,
    )
    edges = tiles.mapInArrow(
        partial(_spanning_edges, radius=radius), "node long, neighbour long"
    )
    edges = stage(edges.distinct().withColumn("graph", lit(0)))
    # Add reverse edges: a batch's root fingerprints appear only as neighbours but need labels too.
    reverse_edges = edges.selectExpr("graph", "neighbour AS node", "node AS neighbour")
    components = components_by_stars(edges.unionByName(reverse_edges))

    fingerprint_components = distinct_fingerprints.join(
        components, col("fingerprint") == col("node"), "left"
    ).select(
        "fingerprint", "salts", coalesce("component", "fingerprint").alias("component")
    )
    members = with_salt(
        stage(join_salted(fingerprints, fingerprint_components, ["fingerprint"])), "doc"
    )
    representatives = aggregate_salted(
        members, ["component"], F.min("doc").alias("first")
    )
    return join_salted(members, representatives, ["component"]).select(
        "doc",
        "doc.doc_id",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        (col("doc") == col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep the first document of each component, also dropping exact duplicates of its row."""
    join_key = temp_column_name()
    clusters = cluster_near_duplicates(docs, shingle_words, radius)
    representatives = clusters.filter("is_first").select(col("doc").alias(join_key))
    distinct_docs = docs.withColumn(join_key, document_key()).dropDuplicates([join_key])
    return distinct_docs.join(representatives, join_key).drop(join_key)


def _shingle_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def hash_shingles(words: Column) -> Column:
        def hash_shingle(first_word: Column, index: Column) -> Column:
            next_words = (
                get(words, index + offset) for offset in range(1, shingle_words)
            )
            return xxhash64(concat_ws(" ", first_word, *next_words))

        num_shingles = greatest(size(words) - shingle_words + 1, lit(1))
        return transform(F.slice(words, 1, num_shingles), hash_shingle)

    words = simhash.words(
        translate(text_or_empty(), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )
    weighted_hashes = docs.select(document_key(), "text").select(
        "doc",
        explode_outer(evaluate_once(words, hash_shingles)).alias("hash"),
        lit(1).alias("weight"),
    )
    return simhash.vote(weighted_hashes, ["doc"])


def _spanning_edges(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Check Hamming distances within tiles and yield an edge from each fingerprint to its root.

    The root is the smallest fingerprint it is connected to within the batch. This preserves
    connectivity with at most one edge per fingerprint, however many pairs are within the radius.
    """
    for tiles in batches:
        left, right = (tiles[side].flatten().to_numpy() for side in ("left", "right"))
        left_sizes, right_sizes = (
            tiles[side].value_lengths().to_numpy() for side in ("left", "right")
        )
        nodes, node_ids = np.unique(np.concatenate([left, right]), return_inverse=True)
        tile_ids = arrays.parent_indices(left_sizes)
        right_offsets = arrays.lengths_to_offsets(right_sizes)
        roots = np.arange(len(nodes))
        for chunk in arrays.bounded_slices(
            right_sizes[tile_ids], _COMPARISONS_PER_BATCH
        ):
            pair_counts = right_sizes[tile_ids[chunk]]
            left_idx = chunk.start + arrays.parent_indices(pair_counts)
            right_idx = arrays.concat_ranges(
                right_offsets[tile_ids[chunk]], pair_counts
            )
            is_match = (
                np.bitwise_count((left[left_idx] ^ right[right_idx]).view(np.uint64))
                <= radius
            )
            roots = _union_roots(
                roots,
                node_ids[left_idx[is_match]],
                node_ids[len(left) + right_idx[is_match]],
            )
        is_non_root = roots != np.arange(len(nodes))
        yield pa.record_batch(
            {"node": nodes[is_non_root], "neighbour": nodes[roots[is_non_root]]}
        )


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find on the left/right pairs and return the smallest node in each node's set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
