"""Test that importance resampling filters out junk and samples in proportion to the weights."""

import math

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import collect_sorted_tuples
from wardlens.llm import queries
from wardlens.llm.documents import read_table
from wardlens.llm.importance import gumbel_top_k, hash_ngrams, importance_resample
from wardlens.sources.tables import local_table

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_ngrams_do_not_cross_document_boundaries():
    doc_indices, buckets = hash_ngrams(
        pa.array(["ab, cd", "", "cd", "ab, cd"]), 1 << 30
    )
    first, third, last = (buckets[doc_indices == i].tolist() for i in (0, 2, 3))
    assert len(set(first)) == 5 and first == last
    assert third == [first[2]]


def test_accuracy_on_held_out_labels(spark, data_dir):
    labels = read_table(spark, data_dir, "labels")
    docs = read_table(spark, data_dir, "documents")
    sampled_df = importance_resample(docs, labels.filter("doc_id % 2 = 0"))
    held_out = collect_sorted_tuples(
        sampled_df.join(labels.filter("doc_id % 2 = 1"), "doc_id"), "quality", "kept"
    )
    assert sum(quality == is_kept for quality, is_kept in held_out) > 0.98 * len(
        held_out
    )


def test_query_keeps_largest_sample_keys(spark, data_dir):
    sampled_df = queries.importance_sample(spark, data_dir)
    kept_flags = [
        is_kept
        for _, is_kept in collect_sorted_tuples(sampled_df, "sample_key", "kept")
    ]
    assert (
        kept_flags == sorted(kept_flags)
        and 0.7 < sum(kept_flags) / len(kept_flags) < 0.95
    )


def test_keeps_clean_documents_when_labels_are_mostly_negative(spark):
    # The low-quality texts are synthetic.
    texts = [generate_text(i, 2000) for i in range(20)]
    texts[:4] = ["### ".join(text.upper().split()) for text in texts[:4]]
    labels = local_table(spark, [(i, int(i >= 4)) for i in range(7)], LABELS_SCHEMA)
    sampled_df = importance_resample(documents(spark, texts), labels)
    assert collect_sorted_tuples(sampled_df, "doc_id", "kept") == [
        (i, i >= 4) for i in range(20)
    ]


def test_sampling_follows_weights_and_is_independent_of_partitioning(spark):
    def sample_doc_ids(num_partitions, seed):
        docs = spark.range(0, 40_000, 1, num_partitions).selectExpr(
            "id AS doc_id", "'' AS text"
        )
        weighted_df = docs.withColumn("log_weight", col("doc_id") % 2 * math.log(3))
        return {
            row.doc_id
            for row in gumbel_top_k(weighted_df, 2000, seed).filter("kept").collect()
        }

    sample = sample_doc_ids(2, seed=0)
    assert len(sample) == 2000
    assert sum(doc_id % 2 for doc_id in sample) / 2000 == pytest.approx(0.745, abs=0.03)
    assert sample == sample_doc_ids(7, seed=0) != sample_doc_ids(7, seed=1)


def test_edge_case_rows(spark):
    # The low-quality text is synthetic.
    junk_text = "!!! ".join(generate_text(0, 300).upper().split())
    rows = [(i, generate_text(i, 3000)) for i in range(1, 5)]
    rows += [
        (None, generate_text(5, 300)),
        (5, junk_text),
        (5, junk_text),
        (6, None),
        (7, " "),
    ]
    rows += [(8, generate_text(8, 100_000))]
    label_rows = [(1, 1), (2, 1), (8, 1), (5, 0), (3, None), (None, 0)]
    docs = with_conflicting_columns(documents(spark, rows, lang=None))
    sampled_df = importance_resample(
        docs, local_table(spark, label_rows, LABELS_SCHEMA)
    )
    assert collect_sorted_tuples(sampled_df, "doc_id", "kept", "weight") == [
        (i, i not in (5, 6, 7), "mine") for i in (None, 1, 2, 3, 4, 5, 5, 6, 7, 8)
    ]


def test_empty_labels_and_empty_corpus(spark):
    labels = local_table(spark, [], LABELS_SCHEMA)
    sampled_df = importance_resample(documents(spark, ["same", "same", ""]), labels)
    assert collect_sorted_tuples(sampled_df, "doc_id", "kept") == [
        (0, True),
        (1, True),
        (2, False),
    ]
    assert importance_resample(documents(spark, []), labels).collect() == []
