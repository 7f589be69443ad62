"""Test that sampled segmentations are distinct, lossless and match the enumerated distribution."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import explode
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    documents,
    generate_text,
    load_texts,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples
from wardlens.llm import queries
from wardlens.llm.lattice import Vocabulary
from wardlens.llm.segmentation import sample_segmentations, with_decoded_text
from wardlens.llm.tokenizing import vocabulary_path
from wardlens.sources.tables import local_table


@pytest.fixture(scope="module")
def model_file():
    return str(vocabulary_path(queries.SENTENCEPIECE_MODEL))


def enumerate_segmentations(model_file, text, alpha):
    """Return the probability of each segmentation. Every character must be a vocabulary piece."""
    model = SentencePieceProcessor(model_file=model_file)
    scores = Vocabulary(model_file).scores

    def enumerate_paths(suffix):
        prefixes = (
            (end, model.piece_to_id(suffix[:end])) for end in range(1, len(suffix) + 1)
        )
        return (
            [
                (i, *tail)
                for end, i in prefixes
                if i
                for tail in enumerate_paths(suffix[end:])
            ]
            if suffix
            else [()]
        )

    paths = enumerate_paths("▁" + text.replace(" ", "▁"))
    weights = {path: math.exp(alpha * scores[list(path)].sum()) for path in paths}
    return {path: weight / sum(weights.values()) for path, weight in weights.items()}


def test_returns_all_segmentations_when_k_exceeds_their_count(spark, model_file):
    expected = enumerate_segmentations(model_file, "the é", 0.2)
    (row,) = sample_segmentations(
        documents(spark, ["the é"]), model_file, k=40
    ).collect()
    assert len(row.samples) == len(expected) < 40
    assert {tuple(s.ids): math.exp(s.log_prob) for s in row.samples} == pytest.approx(
        expected
    )
    assert {s.log_inclusion for s in row.samples} == {0}


def test_samples_without_replacement_with_unbiased_estimates(spark, model_file):
    probs = enumerate_segmentations(model_file, "to the", 0.15)
    n = 20_000
    docs = spark.range(n).selectExpr("id AS doc_id", "'to the' AS text")
    first_freqs = Counter()
    second_freqs = Counter()
    estimates = Counter()
    for samples in (
        sample_segmentations(docs, model_file, 4, 0.15).toArrow()["samples"].to_pylist()
    ):
        paths = [tuple(sample["ids"]) for sample in samples]
        assert len(set(paths)) == 4
        first_freqs[paths[0]] += 1 / n
        second_freqs[paths[1]] += 1 / n
        for path, sample in zip(paths, samples):
            estimates[path] += (
                math.exp(sample["log_prob"] - sample["log_inclusion"]) / n
            )
    for path, prob in probs.items():
        second_prob = sum(
            p * prob / (1 - p) for other, p in probs.items() if other != path
        )
        observed = first_freqs[path], second_freqs[path], estimates[path]
        assert observed == pytest.approx((prob, second_prob, prob), abs=0.01)


def test_samples_depend_on_row_key_and_seed_not_partitioning(spark, model_file):
    docs = documents(spark, [generate_text(i % 10, 200) for i in range(30)])

    def collect_samples(docs, seed=0):
        return collect_sorted_tuples(
            sample_segmentations(docs, model_file, seed=seed), "doc_id", "samples"
        )

    baseline = collect_samples(docs.coalesce(1))
    assert (
        baseline
        == collect_samples(docs.repartition(7))
        != collect_samples(docs, seed=1)
    )
    assert baseline[0][1] != baseline[10][1]


def test_edge_case_rows_decode_losslessly(spark, model_file):
    rows = [
        (None, "  two  spaces \t\n"),
        (1, None),
        (2, ""),
        (3, "signs ▁ ﬁ \x00 🫠 語 <s>"),
    ]
    rows += [
        (4, "a" * 3000),
        (5, "twice"),
        (5, "twice"),
        (6, generate_text(6, 150_000)),
    ]
    sampled_df = sample_segmentations(
        with_conflicting_columns(documents(spark, rows)), model_file
    )
    exploded_df = sampled_df.select(
        "doc_id", "is_lossless", "score", explode("samples.ids").alias("ids")
    )
    assert collect_sorted_tuples(
        with_decoded_text(exploded_df, model_file).drop("ids")
    ) == [
        (i, True, "mine", text or "")
        for i, text in rows
        for _ in range(3 if text else 1)
    ]


@pytest.mark.parametrize("texts", [[], [None]])
def test_corpus_without_text(spark, model_file, texts):
    sampled_df = sample_segmentations(documents(spark, texts), model_file)
    assert collect_sorted_tuples(sampled_df, "samples") == [([([], 0, 0)],)] * len(
        texts
    )


def test_decoding_matches_sentencepiece(spark, model_file):
    model = SentencePieceProcessor(model_file=model_file)
    ids = [1, *model.encode(" Grüße\n🫠"), 2]
    rows = [(0, ids), (1, None), (2, [None, *ids]), (3, [model.piece_to_id("<0xFF>")])]
    decoded_df = with_decoded_text(
        local_table(spark, rows, "n int, ids array<int>"), model_file
    )
    expected = [model.decode(ids), "", " Grüße\n🫠", "\ufffd"]
    assert collect_sorted_tuples(decoded_df, "n", "text") == list(enumerate(expected))


def test_sampled_segmentations_query_returns_distinct_lossless_samples(
    spark, data_dir, model_file
):
    model = SentencePieceProcessor(model_file=model_file)
    texts = load_texts(data_dir)
    rows = queries.sampled_segmentations(spark, data_dir).toArrow().to_pylist()
    assert {row["doc_id"] for row in rows} == texts.keys()
    assert len({(row["doc_id"], tuple(row["ids"])) for row in rows}) == len(rows)
    assert all(model.decode(row["ids"]) == texts[row["doc_id"]] for row in rows)
