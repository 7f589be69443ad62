"""Test that prefix doubling finds the same repeated byte spans as brute-force substring counting."""

import tracemalloc
from collections import Counter
from hashlib import sha256
from itertools import groupby
from random import Random

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    generate_text,
    load_texts,
    with_conflicting_columns,
)
from tests.support import settings, collect_sorted_tuples
from wardlens.llm import queries, rank_runs, repeats
from wardlens.llm.repeats import with_kept_bytes, with_repeated_spans, remove_spans


def brute_force_spans(texts, width):
    texts = [(text or "").encode() for text in texts]
    start_ranges = [range(len(text) - width + 1) for text in texts]
    counts = Counter(
        hash(text[i : i + width])
        for text, starts in zip(texts, start_ranges)
        for i in starts
    )
    result = []
    for text, starts in zip(texts, start_ranges):
        covered = bytearray(len(text))
        for i in starts:
            if counts[hash(text[i : i + width])] > 1:
                covered[i : i + width] = b"\1" * width
        runs = [
            list(run)
            for is_covered, run in groupby(range(len(text)), covered.__getitem__)
            if is_covered
        ]
        result.append([(run[0], run[-1] + 1) for run in runs])
    return result


def collect_spans(docs, *lengths):
    rows = collect_sorted_tuples(with_repeated_spans(docs, *lengths), "doc_id", "spans")
    return [[tuple(span) for span in spans] for _, spans in rows]


def make_overlapping_texts(seed, alphabet, n_texts):
    """Build texts from overlapping slices of a few sources, so that repeats nest and overlap."""
    rng = Random(seed)
    sources = ["".join(rng.choices(alphabet, k=700)) for _ in range(4)]

    def make_fragment():
        start = rng.randrange(700)
        suffix = "".join(rng.choices(alphabet, k=rng.randrange(30)))
        return rng.choice(sources)[start : start + rng.randrange(90)] + suffix

    return [
        "".join(make_fragment() for _ in range(rng.randrange(4)))
        for _ in range(n_texts)
    ]


@pytest.mark.parametrize(
    "alphabet, min_length, seed_length",
    [("ab", 21, 3), ("abcdefgé語", 40, 16), ("abc", 2, 64)],
)
def test_spans_match_brute_force(spark, alphabet, min_length, seed_length):
    texts = make_overlapping_texts(min_length, alphabet, 60)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        actual = collect_spans(documents(spark, texts), min_length, seed_length)
    assert actual == brute_force_spans(texts, min_length)


def test_finds_all_spans_with_skewed_anchors_and_many_partitions(spark, monkeypatch):
    monkeypatch.setattr(rank_runs, "ANCHOR_ROWS", 2)
    passage = generate_text(0, 12)
    texts = [
        f"{generate_text(i, 9)} {passage[i % 7 :]} {generate_text(-i % 50, 9)}"
        for i in range(1, 80)
    ]
    small_batch_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "5",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, small_batch_conf):
        assert collect_spans(documents(spark, texts), 60, 30) == brute_force_spans(
            texts, 60
        )


def test_shared_text_of_skewed_anchor_stays_one_run_in_every_task():
    def compute_runs(text):
        row = {"anchor": 1, "digest": 0, "salts": [0], "text": text}
        row["earliest"] = {"position": 100, "text": b"1abcdefgh"}
        (batch,) = rank_runs.name_seeds([pa.RecordBatch.from_pylist([row])], width=4)
        return [tuple(run.values()) for run in batch["runs"][0].as_py()]

    assert compute_runs(b"1abcdefgh") == [(0, 6, 100)]
    (_, _, prefix_rank), shared_run = compute_runs(b"2abcdefgh")
    assert shared_run == (1, 5, 101)
    assert compute_runs(b"2abcde") == [(0, 1, prefix_rank), (1, 2, 101)]
    assert compute_runs(b"3abcde")[0][2] != prefix_rank


@pytest.mark.parametrize("rank", [rank_runs.rank_seeds, rank_runs.name_seeds])
def test_seed_ranking_uses_bounded_memory_on_large_batch(rank):
    texts = [Random(n // 2).randbytes(127) for n in range(10_000)]
    common_fields = {"digest": 0, "salts": [0], "copies": 1}
    rows = [
        {"anchor": n // 2, "position": 128 * n, "text": text, **common_fields}
        | {"earliest": {"position": 256 * (n // 2), "text": text}}
        for n, text in enumerate(texts)
    ]
    batch = pa.RecordBatch.from_pylist(rows)
    tracemalloc.start()
    try:
        ranked = pa.Table.from_batches(rank([batch], width=64))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    expected_runs = [
        [{"offset": 0, "length": 64, "rank": row["earliest"]["position"]}]
        for row in rows
    ]
    assert ranked["runs"].to_pylist() == expected_runs
    assert peak_bytes < 16 << 20


def test_arrow_batch_size_is_limited_for_long_texts(spark, monkeypatch):
    original_fn = rank_runs.stretches
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"

    def check_batch_sizes(batches, width):
        for batch in batches:
            if batch.nbytes > 3 << 20:
                raise MemoryError(f"A batch has {batch.nbytes} bytes")
            yield from original_fn([batch], width)

    monkeypatch.setattr(rank_runs, "stretches", check_batch_sizes)
    texts = [Random(n).randbytes(50_000).hex() for n in range(60)]
    original_value = spark.conf.get(conf_key)
    assert collect_spans(documents(spark, texts).coalesce(1)) == [[]] * 60
    assert spark.conf.get(conf_key) == original_value


@pytest.mark.parametrize("files", [1, 3])
def test_file_count_depends_on_corpus_size_not_task_count(
    spark, monkeypatch, tmp_path, files
):
    original_stage, file_counts = repeats.stage, []

    def stage_and_count_files(df):
        staged_df = original_stage(df)
        file_counts.append(len(staged_df.inputFiles()))
        return staged_df

    monkeypatch.setattr(repeats, "stage", stage_and_count_files)
    texts = [
        f"{generate_text(i, 20)} {generate_text(100 + i % 15, 90)} {generate_text(200 + i, 20)}"
        for i in range(40)
    ]
    corpus_path = tmp_path / "documents.parquet"
    result_path = tmp_path / "result"
    documents(spark, texts).repartition(8).write.parquet(str(corpus_path))
    corpus_bytes = sum(file.stat().st_size for file in corpus_path.glob("*.parquet"))
    many_tasks_conf = {
        "spark.wardlens.fileBytes": str(corpus_bytes // files + 1),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, many_tasks_conf):
        conf_before = spark.conf.getAll
        queries.repeated_passages(spark, str(tmp_path)).write.parquet(str(result_path))
        conf_after = spark.conf.getAll
    assert max(file_counts) == len(list(result_path.glob("*.parquet"))) == files
    assert conf_after == conf_before
    assert collect_sorted_tuples(
        spark.read.parquet(str(result_path)), "doc_id", "n_removed"
    ) == [
        (doc_id, sum(end - start for start, end in spans))
        for doc_id, spans in enumerate(brute_force_spans(texts, 400))
    ]


def test_periodic_text_matches_brute_force(spark):
    patterns = ["x", "ab", "buy now, ", generate_text(1, 5)]
    texts = [
        f"{generate_text(size, 4)}{(pattern * size)[size % 3 : size]}{generate_text(-size, 4)}"
        for pattern in patterns
        for size in (39, 41, 44, 52, 300)
    ]
    assert collect_spans(documents(spark, texts), 40, 10) == brute_force_spans(
        texts, 40
    )


def test_pair_ranks_emits_one_row_for_periodic_text_and_drops_short_series():
    def get_paired_positions(n_periods):
        run = pa.record_batch(
            {"offset": [0], "length": [9], "rank": [0]}
        ).to_struct_array()
        positions = list(range(0, 9 * n_periods, 9))
        runs = pa.ListArray.from_arrays([0, 1], run)
        batch = pa.record_batch({"region": [0], "positions": [positions], "runs": runs})
        (pairs,) = rank_runs.pair_ranks([batch], offset=18, min_series=40)
        return pairs["positions"].to_pylist()

    assert get_paired_positions(1000) == [list(range(0, 9 * 998, 9))]
    assert get_paired_positions(4) == []


def test_length_threshold_document_boundaries_and_edge_cases(spark):
    at_threshold, below_threshold, split_text, duplicate_text = (
        ascii(generate_text(i, 200))[1:] for i in range(4)
    )
    long_text = generate_text(9, 150_000)
    rows = [
        (None, "1" + at_threshold[:400]),
        (1, None),
        (2, ""),
        (3, f"2{at_threshold[:400]}3{below_threshold[:399]}4"),
        (4, f"5{below_threshold[:399]}6{split_text[:250]}"),
        (5, split_text[250:500]),
        (6, split_text[:500]),
        (7, "z" * 400),
        (8, "y" * 401),
        (9, duplicate_text[:450]),
        (9, duplicate_text[:450]),
        (10, long_text + "#" + long_text[1000:2000]),
    ]
    actual = collect_spans(with_conflicting_columns(documents(spark, rows)))
    assert actual[:9] == [[(1, 401)], [], [], [(1, 401)], [], [], [], [], [(0, 401)]]
    assert actual[9:11] == [[(0, 450)]] * 2
    assert actual[11] == brute_force_spans([rows[-1][1]], 400)[0]


def test_partial_utf8_character_is_kept_in_bytes_and_dropped_from_text(spark):
    spans_df = with_repeated_spans(
        documents(spark, ["1abcdefé2", "3abcdefè4"]), min_length=6
    )
    assert collect_sorted_tuples(with_kept_bytes(spans_df), "kept") == [
        (b"1\xa92",),
        (b"3\xa84",),
    ]
    assert collect_sorted_tuples(remove_spans(spans_df), "text") == [("12",), ("34",)]


def test_empty_corpus(spark):
    assert collect_spans(documents(spark, [])) == []


def test_repeated_passages_query_matches_brute_force(spark, data_dir):
    texts, expected = load_texts(data_dir), []
    for (doc_id, text), spans in zip(
        texts.items(), brute_force_spans(texts.values(), 400)
    ):
        kept_bytes = bytearray(text.encode())
        for start, end in reversed(spans):
            del kept_bytes[start:end]
        size = len(text.encode())
        expected.append(
            (
                doc_id,
                size,
                size - len(kept_bytes),
                len(spans),
                sha256(kept_bytes).hexdigest(),
            )
        )
    assert collect_sorted_tuples(queries.repeated_passages(spark, data_dir)) == sorted(
        expected
    )
