"""Test that token ids match the reference tokenizer and that bin completion packs optimally."""

import zlib
from collections import Counter, defaultdict
from itertools import chain
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    documents,
    generate_text,
    load_texts,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples
from wardlens.llm import queries, tokenizing
from wardlens.llm.bin_completion import best_fit_decreasing, pack_bins, lower_bound
from wardlens.llm.packing import assemble_sequences, pack
from wardlens.llm.tokenizing import tokenize_to_pieces, vocabulary_path
from wardlens.sources.tables import local_table


def solve_optimal_packing(sizes, capacity):
    """Return the minimum bin count, using a DP over subsets on (bin count, last bin's fill)."""

    def add_item(n_bins, fill, size):
        return (n_bins, fill + size) if fill + size <= capacity else (n_bins + 1, size)

    best = [(1, 0)]
    for subset in range(1, 1 << len(sizes)):
        members = (i for i in range(len(sizes)) if subset >> i & 1)
        best.append(min(add_item(*best[subset ^ 1 << i], sizes[i]) for i in members))
    return best[-1][0]


def reference_token_pieces(rows, vocabulary):
    tokenizer = Tokenizer.from_file(str(vocabulary_path(vocabulary)))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), 2048)):
            piece_ids = ids[start : start + 2048]
            yield doc_id, piece, start, len(piece_ids), piece_ids.tobytes()


def count_sequences(packed_df, capacity):
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_tuples(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    assert all(end <= capacity for end in end_offsets.values())
    return len(end_offsets)


def test_small_cases_are_optimal():
    rng, n_improved = Random(0), 0
    for _ in range(400):
        min_size, max_size = rng.choice([(1, 30), (5, 16), (7, 13)])
        sizes = [rng.randint(min_size, max_size) for _ in range(rng.randint(1, 11))]
        bins = pack_bins(sizes, 30, max_steps=10**6)
        assert Counter(chain(*bins)) == Counter(sizes) and max(map(sum, bins)) <= 30
        assert lower_bound(sizes, 30) <= len(bins) == solve_optimal_packing(sizes, 30)
        n_improved += len(bins) < len(best_fit_decreasing(sizes, 30))
    assert n_improved > 5


def test_falls_back_to_best_fit_when_max_steps_is_zero():
    sizes = [5, 5, 4, 4, 3, 3]
    assert len(pack_bins(sizes, 12, max_steps=0)) == 3
    assert pack_bins(sizes, 12, max_steps=100) == [(5, 4, 3), (5, 4, 3)]
    assert pack_bins([], 12, max_steps=100) == []


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_rows(spark, vocabulary):
    edge_case_text = "It's  ΟΔΟΣ İ é ́x a b c\x1fd\x0be <|endoftext|>x 's 12\x00😀\r\n"
    rows = [
        (None, edge_case_text),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, generate_text(4, 100_000)),
    ]
    rows += [(5, "a " * 2047), (6, "a " * 2048)]
    docs = with_conflicting_columns(documents(spark, rows))
    packed_df = pack(tokenize_to_pieces(docs, vocabulary_path(vocabulary)))
    expected = list(reference_token_pieces(rows, vocabulary))
    assert (
        collect_sorted_tuples(packed_df, "doc_id", "piece", "start", "length", "ids")
        == expected
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == count_sequences(packed_df, 2048)
    for row in packed_df.collect():
        assert sequences[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)


def test_caching_encoder_matches_reference_tokenizer(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 5000)
    path = vocabulary_path(queries.PACKING_VOCABULARY)
    rng = Random(3)
    encoder = tokenizing.CachingEncoder(path.read_text("utf-8"))
    tokenizer = Tokenizer.from_file(str(path))
    alphabet = [
        *"aAbsStéÉßЯİΣ語'',.!=<1_   \n\xa0\u0301\u0338",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    for _ in range(20):
        texts = [
            "".join(rng.choices(alphabet, k=rng.randrange(300))) for _ in range(20)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_sharded_packing_assigns_every_row_exactly_once(spark):
    rng = Random(2)
    rows = [(i, rng.randint(1, 100), "mine") for i in range(3000)]
    pieces = local_table(spark, rows, "item int, length int, offset string")
    packed_df = pack(pieces, capacity=100, shard_rows=1000)
    assert collect_sorted_tuples(packed_df, "item", "length") == [
        row[:2] for row in rows
    ]
    assert count_sequences(packed_df, 100) < 1.03 * lower_bound(
        (row[1] for row in rows), 100
    )


@pytest.mark.parametrize("length", [None, 0, 2049])
def test_rejects_invalid_lengths(spark, length):
    with pytest.raises(ValueError, match="1 rows"):
        pack(local_table(spark, [(length,), (5,)], "length int"))


def test_empty_corpus(spark):
    pieces = tokenize_to_pieces(
        documents(spark, []), vocabulary_path(queries.PACKING_VOCABULARY)
    )
    assert pack(pieces).collect() == []


def test_packed_pieces_query_matches_reference(spark, data_dir):
    pieces = sorted(
        reference_token_pieces(load_texts(data_dir).items(), queries.PACKING_VOCABULARY)
    )
    packed_df = queries.packed_pieces(spark, data_dir)
    expected = [(*piece[:4], zlib.crc32(piece[4])) for piece in pieces]
    assert (
        collect_sorted_tuples(
            packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
        )
        == expected
    )
    best_fit_bins = best_fit_decreasing((piece[3] for piece in pieces), 2048)
    assert count_sequences(packed_df, 2048) <= len(best_fit_bins)
