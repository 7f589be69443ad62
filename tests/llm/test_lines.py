"""Test line deduplication by deletion-neighbourhood join against an all-pairs comparison."""

from random import Random

import pytest

import corpus_pipeline
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import collect_sorted_tuples
from wardlens.llm import queries
from wardlens.llm.lines import drop_repeated_lines


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def brute_force_line_dedup(texts, max_edits, min_length):
    def is_near_duplicate(line, other):
        max_distance = max_edits if min(len(line), len(other)) >= min_length else 0
        return (
            abs(len(line) - len(other)) <= max_distance
            and edit_distance(line, other) <= max_distance
        )

    seen_lines, result = set(), []
    for text in texts:
        kept_lines = []
        for line in text.split("\n"):
            if not line.strip() or not any(
                is_near_duplicate(line, other) for other in seen_lines
            ):
                kept_lines.append(line)
            if line.strip():
                seen_lines.add(line)
        result.append("\n".join(kept_lines))
    return result


@pytest.mark.parametrize("max_edits, min_length", [(0, 10), (1, 10), (1, 1), (2, 6)])
def test_matches_brute_force(spark, max_edits, min_length):
    rng, alphabet = Random(max_edits), "abcé😀 "
    base_lines = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 18))) for _ in range(14)
    ]

    def generate_line():
        line = rng.choice(base_lines)
        for _ in range(rng.randrange(5)):
            pos = rng.randint(0, len(line))
            line = (
                line[:pos]
                + rng.choice(["", "", *alphabet])
                + line[pos + rng.randrange(2) :]
            )
        return line

    texts = ["\n".join(generate_line() for _ in range(5)) for _ in range(50)]
    deduped_df = drop_repeated_lines(documents(spark, texts), max_edits, min_length)
    expected = brute_force_line_dedup(texts, max_edits, min_length)
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == list(
        enumerate(expected)
    )


def test_verifies_edit_distance_and_matches_against_removed_lines(spark):
    transposed = ["the first line", "the frist line"]
    chain = ["page number 100", "page number 101", "page number 111"]
    deduped_df = drop_repeated_lines(
        documents(spark, ["\n".join(transposed), "\n".join(chain)])
    )
    assert collect_sorted_tuples(deduped_df, "doc_id", "removed_lines") == [
        (0, []),
        (1, [1, 2]),
    ]


def test_query_and_pipeline_stage_remove_near_duplicates_of_any_length(spark, tmp_path):
    texts = ["Page 1\nRead more\na", "Page 2\nRead more!\nb\n\nown line"]
    expected = [(0, texts[0]), (1, "\nown line")]
    docs = documents(spark, texts)
    input_dir = str(tmp_path)
    docs.write.parquet(f"{input_dir}/documents.parquet")
    deduped_df = corpus_pipeline.drop_repeated_lines(spark, docs, input_dir)
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == expected
    assert (
        collect_sorted_tuples(
            queries.deduplicated_lines(spark, input_dir), "doc_id", "text"
        )
        == expected
    )


def test_edge_case_rows(spark):
    long_text = generate_text(1, 40_000)
    rows = [
        (None, "no id comes first"),
        (1, None),
        (2, ""),
        (3, "no id comes first!\n\n \nsent twice over\n"),
        (3, "no id comes first!\n\n \nsent twice over\n"),
        (4, long_text),
        (5, long_text[:777] + long_text[778:] + "\nown line"),
    ]
    deduped_df = drop_repeated_lines(with_conflicting_columns(documents(spark, rows)))
    assert collect_sorted_tuples(
        deduped_df, "doc_id", "text", "n_lines", "removed_lines", "line"
    ) == [
        (None, "no id comes first", 1, [], "mine"),
        (1, "", 1, [], "mine"),
        (2, "", 1, [], "mine"),
        *[(3, "\n \nsent twice over\n", 5, [0], "mine")] * 2,
        (4, long_text, 1, [], "mine"),
        (5, "own line", 2, [0], "mine"),
    ]


def test_empty_corpus(spark):
    assert drop_repeated_lines(documents(spark, [])).collect() == []
