"""Test that quality counts are exact and that Jensen-Shannon distances separate junk from prose."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import (
    FUNCTION_WORDS,
    documents,
    generate_text,
    load_texts,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples
from wardlens.llm import queries
from wardlens.llm.divergence import (
    QualityRules,
    apply_quality_rules,
    fit_language_profiles,
    jensen_shannon_distance,
)
from wardlens.llm.documents import read_table

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text):
    split_words, text = re.compile(r"[^\x20\x09-\x0D]+").findall, text or ""
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        pos + i
        for pos, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for i in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


@pytest.fixture(scope="module")
def references(spark):
    english_df = documents(spark, [generate_text(i, 2000) for i in range(5)])
    return fit_language_profiles(
        english_df.union(
            documents(spark, [generate_text(9, 5000).upper()], lang="loud")
        )
    )


def test_jensen_shannon_distance_matches_known_values():
    distances = jensen_shannon_distance(
        np.array([[4, 0], [0, 9], [3, 3], [0, 0]]), np.array([7, 0])
    )
    assert distances.tolist() == pytest.approx(
        [0, 1, 0.557923, np.nan], abs=1e-6, nan_ok=True
    )


def test_profiles_count_all_words_and_characters_and_break_ties_by_word(spark):
    docs = documents(spark, ["c b a z", "z z #1É."]).union(
        documents(spark, ["x"], lang=None)
    )
    profiles = fit_language_profiles(docs, common_words=2)
    assert profiles.keys() == {"en", ""}
    assert profiles["en"].common_words == ["#1É.", "z"]
    assert profiles["en"].word_counts.tolist() == [1, 3, 3]
    assert profiles["en"].character_shares.tolist() == [250, 125, 125, 250, 125, 125, 0]
    assert fit_language_profiles(docs, max_languages=1).keys() == {"en"}


def test_each_rule_reports_its_rejection_reason(spark, references):
    # The low-quality texts are synthetic.
    clean_text = generate_text(20, 400)
    keywords = " ".join(
        word for word in clean_text.split() if word not in FUNCTION_WORDS
    )
    texts = [
        clean_text,
        generate_text(21, 49),
        "buy it now " * 30,
        clean_text.upper(),
        keywords,
        generate_text(22, 50),
    ]
    assert collect_sorted_tuples(
        apply_quality_rules(documents(spark, texts), references),
        "doc_id",
        "reason",
        "kept",
    ) == [
        (0, None, True),
        (1, "too short", False),
        (2, "repetitive", False),
        (3, "unusual characters", False),
        (4, "unusual words", False),
        (5, None, True),
    ]


def test_rejects_texts_without_common_words_at_or_above_min_length(spark, references):
    # The language and keyword lists are synthetic. 30 common words make up 24% of the language.
    rare_words = list(
        dict.fromkeys(
            w for w in generate_text(30, 600).split() if w not in FUNCTION_WORDS
        )
    )
    common_words = [rare_words.pop() for _ in range(30)]
    counts = np.array([8] * 30 + [760])
    profile = references["en"]._replace(common_words=common_words, word_counts=counts)
    sizes = (50, 100, 140)
    keyword_texts = [" ".join(rare_words[:n]) for n in sizes]
    normal_texts = [
        " ".join(Random(n).choices(common_words, k=n // 6) + rare_words[n // 6 : n])
        for n in sizes
    ]
    result_df = apply_quality_rules(
        documents(spark, keyword_texts + normal_texts), {"en": profile}
    )
    assert collect_sorted_tuples(result_df, "doc_id", "reason") == list(
        enumerate(["unusual words"] * 3 + [None] * 3)
    )


def test_short_texts_are_exempt_from_distance_rules(spark, references):
    result_df = apply_quality_rules(
        documents(spark, [generate_text(1, 20).upper()]),
        references,
        QualityRules(min_words=5),
    )
    (row,) = result_df.collect()
    assert row.character_distance > 0.8 and row.kept


@pytest.mark.parametrize("lang", [None, "unheard of"])
def test_unknown_language_falls_back_to_nearest_profile(spark, references, lang):
    result_df = apply_quality_rules(
        documents(spark, [generate_text(1, 300), generate_text(2, 300).upper()], lang),
        references,
    )
    assert collect_sorted_tuples(
        result_df.filter("kept"), "doc_id", "reference_lang"
    ) == [(0, "en"), (1, "loud")]


def test_edge_case_rows(spark):
    rng = Random(0)
    alphabet = [
        "a",
        "b",
        "é",
        "😀",
        "#",
        "<",
        " ",
        " ",
        "\n",
        "\r",
        "\v",
        "\x1f",
        "\xa0",
    ]
    rows = [
        (None, "a b c a b c"),
        (1, None),
        (2, ""),
        *[(3, "a a")] * 2,
        (4, generate_text(4, 200_000)),
    ]
    rows += [
        (i, "".join(rng.choices(alphabet, k=rng.randrange(900)))) for i in range(5, 60)
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    result_df = apply_quality_rules(docs, fit_language_profiles(docs))
    assert collect_sorted_tuples(result_df, "doc_id", *COUNT_COLUMNS) == [
        (i, *reference_counts(text)) for i, text in rows
    ]
    blank_rows = collect_sorted_tuples(
        result_df.filter("doc_id IN (1, 2)"), "word_distance", "kept", "words"
    )
    assert blank_rows == [(None, False, "mine")] * 2


@pytest.mark.parametrize("texts", [[], [None]])
def test_corpus_without_text(spark, texts):
    docs = documents(spark, texts)
    assert collect_sorted_tuples(
        apply_quality_rules(docs, fit_language_profiles(docs)), "kept"
    ) == [(False,)] * len(texts)


def test_quality_verdicts_query_matches_reference_counts_and_labels(spark, data_dir):
    result_df = queries.quality_verdicts(spark, data_dir)
    texts = load_texts(data_dir)
    expected = [(i, *reference_counts(texts[i])) for i in sorted(texts)]
    assert collect_sorted_tuples(result_df, "doc_id", *COUNT_COLUMNS) == expected
    labels = read_table(spark, data_dir, "labels")
    labelled_df = result_df.filter("NOT base_failed").join(labels, "doc_id")
    confusion_matrix = Counter(collect_sorted_tuples(labelled_df, "quality", "kept"))
    assert confusion_matrix[1, False] < 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.1 * confusion_matrix[0, False]
