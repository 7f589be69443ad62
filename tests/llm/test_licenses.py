"""Test the suffix automaton against naive substring search, and detection of edited notices."""

import re
from random import Random

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    generate_text,
    load_texts,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples
from wardlens.llm import queries
from wardlens.llm.license_templates import NOTICES, Template
from wardlens.llm.licenses import LicenseScanner, scan_licenses
from wardlens.llm.suffix_automaton import SuffixAutomaton

LICENSE_LABELS_BY_NAME = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def findings(text, scanner=None):
    return (scanner or LicenseScanner()).scan(pa.array([text]))[1][0]


def common_suffix_length(left, right):
    return max(
        len(left) - pos for pos in range(len(left) + 1) if right.endswith(left[pos:])
    )


def test_matching_statistics_and_occurrences():
    rng = Random(0)
    for _ in range(150):
        *templates, text = (
            "".join(rng.choices("abc", k=rng.randint(1, 14))) for _ in range(4)
        )
        automaton = SuffixAutomaton(templates)
        for end, (state, length) in enumerate(automaton.matching_statistics(text), 1):
            matches = [
                (
                    template_index,
                    template_end,
                    common_suffix_length(text[:end], template[:template_end]),
                )
                for template_index, template in enumerate(templates)
                for template_end in range(1, len(template) + 1)
            ]
            assert length == max(match[2] for match in matches)
            expected = [match for match in matches if match[2] >= 2]
            assert sorted(automaton.occurrences(state, length, 2)) == expected


@pytest.mark.parametrize("notice", NOTICES, ids=lambda notice: notice.label)
def test_distinguishes_each_notice_from_similar_licenses(notice):
    text = f"{generate_text(1, 30)} {notice.text.upper()} {generate_text(2, 30)}"
    notice_findings = [f for f in findings(text) if f.kind == "notice"]
    assert [(f.label, f.start, f.coverage) for f in notice_findings] == [
        (notice.label, 30, 1)
    ]


def test_matches_are_chained_across_small_edits_only():
    words = [f"w{i}" for i in range(20)]
    scanner = LicenseScanner([Template("own", "notice", " ".join(words))], max_gap=3)
    (finding,) = findings(
        " ".join(["x", *words[:6], "a", "b", *words[7:14], *words[15:]]), scanner
    )
    assert finding.spans == [(1, 0, 6), (9, 7, 7), (16, 15, 5)]
    assert (finding.start, finding.end, finding.coverage) == (1, 21, 0.9)
    assert findings(" ".join([*words[:8], *"abcd", *words[8:16]]), scanner) == []
    assert findings(" ".join([*words[8:16], *words[:8]]), scanner) == []
    assert [f.start for f in findings(" ".join(words * 3), scanner)] == [0, 20, 40]


def test_edge_case_rows(spark):
    rows = [
        (None, "MIT_license, mit\nLICENSE"),
        (1, None),
        (2, ""),
        (3, "émit license, apache"),
    ]
    rows += [(4, "license cc cc-by-nc")] * 2 + [
        (5, generate_text(5, 200_000) + " cc by" * 3000)
    ]
    scanned_df = scan_licenses(with_conflicting_columns(documents(spark, rows)))
    assert collect_sorted_tuples(
        scanned_df, "doc_id", "n_words", "findings.label", "findings.start", "labels"
    ) == [
        (None, 4, ["mit", "mit"], [0, 2], "mine"),
        (1, 0, [], [], "mine"),
        (2, 0, [], [], "mine"),
        (3, 3, [], [], "mine"),
        *[(4, 5, ["cc-by", "cc-by-nc"], [2, 2], "mine")] * 2,
        (5, 206_000, ["cc-by"] * 3000, list(range(200_000, 206_000, 2)), "mine"),
    ]
    assert scan_licenses(documents(spark, [])).collect() == []


def test_license_mentions_query_matches_brute_force(spark, data_dir):
    texts = load_texts(data_dir)
    rows = queries.license_mentions(spark, data_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        lowercased = texts[row.doc_id].encode().lower().decode()
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
        mentions = {
            pos: LICENSE_LABELS_BY_NAME[phrase]
            for pos in range(len(words))
            for size in (2, 4)
            if (phrase := " ".join(words[pos : pos + size])) in LICENSE_LABELS_BY_NAME
        }
        position_range = (min(mentions, default=None), max(mentions, default=None))
        labels = set(mentions.values())
        assert row[1:6] == (
            len(words),
            len(mentions),
            *position_range,
            ",".join(sorted(labels)),
        )
        assert labels <= set(row.labels.split(",")) and bool(labels) <= row.score <= 1
