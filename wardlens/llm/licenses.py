"""Detect licence names and notices in documents, including modified notices.

All templates are indexed in a single word-level suffix automaton. Streaming a text through it
gives the longest template match ending at each word. Long matches that appear in the same order in
the text and a template are chained, and a chain with enough template coverage becomes a finding.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wardlens.llm import arrays
from wardlens.llm.documents import with_text_metrics
from wardlens.llm.license_templates import TEMPLATES, Template
from wardlens.llm.suffix_automaton import SuffixAutomaton

# Maps each byte to its lowercase form, or to a space if it is a word delimiter.
_BYTE_NORMALIZATION_TABLE = np.frombuffer(
    re.sub(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]", b" ", bytes(range(256)).lower()),
    dtype=np.uint8,
)
_SCHEMA = """
    n_words bigint,
    findings array<struct<
        label: string, kind: string, start: bigint, end: bigint, coverage: double,
        spans: array<struct<start: bigint, template_start: bigint, length: bigint>>
    >>
"""


class Match(NamedTuple):
    """A contiguous sequence of words shared by a text and a template."""

    start: int
    template_start: int
    length: int


class Finding(NamedTuple):
    """A licence detected in word range [start, end), with its matched ``spans`` and coverage."""

    label: str
    kind: str
    start: int
    end: int
    coverage: float
    spans: list[Match]


class LicenseScanner:
    """Match texts against licence templates using configurable thresholds.

    A match needs at least ``min_match`` words. Between two matches, a chain may skip up to
    ``max_gap`` words in both the text and the template, and it must cover at least ``min_coverage``
    of the template. Templates of up to ``min_match`` words are treated as licence names: they must
    match in full, and every occurrence is reported.
    """

    def __init__(
        self,
        templates: Sequence[Template] = TEMPLATES,
        min_match: int = 5,
        max_gap: int = 25,
        min_coverage: float = 0.5,
    ):
        self._templates = templates
        self._min_match = min_match
        self._max_gap = max_gap
        self._min_coverage = min_coverage
        words, template_ids = _tokenize(
            pa.array([template.text for template in templates], pa.string())
        )
        sizes = np.bincount(template_ids, minlength=len(templates))
        encoded = pc.dictionary_encode(words)
        if not len(sizes) or min(sizes.min(), min_match) < 2:
            raise ValueError(
                "Templates are needed, and they and min_match must have two words"
            )
        tokens = encoded.indices.to_pylist()
        sequences = [
            tokens[start:end]
            for start, end in pairwise(arrays.lengths_to_offsets(sizes))
        ]
        self._vocabulary = encoded.dictionary
        self._sizes = sizes.tolist()
        self._shortest = min(min_match, *self._sizes)
        self._automaton = SuffixAutomaton(sequences)
        self._pairs = np.unique(
            [a << 32 | b for seq in sequences for a, b in pairwise(seq)]
        )
        self._name_openings = [
            seq[0] << 32 | seq[1] for seq in sequences if len(seq) < min_match
        ]

    def scan(self, texts: pa.Array) -> tuple[np.ndarray, list[list[Finding]]]:
        """Return each text's word count and its findings, sorted by position."""
        words, text_ids = _tokenize(texts)
        n_words = np.bincount(text_ids, minlength=len(texts))
        word_offsets = arrays.lengths_to_offsets(n_words).tolist()
        tokens = (
            pc.index_in(words, self._vocabulary)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        matches = defaultdict(lambda: defaultdict(dict))
        for start, stop in self._stretches(tokens, text_ids):
            text_id, automaton = int(text_ids[start]), self._automaton
            statistics = automaton.matching_statistics(tokens[start:stop].tolist())
            for end, longest in enumerate(
                statistics, start - word_offsets[text_id] + 1
            ):
                for template_id, template_end, length in automaton.occurrences(
                    *longest, self._shortest
                ):
                    if length >= min(self._min_match, self._sizes[template_id]):
                        # Keyed by start positions, so an extended match overwrites its prefix.
                        matches[text_id][template_id][
                            end - length, template_end - length
                        ] = length
        return n_words, [
            self._findings(matches.get(text_id, {})) for text_id in range(len(texts))
        ]

    def _stretches(
        self, tokens: np.ndarray, text_ids: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Return candidate token ranges. A match cannot span a bigram that is in no template."""
        positions = np.flatnonzero(
            (tokens[:-1] >= 0) & (tokens[1:] >= 0) & (text_ids[:-1] == text_ids[1:])
        )
        bigrams = tokens[positions] << 32 | tokens[positions + 1]
        is_known = np.isin(bigrams, self._pairs)
        positions = positions[is_known]
        is_name_prefix = np.isin(bigrams[is_known], self._name_openings)
        is_first = arrays.changes(positions - np.arange(len(positions)))
        range_ids = np.cumsum(is_first) - 1
        size = np.bincount(range_ids) + 1
        is_candidate = (size >= self._min_match) | (
            np.bincount(range_ids, is_name_prefix) > 0
        )
        start = positions[is_first][is_candidate]
        return zip(start.tolist(), (start + size[is_candidate]).tolist())

    def _findings(self, matches: dict[int, dict]) -> list[Finding]:
        names, notices = [], []
        for template_id, lengths in matches.items():
            (label, kind, _), size = (
                self._templates[template_id],
                self._sizes[template_id],
            )
            template_matches = sorted(
                Match(*starts, length) for starts, length in lengths.items()
            )
            for spans in _chain_matches(template_matches, size, self._max_gap):
                coverage = sum(span.length for span in spans) / size
                if coverage >= self._min_coverage:
                    word_range = spans[0].start, spans[-1].start + spans[-1].length
                    target = notices if size > self._min_match else names
                    target.append(Finding(label, kind, *word_range, coverage, spans))
        return sorted(
            [*names, *_resolve_overlapping_notices(notices)],
            key=lambda f: (f.start, f.end, f.label),
        )


def scan_licenses(docs: DataFrame, scanner: LicenseScanner | None = None) -> DataFrame:
    """Add ``n_words`` and ``findings`` columns in a single pass, without a shuffle.

    Words are runs of digits, letters and non-ASCII characters, compared after lowercasing A-Z and
    indexed from 0. Each finding has the template's ``label`` and ``kind``, the word range
    [``start``, ``end``), the matched ``spans`` and the template ``coverage`` from 0 to 1.

    A null or empty text has no words and no findings. Every row is scanned, including duplicates.
    See ``documents`` for how other edge cases are handled.
    """
    scanner = scanner or LicenseScanner()
    return with_text_metrics(
        docs,
        _SCHEMA,
        lambda batch: dict(zip(("n_words", "findings"), scanner.scan(batch["text"]))),
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    data, offsets = arrays.byte_view(texts)
    return arrays.split_words(
        arrays.from_bytes(_BYTE_NORMALIZATION_TABLE[data], offsets, pa.string())
    )


def _chain_matches(
    matches: list[Match], template_size: int, max_gap: int
) -> Iterator[list[Match]]:
    """Yield disjoint chains from one template's sorted matches, highest coverage first."""
    scores, predecessors, trimmed_matches = [], [], []
    for idx, match in enumerate(matches):
        best = match.length, None, match
        for prev_idx in range(idx - 1, -1, -1):
            prev = matches[prev_idx]
            if match.start - prev.start > template_size + max_gap:
                break
            text_gap = match.start - prev.start - prev.length
            template_gap = match.template_start - prev.template_start - prev.length
            overlap = max(0, -text_gap, -template_gap)
            starts = match.start + overlap, match.template_start + overlap
            trimmed = Match(*starts, match.length - overlap)
            can_chain = (
                trimmed.length > 0 and max(text_gap, template_gap) + overlap <= max_gap
            )
            if can_chain and scores[prev_idx] + trimmed.length > best[0]:
                best = scores[prev_idx] + trimmed.length, prev_idx, trimmed
        for column, value in zip((scores, predecessors, trimmed_matches), best):
            column.append(value)

    visited = {None}
    for idx in sorted(range(len(matches)), key=scores.__getitem__, reverse=True):
        chain = []
        while idx not in visited:
            visited.add(idx)
            chain.append(trimmed_matches[idx])
            idx = predecessors[idx]
        if chain:
            yield chain[::-1]


def _resolve_overlapping_notices(notices: list[Finding]) -> Iterator[Finding]:
    """Resolve overlaps by highest coverage, since related licences share most of their wording."""
    claimed_positions: set[int] = set()
    for notice in sorted(
        notices, key=lambda f: (-f.coverage, f.start, len(f.spans), f.label)
    ):
        positions = {
            span.start + offset
            for span in notice.spans
            for offset in range(span.length)
        }
        if 2 * len(positions & claimed_positions) < len(positions):
            claimed_positions |= positions
            yield notice
