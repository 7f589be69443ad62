"""Quality rules that compare each document's distribution with that of its language.

Two reference histograms are fitted per language from the corpus: one of character classes and one
of the most common words. A document's histograms are compared with them by Jensen-Shannon distance.
The first detects all-caps text, tables and symbol spam, and the second detects keyword lists.

A short text has a sparse word histogram, so sampling noise alone puts it far from the reference.
The combined share of all common words has much lower variance, so it is also checked, as a two-bin
histogram with the same threshold.
"""

import math
import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    percentile,
    row_number,
    try_divide,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlens.llm import arrays
from wardlens.llm.documents import stage, text_or_empty, with_text_metrics

CHARACTER_CLASSES = (
    "letter",
    "capital",
    "digit",
    "space",
    "punctuation",
    "symbol",
    "other",
)
SYMBOLS = "#*$%&|<>"

# Maps a Unicode general category, or its first letter, to a character class.
_UNICODE_CATEGORY_CLASSES = {
    "Lu": "capital",
    "L": "letter",
    "M": "letter",
    "N": "digit",
    "P": "punctuation",
}
_SPACE = CHARACTER_CLASSES.index("space")
_SYMBOL = CHARACTER_CLASSES.index("symbol")
_COUNTS_SCHEMA = (
    "lang string, character_class int, per_mille int, word string, n bigint"
)
_MAX_BUFFERED_COUNTS = 1 << 19
_DISTANCE_COLUMNS = ("character_distance", "word_distance", "common_share_distance")
_METRICS_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    n_code_points bigint, reference_lang string, character_distance double, word_distance double,
    common_share_distance double
"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to be kept.

    Distances use base-2 logarithms and range from 0 to 1. Even a true sample of the reference has
    a nonzero expected divergence, which is larger for shorter texts, so ``noise_allowance`` times
    that divergence is added to each squared threshold. A histogram check is skipped for texts
    below its minimum length.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    max_character_distance: float = 0.18
    max_word_distance: float = 0.25
    min_characters_to_judge: int = 200
    min_words_to_judge: int = 50
    noise_allowance: float = 2.0


class LanguageProfile(NamedTuple):
    """A language's median share of each character class (per mille) and its word counts.

    The last entry of ``word_counts`` is the total for all words not in ``common_words``.
    """

    character_shares: np.ndarray
    common_words: list[str]
    word_counts: np.ndarray


def fit_language_profiles(
    docs: DataFrame, common_words: int = 30, max_languages: int = 1000
) -> dict[str, LanguageProfile]:
    """Fit a reference profile for each ``lang`` from the corpus's character and word counts.

    Each class's share is the length-weighted median across documents, so low-quality outliers do
    not skew the reference. Ties in word frequency are broken lexicographically.

    A null ``lang`` is treated as the language "". To bound the result size, only the
    ``max_languages`` largest languages get a profile; other documents use the nearest profile.
    """
    schema = StructType.fromDDL(_COUNTS_SCHEMA)
    count_fn = partial(
        _count_corpus_features,
        classes=_build_character_class_table(),
        schema=to_arrow_schema(schema),
    )
    partial_counts = docs.select(text_or_empty(), _language_column()).mapInArrow(
        count_fn, schema
    )
    counts_df = stage(partial_counts.groupBy(*schema.names[:-1]).agg(_total()))
    words_df = counts_df.where("word IS NOT NULL")
    top_languages = (
        words_df.groupBy("lang")
        .agg(_total())
        .orderBy(desc("n"), "lang")
        .take(max_languages)
    )
    word_rank = row_number().over(Window.partitionBy("lang").orderBy(desc("n"), "word"))
    top_words_df = (
        words_df.withColumn("place", word_rank)
        .where(col("place") <= common_words)
        .drop("place")
    )
    by_class = counts_df.where("word IS NULL").groupBy("lang", "character_class")
    medians_df = by_class.agg(percentile("per_mille", 0.5, col("n")).alias("median"))
    profiles_df = top_words_df.unionByName(medians_df, allowMissingColumns=True)

    class_shares = defaultdict(lambda: np.zeros(len(CHARACTER_CLASSES)))
    top_word_counts = defaultdict(dict)
    for row in profiles_df.where(
        col("lang").isin([lang for lang, _ in top_languages])
    ).collect():
        if row.word is None:
            class_shares[row.lang][row.character_class] = row.median
        else:
            top_word_counts[row.lang][row.word] = row.n
    references = {}
    for lang, n_words in top_languages:
        words, counts = zip(*sorted(top_word_counts[lang].items()))
        word_counts = np.array([*counts, n_words - sum(counts)])
        references[lang] = LanguageProfile(class_shares[lang], list(words), word_counts)
    return references


def apply_quality_rules(
    docs: DataFrame,
    references: dict[str, LanguageProfile],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add text metrics, distances from the language profile and a ``kept`` flag to each document.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the
    ``SYMBOLS``, ``n_dup_lines`` the non-blank lines that duplicate an earlier one, and
    ``n_repeat_words`` the words covered by repeated trigrams. ``base_failed`` is true if the
    document is too short or too repetitive. ``reason`` names the first rule that fails.

    A document whose ``lang`` is null or has no profile is compared with the nearest profile. A null
    or empty text has zero counts and null distances, and is too short. Every row is evaluated,
    including duplicates. See ``documents`` for other edge cases.
    """
    metrics_fn = partial(
        _compute_metrics, references=references, classes=_build_character_class_table()
    )
    n_word_bins = max(
        (len(reference.word_counts) for reference in references.values()), default=1
    )

    def exceeds_threshold(
        distance_col: str, threshold: float, n_bins: int, size_col: str, min_size: int
    ) -> Column:
        expected_noise = try_divide(lit((n_bins - 1) / (8 * math.log(2))), size_col)
        max_divergence = threshold**2 + rules.noise_allowance * expected_noise
        return (col(size_col) >= min_size) & (col(distance_col) ** 2 > max_divergence)

    is_short = col("n_words") < rules.min_words
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeated_percent * col(
        "n_words"
    )
    has_unusual_characters = exceeds_threshold(
        "character_distance",
        rules.max_character_distance,
        len(CHARACTER_CLASSES),
        "n_code_points",
        rules.min_characters_to_judge,
    )
    has_unusual_words = exceeds_threshold(
        "word_distance",
        rules.max_word_distance,
        n_word_bins,
        "n_words",
        rules.min_words_to_judge,
    )
    has_unusual_common_share = exceeds_threshold(
        "common_share_distance",
        rules.max_word_distance,
        2,
        "n_words",
        rules.min_words_to_judge,
    )
    reason = (
        when(is_short, "too short")
        .when(is_repetitive, "repetitive")
        .when(has_unusual_characters, "unusual characters")
        .when(has_unusual_words | has_unusual_common_share, "unusual words")
    )
    result_cols = {
        "base_failed": is_short | is_repetitive,
        "kept": reason.isNull(),
        "reason": reason,
    }
    return with_text_metrics(
        docs, _METRICS_SCHEMA, metrics_fn, _language_column()
    ).withColumns(result_cols)


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the base-2 distance of each row of counts from the reference; NaN for all-zero rows."""

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    with np.errstate(invalid="ignore"):
        p = counts / counts.sum(axis=1, keepdims=True)
        q = reference / reference.sum()
    divergence = entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2
    return np.sqrt(divergence.clip(0, 1))


def _language_column() -> Column:
    return coalesce(col("lang"), lit("")).alias("lang")


def _total() -> Column:
    return F.sum("n").alias("n")


def _build_character_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class index."""
    categories = pc.dictionary_encode(
        pa.array(
            map(unicodedata.category, map(chr, range(sys.maxunicode + 1))), pa.string()
        )
    )
    class_ids = [
        CHARACTER_CLASSES.index(
            _UNICODE_CATEGORY_CLASSES.get(name)
            or _UNICODE_CATEGORY_CLASSES.get(name[0], "other")
        )
        for name in categories.dictionary.to_pylist()
    ]
    table = np.array(class_ids, dtype=np.uint8)[categories.indices.to_numpy()]
    table[list(b" \t\n\v\f\r")] = _SPACE
    table[list(SYMBOLS.encode())] = _SYMBOL
    return table


def _count_character_classes(texts: pa.Array, classes: np.ndarray) -> np.ndarray:
    """Count the code points in each character class for each text."""
    concatenated = arrays.byte_view(texts)[0].tobytes().decode()
    class_ids = classes.take(
        np.frombuffer(concatenated.encode("utf-32-le"), dtype=np.uint32)
    )
    offsets = arrays.lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    other_counts = [
        np.diff(np.searchsorted(np.flatnonzero(class_ids == class_id), offsets))
        for class_id in range(1, len(CHARACTER_CLASSES))
    ]
    return np.column_stack([np.diff(offsets) - sum(other_counts), *other_counts])


def _count_corpus_features(
    batches: Iterable[pa.RecordBatch], classes: np.ndarray, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield word counts and length-weighted histograms of class shares, pre-aggregated per task."""

    def build_count_batch(lang: pa.Scalar, counts, **key_cols) -> pa.RecordBatch:
        null_cols = dict.fromkeys(schema.names, pa.nulls(len(counts)))
        return pa.record_batch(
            {
                **null_cols,
                "lang": pa.repeat(lang, len(counts)),
                **key_cols,
                "n": counts,
            },
            schema,
        )

    def aggregate_counts(count_batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        groups = pa.Table.from_batches(count_batches, schema).group_by(
            schema.names[:-1], use_threads=False
        )
        return (
            groups.aggregate([("n", "sum")]).rename_columns(schema.names).to_batches()
        )

    buffer: list[pa.RecordBatch] = []
    for batch in arrays.chunk_by_text_size(batches, 8 * arrays.CHUNK_BYTES):
        for lang in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            class_counts = _count_character_classes(texts, classes)
            text_idx, class_ids = np.indices(class_counts.shape).reshape(2, -1)
            text_lengths = class_counts.sum(axis=1)[text_idx]
            per_mille = np.rint(
                1000 * class_counts.ravel() / np.maximum(text_lengths, 1)
            )
            words, word_counts = pc.value_counts(arrays.split_words(texts)[0]).flatten()
            buffer.append(
                build_count_batch(
                    lang, text_lengths, character_class=class_ids, per_mille=per_mille
                )
            )
            buffer.append(build_count_batch(lang, word_counts, word=words))
        if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
            yield from aggregate_counts(buffer)
            buffer = []
    yield from aggregate_counts(buffer)


def _compute_metrics(
    rows: pa.RecordBatch, references: dict[str, LanguageProfile], classes: np.ndarray
) -> dict:
    words, text_idx = arrays.split_words(rows["text"])
    encoded_words = pc.dictionary_encode(words)
    class_counts = _count_character_classes(rows["text"], classes)
    n_code_points = class_counts.sum(axis=1)
    return {
        "n_words": np.bincount(text_idx, minlength=len(rows)),
        "word_chars": n_code_points - class_counts[:, _SPACE],
        "n_symbols": class_counts[:, _SYMBOL],
        "n_dup_lines": list(
            map(_count_duplicate_lines, rows["text"].cast(pa.binary()).to_pylist())
        ),
        "n_repeat_words": _count_repeated_words(
            encoded_words.indices.to_numpy(), text_idx, len(rows)
        ),
        "n_code_points": n_code_points,
        **_compute_distances(
            rows["lang"].to_pylist(), class_counts, encoded_words, text_idx, references
        ),
    }


def _compute_distances(
    langs: list[str],
    class_counts: np.ndarray,
    words: pa.DictionaryArray,
    text_idx: np.ndarray,
    references: dict[str, LanguageProfile],
) -> dict:
    """Compute each text's distances from its language profile, falling back to the nearest one."""
    n_texts = len(langs)
    needs_fallback = np.array([not lang or lang not in references for lang in langs])
    best_distances = np.full((len(_DISTANCE_COLUMNS), n_texts), np.inf)
    best_langs = np.full(n_texts, None)
    for lang, reference in references.items():
        text_mask = needs_fallback | [text_lang == lang for text_lang in langs]
        if not text_mask.any():
            continue
        n_bins = len(reference.word_counts)
        word_mask = text_mask[text_idx]
        word_bin = pc.index_in(words.dictionary, pa.array(reference.common_words))
        word_bin = word_bin.fill_null(n_bins - 1).to_numpy()[
            words.indices.to_numpy()[word_mask]
        ]
        counts = np.bincount(
            text_idx[word_mask] * n_bins + word_bin, minlength=n_texts * n_bins
        )
        counts = counts.reshape(n_texts, n_bins)
        distances = np.array(
            [
                jensen_shannon_distance(class_counts, reference.character_shares),
                jensen_shannon_distance(counts, reference.word_counts),
                jensen_shannon_distance(
                    _pool_word_counts(counts), _pool_word_counts(reference.word_counts)
                ),
            ]
        )
        is_nearer = distances[:2].sum(axis=0) < best_distances[:2].sum(axis=0)
        best_distances[:, is_nearer], best_langs[is_nearer] = (
            distances[:, is_nearer],
            lang,
        )
    distance_arrays = (
        pa.array(distance, mask=np.isinf(distance)) for distance in best_distances
    )
    return {
        "reference_lang": best_langs,
        **dict(zip(_DISTANCE_COLUMNS, distance_arrays)),
    }


def _pool_word_counts(word_counts: np.ndarray) -> np.ndarray:
    """Collapse word counts into two bins: common words and all other words."""
    return np.stack([word_counts[..., :-1].sum(axis=-1), word_counts[..., -1]], axis=-1)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(
    word_ids: np.ndarray, text_idx: np.ndarray, n_texts: int
) -> np.ndarray:
    """Count each text's words covered by repeated trigrams. N-gram ids are built word by word."""
    starts = np.flatnonzero(text_idx[:-2] == text_idx[2:])
    ngram_ids = text_idx[starts]
    for offset in range(3):
        ngram_ids = arrays.dense_ids(ngram_ids << 32 | word_ids[starts + offset])
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    is_covered = np.zeros(len(word_ids), dtype=bool)
    is_covered[starts] = is_covered[starts + 1] = is_covered[starts + 2] = True
    return np.bincount(text_idx[is_covered], minlength=n_texts)
