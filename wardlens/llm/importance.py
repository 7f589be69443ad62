"""Importance resampling to select documents that resemble a trusted target corpus.

Follows Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). The
target and raw corpora each get a generative model: a distribution over hashed unigrams and bigrams.
A document's importance weight is its likelihood ratio under the two models. Taking the top k log
weights after adding Gumbel noise samples without replacement in proportion to the weights.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    floor,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)

from wardlens.llm import arrays
from wardlens.llm.documents import document_key, stage, text_or_empty, with_text_metrics
from wardlens.operators.numbering import with_row_number

_SPACE, _WORD, _SIGN = range(3)
_BYTE_CLASSES = np.array(
    [
        _SPACE if byte <= 32 else _WORD if byte > 127 or chr(byte).isalnum() else _SIGN
        for byte in range(256)
    ],
    dtype=np.uint8,
)
_REPEATED_TOKEN_HASH = np.uint64(1)


def importance_resample(
    docs: DataFrame, labels: DataFrame, max_target_docs: int = 50_000, seed: int = 0
) -> DataFrame:
    """Resample ``docs`` towards the documents with quality 1 in ``labels`` (doc_id, quality).

    Adds ``n_features``, ``log_weight``, ``sample_key`` and ``kept``. The sample size is chosen to
    maximize agreement with the labels. The raw model is fitted on all documents, and the target
    model on those of at most ``max_target_docs`` ids, sampled by hash.

    Labels containing a null are ignored. If there are no positive labels, every document with text
    is kept. Null, empty and blank texts have a null weight and are never kept. Duplicate rows are
    each counted, and are kept or rejected together. See ``documents`` for other edge cases.
    """
    labels = labels.select("doc_id", "quality").na.drop()
    positive_ids = labels.filter("quality = 1").select("doc_id").distinct()
    target_ids = positive_ids.orderBy(xxhash64("doc_id", lit(seed))).limit(
        max_target_docs
    )
    target_df = docs.select("doc_id", "text").join(
        broadcast(target_ids), "doc_id", "left_semi"
    )
    weighted_df = with_importance_weights(docs, fit_log_ratios(target_df, docs))
    return gumbel_top_k(weighted_df, partial(_select_sample_size, labels=labels), seed)


def fit_log_ratios(
    target_df: DataFrame,
    raw_df: DataFrame,
    buckets: int = 10_000,
    prior_count: float = 10.0,
) -> np.ndarray:
    """Return the log ratio of target probability to raw probability for each hash bucket.

    The target model is smoothed towards the raw model with ``prior_count`` pseudocounts per bucket,
    so a small target has little effect on rare n-grams and an empty one gives log ratios of zero.
    """
    raw_counts = _collect_bucket_counts(raw_df, buckets) + 1
    raw_probs = raw_counts / raw_counts.sum()
    target_counts = (
        _collect_bucket_counts(target_df, buckets) + prior_count * buckets * raw_probs
    )
    return np.log(target_counts / target_counts.sum() / raw_probs)


def with_importance_weights(
    docs: DataFrame, log_ratios: np.ndarray, example_features: int = 256
) -> DataFrame:
    """Add ``n_features`` and ``log_weight``, which is null for a text without n-grams.

    The log ratio is averaged over the whole text and scaled to ``example_features`` n-grams. An
    unnormalized product of ratios would rank documents mostly by length.
    """

    def compute_weights(batch: pa.RecordBatch) -> dict:
        text_idx, bucket_ids = hash_ngrams(batch["text"], len(log_ratios))
        n_features = np.bincount(text_idx, minlength=len(batch))
        mean_log_ratio = np.bincount(
            text_idx, log_ratios[bucket_ids], len(batch)
        ) / np.maximum(n_features, 1)
        log_weight = pa.array(mean_log_ratio * example_features, mask=n_features == 0)
        return {"n_features": n_features, "log_weight": log_weight}

    return with_text_metrics(
        docs, "n_features bigint, log_weight double", compute_weights
    )


def gumbel_top_k(
    weighted_df: DataFrame, k: int | Callable[[DataFrame], int], seed: int = 0
) -> DataFrame:
    """Add ``sample_key`` and ``kept``, which flags up to ``k`` rows with a non-null weight.

    ``k`` may also be a callable that takes a DataFrame of ``doc_id`` and ``sample_key``.

    The noise depends only on the seed and the document key, so the sample is deterministic across
    partitionings and task retries. Only the keys are sorted, to find the k-th largest; the texts
    are not shuffled. Rows tied with the k-th key are also kept.
    """
    uniform = (
        shiftrightunsigned(xxhash64(document_key(), lit(seed)), 12) + 0.5
    ) / 2**52
    keyed_df = weighted_df.withColumn(
        "sample_key", col("log_weight") - log(-log(uniform))
    )
    keys = stage(keyed_df.select("doc_id", "sample_key").na.drop(subset="sample_key"))
    k = min(k(keys) if callable(k) else k, keys.count())
    if k < 1:
        return keyed_df.withColumn("kept", lit(False))
    ranked_df = with_row_number(keys, [desc("sample_key")], "place")
    threshold = ranked_df.filter(col("place") == k).first()["sample_key"]
    return keyed_df.withColumn(
        "kept", (col("sample_key") >= threshold).eqNullSafe(True)
    )


def hash_ngrams(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every unigram and bigram.

    A token is a case-sensitive run of letters and digits, or a run of punctuation and symbols. A
    token equal to the previous one is replaced by a sentinel hash, so consecutive repeats map to
    the same feature regardless of the word.
    """
    data, offsets = arrays.byte_view(texts)
    byte_classes = _BYTE_CLASSES[data]
    is_boundary = np.append(arrays.changes(byte_classes), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_token = byte_classes[boundaries[:-1]] != _SPACE
    starts = boundaries[:-1][is_token]
    token_hashes = arrays.splitmix64_mix(
        arrays.hash_substrings(data, starts, boundaries[1:][is_token])
    )
    text_idx = arrays.parent_indices(np.diff(np.searchsorted(starts, offsets)))
    token_hashes[~arrays.changes(text_idx, token_hashes)] = _REPEATED_TOKEN_HASH
    is_same_text = text_idx[1:] == text_idx[:-1]
    bigram_hashes = arrays.splitmix64_mix(
        token_hashes[:-1] * np.uint64(3) + token_hashes[1:]
    )[is_same_text]
    bucket_ids = (np.concatenate([token_hashes, bigram_hashes]) >> 32) * np.uint64(
        buckets
    ) >> 32
    return np.concatenate([text_idx, text_idx[1:][is_same_text]]), bucket_ids.view(
        np.int64
    )


def _select_sample_size(keys: DataFrame, labels: DataFrame) -> int:
    """Return the largest sample size that maximizes positive minus negative labels in the sample.

    Only integer ``sample_key`` thresholds are evaluated. Their range does not grow with the corpus.
    """
    votes_df = labels.groupBy("doc_id").agg(expr("sum(if(quality = 1, 1, -1)) AS vote"))
    by_key_bin = keys.join(votes_df, "doc_id", "left").groupBy(
        floor("sample_key").alias("step")
    )
    histogram_df = by_key_bin.agg(
        count("*").alias("rows"), zeroifnull(F.sum("vote")).alias("lead")
    )
    histogram = histogram_df.toArrow().sort_by([("step", "descending")])
    sample_sizes, margins = (
        histogram[name].to_numpy().cumsum() for name in ("rows", "lead")
    )
    best_margin = margins.max(initial=0)
    return int(
        (sample_sizes[margins == best_margin] if best_margin else sample_sizes).max(
            initial=0
        )
    )


def _collect_bucket_counts(docs: DataFrame, buckets: int) -> np.ndarray:
    count_fn = partial(_count_buckets, buckets=buckets)
    partial_counts = docs.select(text_or_empty()).mapInArrow(
        count_fn, "bucket bigint, n bigint"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(totals["bucket"].to_numpy(), totals["n"].to_numpy(), buckets)


def _count_buckets(
    batches: Iterable[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(buckets, dtype=np.int64)
    for chunk in arrays.chunk_by_text_size(batches):
        counts += np.bincount(hash_ngrams(chunk["text"], buckets)[1], minlength=buckets)
    nonempty_buckets = np.flatnonzero(counts)
    yield pa.record_batch({"bucket": nonempty_buckets, "n": counts[nonempty_buckets]})
