"""Sample distinct SentencePiece segmentations of each document, and decode them back to text.

Adding Gumbel noise to the log-probability of every segmentation and taking the top k yields a
sample without replacement (Kool et al., "Stochastic Beams and Where to Find Them", 2019). An
A-star search finds them without enumerating the rest: the lattice gives the exact probability mass
under any prefix, so noise is drawn top-down, with each branch bounded by its parent's best score.
"""

from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit, xxhash64

from wardlens.llm import arrays
from wardlens.llm.documents import with_text_metrics
from wardlens.llm.lattice import Lattice, Vocabulary

_SAMPLES_SCHEMA = """
    samples array<struct<ids: array<int>, log_prob: double, log_inclusion: double>>,
    is_lossless boolean
"""
# Larger chunks of text per lattice allow more reuse of repeated words.
_LATTICE_BYTES = 3 << 19
# Prune branches below this log share of a path's mass: double-precision noise cannot close the gap.
_NEGLIGIBLE_LOG_SHARE = -45.0
_BRANCH_DTYPE = np.dtype(
    [(name, np.int64) for name in ("text", "parent", "position", "edge")]
    + [(name, np.float64) for name in ("log_prob", "score")]
)


def sample_segmentations(
    docs: DataFrame,
    model_file: str | Path,
    k: int = 3,
    alpha: float = 0.2,
    seed: int = 0,
) -> DataFrame:
    """Add ``samples``: ``k`` distinct segmentations of each full text, in sampling order.

    A segmentation's probability is the product of its piece probabilities raised to ``alpha``,
    normalized over all segmentations. Each sample has ``ids``, ``log_prob`` and ``log_inclusion``:
    its log inclusion probability given the next best score, used to weight it in unbiased
    estimates. ``is_lossless`` is true if every sample decodes to the original text.

    The noise is derived from ``seed`` and ``doc_id``, so samples are deterministic across
    partitionings, task retries and duplicate rows. A text with fewer than ``k`` segmentations gets
    all of them, each with inclusion probability 1. A null or empty text gets one sample with no
    ids. See ``documents`` for other edge cases.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    sample_fn = partial(
        _sample_batch, vocabulary=Vocabulary(model_file), k=k, alpha=alpha
    )
    row_seed = xxhash64(lit(seed), "doc_id").alias("seed")
    return with_text_metrics(
        docs, _SAMPLES_SCHEMA, sample_fn, row_seed, chunk_bytes=_LATTICE_BYTES
    )


def with_decoded_text(rows: DataFrame, model_file: str | Path) -> DataFrame:
    """Add ``text`` by decoding the ``ids`` array.

    Null arrays, null ids and control ids decode to an empty string, invalid UTF-8 bytes become
    U+FFFD, and an out-of-vocabulary id raises an error.
    """
    vocabulary = Vocabulary(model_file)

    def decode(ids: pa.Array) -> pa.Array:
        decoded_bytes = vocabulary.decode(ids).to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in decoded_bytes], pa.string()
        )

    return rows.withColumn("text", arrow_udf(decode, "string")("ids"))


def _sample_batch(
    rows: pa.RecordBatch, vocabulary: Vocabulary, k: int, alpha: float
) -> dict:
    search = _PerturbedAStarSearch(
        Lattice(vocabulary, rows["text"], alpha), rows["seed"].to_numpy(), k + 1
    )
    text_indices, ids, log_probs = zip(*(search.next_paths() for _ in range(k)))
    text_idx = np.concatenate(text_indices)
    ids = pa.concat_arrays(ids)
    log_prob = np.concatenate(log_probs)

    # The inclusion probability is 1 - exp(-exp(margin)), or about exp(margin) for a low margin.
    margin = log_prob - search.best_scores()[text_idx]
    log_inclusion = np.log(-np.expm1(-np.exp(margin.clip(-40, 40))))
    fields = {
        "ids": ids,
        "log_prob": log_prob,
        "log_inclusion": np.minimum(margin, log_inclusion),
    }
    samples = (
        pa.record_batch(fields)
        .to_struct_array()
        .take(np.argsort(text_idx, kind="stable"))
    )
    is_mismatch = pc.not_equal(
        vocabulary.decode(ids), rows["text"].cast(pa.binary()).take(text_idx)
    )
    return {
        "samples": arrays.to_list_array(samples, np.bincount(text_idx)),
        "is_lossless": np.bincount(text_idx, is_mismatch.to_numpy(zero_copy_only=False))
        == 0,
    }


class _PerturbedAStarSearch:
    """Perturbed A-star search, vectorized across a batch of texts.

    Each queue entry is a branch: a prefix of an earlier path plus one alternative edge, scored by
    the best path below it. A child inherits that score with its own probability, so the search
    descends directly from the best branch to that path and enqueues the edges it did not take.
    """

    def __init__(self, lattice: Lattice, seeds: np.ndarray, queue_size: int):
        self._lattice = lattice
        self._seeds = seeds.view(np.uint64)
        self._queue_size = queue_size
        self._unit_text = (
            np.searchsorted(lattice.offsets, lattice.unit_starts, "right") - 1
        )
        self._paths: list[np.ndarray] = []
        self._queue = np.zeros(len(seeds), _BRANCH_DTYPE)
        self._queue["text"], self._queue["edge"] = np.arange(len(seeds)), -1
        self._queue["position"] = lattice.offsets[:-1]
        self._queue["score"] = _gumbel_noise(self._seeds)

    def best_scores(self) -> np.ndarray:
        """Return the score of each text's next path, or -inf if its paths are exhausted."""
        scores = np.full(len(self._seeds), -np.inf)
        np.maximum.at(scores, self._queue["text"], self._queue["score"])
        return scores

    def next_paths(self) -> tuple[np.ndarray, pa.ListArray, np.ndarray]:
        """Pop the next path of each text that has one; return text indices, ids and log-probs."""
        lattice = self._lattice
        is_best = arrays.changes(self._queue["text"])
        best = self._queue[is_best]
        remaining = self._queue[~is_best]
        # Make keys relative to each text's offset, so its noise is independent of the other texts.
        keys = arrays.splitmix64_mix(self._seeds + np.uint64(len(self._paths) + 1))
        keys -= lattice.offsets[:-1].view(np.uint64)
        self._paths.append(edge_at := self._descend(best, keys))

        position = np.flatnonzero(edge_at >= 0)
        edge = edge_at[position]
        step_offsets = np.searchsorted(position, lattice.offsets)
        cum_log_prob = np.concatenate([[0.0], np.cumsum(lattice.log_prob.take(edge))])
        new_branches = self._passed_branches(
            best, keys, position, edge, cum_log_prob, cum_log_prob[step_offsets]
        )
        queue = np.concatenate([remaining, new_branches])
        order = np.lexsort((-queue["score"], queue["text"]))
        self._queue = queue[
            order[
                arrays.concat_ranges(0, np.bincount(queue["text"])) < self._queue_size
            ]
        ]
        pieces = arrays.to_list_array(
            lattice.piece.take(edge), np.diff(step_offsets)[best["text"]]
        )
        return best["text"], pieces, np.diff(cum_log_prob[step_offsets])[best["text"]]

    def _descend(self, branches: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Extend each branch to a full path and return the edge taken at each position, or -1."""
        lattice = self._lattice
        edge_at = np.full(len(lattice.node_at), -1, dtype=np.int32)
        prefix_end = lattice.offsets[1:].copy()
        mid_unit_texts = []
        for text_idx, parent, position, edge, _, _ in branches.tolist():
            prefix_end[text_idx] = position
            if edge >= 0:
                prefix = slice(lattice.offsets[text_idx], position)
                edge_at[prefix], edge_at[position] = self._paths[parent][prefix], edge
                prefix_end[text_idx] += lattice.length[edge]
                if not lattice.ends_unit[edge]:
                    mid_unit_texts.append(text_idx)

        # Units are independent, so all pending units are sampled together.
        is_pending = lattice.unit_starts >= prefix_end[self._unit_text]
        position = np.concatenate(
            [prefix_end[mid_unit_texts], lattice.unit_starts[is_pending]]
        )
        key = np.concatenate([keys[mid_unit_texts], keys[self._unit_text[is_pending]]])
        while len(position):
            edge = lattice.draw(
                position, _uniform_noise(key + position.view(np.uint64))
            )
            edge_at[position] = edge
            active = np.flatnonzero(~lattice.ends_unit[edge])
            position = position[active] + lattice.length[edge[active]]
            key = key[active]
        return edge_at

    def _passed_branches(
        self, parents, keys, position, edge, cum_log_prob, base_log_prob
    ) -> np.ndarray:
        """Return branches for untaken edges on each path's new part, scored below their parent."""
        lattice, text_idx = self._lattice, parents["text"]
        first_step = np.searchsorted(
            position, parents["position"] + (parents["edge"] >= 0)
        )
        cutoff_step = np.searchsorted(
            -cum_log_prob, -(cum_log_prob[first_step] + _NEGLIGIBLE_LOG_SHARE)
        )
        num_steps = (
            np.minimum(
                cutoff_step, np.searchsorted(position, lattice.offsets[text_idx + 1])
            )
            - first_step
        )
        step = arrays.concat_ranges(first_step, num_steps)
        node = lattice.node_at[position[step]]
        num_siblings = lattice.first_edge[node + 1] - lattice.first_edge[node] - 1
        sibling = arrays.concat_ranges(lattice.first_edge[node], num_siblings)
        parent = np.repeat(arrays.parent_indices(num_steps), num_siblings)
        step = np.repeat(step, num_siblings)
        sibling += sibling >= edge[step]

        branches = np.zeros(len(step), _BRANCH_DTYPE)
        branches["text"], branches["parent"] = text_idx[parent], len(self._paths) - 1
        branches["position"], branches["edge"] = position[step], sibling
        branches["log_prob"] = (
            cum_log_prob[step]
            - base_log_prob[text_idx[parent]]
            + lattice.log_prob[sibling]
        )
        edge_key = position[step] + (lattice.length[sibling] << 40)
        raw_score = branches["log_prob"] + _gumbel_noise(
            keys[text_idx[parent]] + edge_key.view(np.uint64)
        )
        branches["score"] = -np.logaddexp(-parents["score"][parent], -raw_score)
        return branches


def _uniform_noise(keys: np.ndarray) -> np.ndarray:
    bits = arrays.splitmix64_mix(keys * np.uint64(0x9E3779B97F4A7C15)) >> 12
    return (bits.view(np.int64) + 0.5) / 2**52


def _gumbel_noise(keys: np.ndarray) -> np.ndarray:
    return -np.log(-np.log(_uniform_noise(keys)))
