"""Array-based lattice of all segmentations of a batch of texts under a SentencePiece vocabulary."""

from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from wardlens.llm import arrays

_SPACE_MARK = "▁"
_SPACE = ord(" ")
# Fixed-point scales for probabilities and log-probabilities, so that sums are exact in any order.
_PROBABILITY_SCALE = 2.0**32
_LOG_PROB_SCALE = 2.0**24


class Vocabulary:
    """The pieces, log-probabilities and prefix trie of a SentencePiece model with byte fallback.

    A unigram model stores log-probabilities. A BPE model stores merge ranks instead, so its pieces
    are assigned Zipf probabilities by rank. Texts are not normalized, so decoding is always
    lossless.
    """

    def __init__(self, model_file: str | Path):
        model = SentencePieceProcessor(model_file=str(model_file))
        ids = range(model.vocab_size())
        self.byte_ids = np.array([i for i in ids if model.is_byte(i)], dtype=np.int32)
        if len(self.byte_ids) != 256:
            raise ValueError(f"{model_file} has no byte fallback")
        self.adds_space = model.encode("a", out_type=str)[0].startswith(_SPACE_MARK)
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            i for i in ids if not any(is_special(i) for is_special in special_checks)
        ]
        pieces = {
            i: model.id_to_piece(i).replace(_SPACE_MARK, " ").encode()
            for i in normal_ids
        }
        id_to_bytes = pieces | {
            int(i): bytes([byte]) for byte, i in enumerate(self.byte_ids)
        }
        self.spellings = pa.array([id_to_bytes.get(i, b"") for i in ids], pa.binary())

        piece_scores = np.array([model.get_score(i) for i in normal_ids])
        if (piece_scores == piece_scores.round()).all():
            weights = 1 / np.arange(1, len(normal_ids) + 1)
            piece_scores = np.log(weights / weights.sum())
        self.scores = np.full(len(ids), piece_scores.min())
        self.scores[normal_ids] = piece_scores
        self._build_trie(pieces)

    def _build_trie(self, pieces: dict[int, bytes]) -> None:
        """Build a bitmap trie with one bit per (prefix, next byte). Set bit n leads to node n."""
        prefixes = {
            piece[:end] for piece in pieces.values() for end in range(len(piece) + 1)
        }
        sorted_prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        node_ids = {prefix: node for node, prefix in enumerate(sorted_prefixes)}
        has_child = np.zeros(len(node_ids) << 8, dtype=bool)
        has_child[
            [node_ids[prefix[:-1]] << 8 | prefix[-1] for prefix in sorted_prefixes[1:]]
        ] = True
        self._bits = np.packbits(has_child, bitorder="little").view("<i8")
        self._bits_before = arrays.lengths_to_offsets(
            np.bitwise_count(self._bits.view(np.uint64))
        )
        self.trie_pieces = np.full(len(node_ids), -1, dtype=np.int32)
        self.trie_pieces[[node_ids[piece] for piece in pieces.values()]] = list(pieces)
        self.joins = np.zeros(1 << 16, dtype=bool)
        self.joins[
            [
                prefix[-2] << 8 | prefix[-1]
                for prefix in sorted_prefixes
                if len(prefix) > 1
            ]
        ] = True

    def children(
        self, trie_nodes: np.ndarray, next_bytes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the indices of the nodes with a child for their next byte, and those children."""
        keys = trie_nodes << 8 | next_bytes
        bits_up_to_key = self._bits.take(keys >> 6) << (~keys & 63)
        match_idx = np.flatnonzero(bits_up_to_key < 0)
        rank_in_word = np.bitwise_count(bits_up_to_key[match_idx].view(np.uint64))
        return match_idx, self._bits_before.take(keys[match_idx] >> 6) + rank_in_word

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes. Null lists and null ids decode to empty bytes."""
        data, token_offsets = arrays.byte_view(
            self.spellings.take(ids.flatten()).fill_null(b"")
        )
        offsets = token_offsets[
            arrays.lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        if self.adds_space:
            starts = offsets[:-1][np.diff(offsets) > 0]
            prefix_spaces = starts[data[starts] == _SPACE]
            data = np.delete(data, prefix_spaces)
            offsets = offsets - np.searchsorted(prefix_spaces, offsets)
        return arrays.from_bytes(data, offsets)


class Lattice:
    """The candidate pieces at each byte position of a batch of texts, with their probabilities.

    Texts are split wherever two adjacent bytes are not adjacent in any piece. The resulting units,
    mostly words, are segmented independently. Each distinct unit is processed once: its bytes are
    the lattice nodes, and ``node_at`` maps text positions to them.

    A node's outgoing edges run from ``first_edge[node]`` to ``first_edge[node + 1]``. Their
    ``log_prob`` is marginalized over all continuations, so a path's probability is the product of
    its edge probabilities.
    """

    def __init__(self, vocabulary: Vocabulary, texts: pa.Array, alpha: float):
        data, offsets = arrays.byte_view(texts)
        if vocabulary.adds_space:
            text_lengths = np.diff(offsets)
            data = np.insert(data, offsets[:-1][text_lengths > 0], _SPACE)
            offsets = arrays.lengths_to_offsets(text_lengths + (text_lengths > 0))
        is_boundary = np.ones(len(data) + 1, dtype=bool)
        is_boundary[1:-1] = ~vocabulary.joins.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        units = arrays.from_bytes(data, boundaries).dictionary_encode()
        unit_data, unit_offsets = arrays.byte_view(units.dictionary)

        self.offsets = offsets
        self.unit_starts = boundaries[:-1]
        self.node_at = arrays.concat_ranges(
            unit_offsets[units.indices.to_numpy()], np.diff(boundaries)
        )
        remaining_bytes = np.repeat(
            unit_offsets[1:], np.diff(unit_offsets)
        ) - np.arange(len(unit_data))
        source_nodes, self.length, self.piece = _build_edges(
            vocabulary, unit_data, remaining_bytes
        )
        self.first_edge = arrays.lengths_to_offsets(np.bincount(source_nodes))
        self.ends_unit = self.length == remaining_bytes[source_nodes]
        self._weigh(
            source_nodes, remaining_bytes, alpha * vocabulary.scores[self.piece]
        )

    def _weigh(
        self, source_nodes: np.ndarray, remaining_bytes: np.ndarray, scores: np.ndarray
    ) -> None:
        """Compute edge probabilities with a backward pass over all paths to each unit's end."""
        out_degree = np.diff(self.first_edge)
        log_beta = np.zeros(len(remaining_bytes) + 1)
        target_nodes = np.where(self.ends_unit, -1, source_nodes + self.length)
        frontier = np.flatnonzero(remaining_bytes == 1)
        while len(frontier):
            edges = arrays.concat_ranges(
                self.first_edge[frontier], out_degree[frontier]
            )
            group_starts = arrays.lengths_to_offsets(out_degree[frontier])[:-1]
            path_scores = scores[edges] + log_beta[target_nodes[edges]]
            log_beta[frontier] = np.logaddexp.reduceat(path_scores, group_starts)
            frontier = frontier[remaining_bytes[frontier - 1] > 1] - 1
        log_prob = scores + log_beta[target_nodes] - log_beta[source_nodes]
        self.log_prob = np.rint(log_prob * _LOG_PROB_SCALE) / _LOG_PROB_SCALE

        prefix_sums = arrays.lengths_to_offsets(
            np.rint(np.exp(log_prob) * _PROBABILITY_SCALE).astype(np.int64)
        )
        self._cumulative = (
            prefix_sums[1:] - prefix_sums[self.first_edge[source_nodes]]
        ) / _PROBABILITY_SCALE
        self._cumulative[self.first_edge[1:] - 1] = np.inf

    def draw(self, positions: np.ndarray, uniforms: np.ndarray) -> np.ndarray:
        """Sample one outgoing edge per position by inverse transform sampling."""
        edges = self.first_edge[self.node_at[positions]]
        pending = np.flatnonzero(uniforms > self._cumulative[edges])
        while len(pending):
            edges[pending] += 1
            pending = pending[uniforms[pending] > self._cumulative[edges[pending]]]
        return edges


def _build_edges(
    vocabulary: Vocabulary, data: np.ndarray, remaining_bytes: np.ndarray
) -> tuple:
    """Return each edge's source node, length and piece id, sorted by node, then longest first.

    A byte gets a byte-fallback edge unless it starts a character that is itself a piece.
    """
    matches = []
    starts = np.arange(len(data))
    trie_nodes = np.zeros(len(data), dtype=np.int64)
    length = 0
    has_char_piece = np.zeros(len(data), dtype=bool)
    char_idx = np.cumsum(data & 0xC0 != 0x80)
    while len(starts):
        match_idx, trie_nodes = vocabulary.children(trie_nodes, data[starts + length])
        starts, length = starts[match_idx], length + 1
        piece_ids = vocabulary.trie_pieces[trie_nodes]
        piece_starts = starts[piece_ids >= 0]
        matches.append(
            (
                piece_starts,
                np.full(len(piece_starts), length),
                piece_ids[piece_ids >= 0],
            )
        )
        has_char_piece[
            piece_starts[char_idx[piece_starts] == char_idx[piece_starts + length - 1]]
        ] = True
        can_extend = remaining_bytes[starts] > length
        starts = starts[can_extend]
        trie_nodes = trie_nodes[can_extend]

    fallback_nodes = np.flatnonzero(~has_char_piece)
    fallback_edges = (
        fallback_nodes,
        np.ones_like(fallback_nodes),
        vocabulary.byte_ids[data[fallback_nodes]],
    )
    source_nodes, length, piece_ids = map(
        np.concatenate, zip(*reversed(matches), fallback_edges)
    )
    order = np.argsort(source_nodes, kind="stable")
    return source_nodes[order], length[order], piece_ids[order]
