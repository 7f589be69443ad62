"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from wardlens.llm import arrays
from wardlens.llm.documents import text_or_empty

_ID_TYPE = np.dtype("<u4")
_CHUNK_BYTES = 6 << 20
_REMEMBERED_BYTES = 8 << 20
_WORDS_PER_CALL = 512

# Preprocessing used by word-level BPE vocabularies, under which no token spans or encodes a space.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
# With that preprocessing, a run of these letters is one pre-token, whatever ASCII symbol follows.
_LETTERS = "[A-Za-zÀ-ÖØ-öø-ÿА-я]+"
_STEM_AND_REST = rf"(?s)^(?P<stem>{_LETTERS})(?P<rest>(?:[!-@].*)?)$"


def vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize_to_pieces(
    docs: DataFrame, tokenizer_file: str | Path, max_length: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the ids into pieces of up to ``max_length``.

    Each row has ``doc_id``, the ``piece`` index, its ``start`` and ``length`` within the
    document's ids, and the ``ids`` as little-endian unsigned 32-bit integers. The tokenizer file
    is read on the driver and broadcast to the executors.

    A null or empty text produces one piece containing only the end id. Every row is tokenized,
    including duplicates. See ``documents`` for other edge cases.
    """
    definition = Path(tokenizer_file).read_text("utf-8")
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast({"definition": definition})

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each task has one core, but the tokenizer starts a thread per machine core by default.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for chunk in arrays.chunk_by_text_size(batches, _CHUNK_BYTES):
            # Python workers keep broadcast values between tasks, so the word cache is reused too.
            if "encoder" not in tokenizer_bc.value:
                tokenizer_bc.value["encoder"] = CachingEncoder(
                    tokenizer_bc.value["definition"]
                )
            ids, offsets = tokenizer_bc.value["encoder"].encode(chunk["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            token_counts = np.diff(offsets) + 1
            piece_counts = -(-token_counts // max_length)
            doc_idx = arrays.parent_indices(piece_counts)
            piece_idx = arrays.concat_ranges(0, piece_counts)
            piece_lengths = np.minimum(
                token_counts[doc_idx] - piece_idx * max_length, max_length
            )
            byte_offsets = arrays.lengths_to_offsets(piece_lengths * _ID_TYPE.itemsize)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * max_length,
                    "length": piece_lengths,
                    "ids": arrays.from_bytes(ids.view(np.uint8), byte_offsets),
                }
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start bigint, length bigint, ids binary"
    return docs.select("doc_id", text_or_empty()).mapInArrow(tokenize_batches, schema)


class CachingEncoder:
    """Tokenizer wrapper that caches ids per word when the definition guarantees the same output."""

    def __init__(self, tokenizer_json: str):
        definition = json.loads(tokenizer_json)
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._is_wordwise = _is_wordwise(definition)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        if suffix := definition["model"].get("end_of_word_suffix"):
            self._ends_word[
                [i for token, i in vocabulary.items() if token.endswith(suffix)]
            ] = True
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if not self._is_wordwise:
            return self._encode_each(texts.to_pylist())
        words, text_idx = arrays.split_words(texts)
        dict_array = pc.dictionary_encode(words)
        data, offsets = arrays.byte_view(
            self._word_ids(dict_array.dictionary).take(dict_array.indices)
        )
        first_word_idx = np.searchsorted(text_idx, np.arange(len(texts) + 1))
        return data.view(_ID_TYPE), offsets[first_word_idx] // _ID_TYPE.itemsize

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Return each word's packed ids, encoding stem and suffix apart for more cache hits."""
        parts = pc.extract_regex(words, _STEM_AND_REST)
        stems = pc.ascii_lower(pc.struct_field(parts, "stem")).fill_null("")
        suffixes = pc.coalesce(pc.struct_field(parts, "rest"), words)
        stem_ids = self._remembered(stems, self._encode_stems)
        suffix_ids = self._remembered(suffixes, self._encode_each)
        return pc.binary_join_element_wise(stem_ids, suffix_ids, b"")

    def _remembered(
        self, units: pa.Array, encode: Callable[[list[str]], tuple]
    ) -> pa.Array:
        if self._known_bytes > _REMEMBERED_BYTES:
            self._known, self._known_bytes = {}, 0
        self._known[""] = b""
        dict_array = pc.dictionary_encode(units)
        distinct_units = dict_array.dictionary.to_numpy(zero_copy_only=False)
        cached_ids = pa.array(list(map(self._known.get, distinct_units)), pa.binary())
        misses = distinct_units[
            cached_ids.is_null().to_numpy(zero_copy_only=False)
        ].tolist()
        new_ids = [cached_ids[:0]]
        for start in range(0, len(misses), _WORDS_PER_CALL):
            batch = misses[start : start + _WORDS_PER_CALL]
            ids, offsets = encode(batch)
            new_ids.append(
                arrays.from_bytes(ids.view(np.uint8), offsets * _ID_TYPE.itemsize)
            )
            self._known.update(zip(batch, new_ids[-1].to_numpy(zero_copy_only=False)))
            self._known_bytes += ids.nbytes
        all_ids = pc.replace_with_mask(
            cached_ids, cached_ids.is_null(), pa.concat_arrays(new_ids)
        )
        return all_ids.take(dict_array.indices)

    def _encode_stems(self, stems: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode the stems as one string, which is much faster, and split on end-of-word tokens."""
        ids, _ = self._encode_each([" ".join(stems)])
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        return (
            (ids, np.append(0, ends))
            if len(ends) == len(stems)
            else self._encode_each(stems)
        )

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        token_counts = np.fromiter(map(len, ids), np.int64)
        return np.fromiter(
            chain.from_iterable(ids), _ID_TYPE
        ), arrays.lengths_to_offsets(token_counts)


def _is_wordwise(definition: dict) -> bool:
    normalizers = (definition["normalizer"] or {}).get("normalizers")
    pre_tokenizers = (definition["pre_tokenizer"] or {}).get("pretokenizers", [])
    return (
        normalizers == _WORDWISE_NORMALIZERS
        and pre_tokenizers[:1] == [_WORDWISE_SPLIT]
        and all(
            pre_tokenizer["type"] == "ByteLevel" for pre_tokenizer in pre_tokenizers[1:]
        )
        and not any(
            re.search(r"\s", token["content"]) for token in definition["added_tokens"]
        )
    )
