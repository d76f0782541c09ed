"""Tokenization with a `tokenizers` definition, using a per-task cache to avoid re-encoding words."""

import json
import os
import string
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from crawlsift.llm.arrays import lengths_to_offsets
from crawlsift.llm.batches import to_binary_array, flatten_bytes

ID_TYPE = np.dtype("<u4")

# The word cache is cleared when its token IDs exceed this size.
_MAX_CACHE_BYTES = 32 << 20
_WORDS_PER_CALL = 64


def _byte_mask(values) -> np.ndarray:
    return np.isin(np.arange(256), list(values))


_ASCII_LETTER_MASK = _byte_mask(string.ascii_letters.encode())
# UTF-8 leading bytes of characters that are never whitespace: ASCII letters and U+00C0 to U+07FF.
_WORD_START_MASK = _ASCII_LETTER_MASK | _byte_mask(range(0xC3, 0xE0))
_WORD_END_MASK = _byte_mask(b".,!?;:\n")


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Flag positions where the byte-level pre-tokenizer always splits and both sides tokenize independently."""
    before, after = data[:-1], data[1:]
    is_split = np.zeros(len(data) + 1, bool)
    is_split[:-2] = (before == ord(" ")) & _WORD_START_MASK.take(after)
    is_split[1:-1] |= _ASCII_LETTER_MASK.take(before) & _WORD_END_MASK.take(after)
    return is_split


def supports_word_splitting(definition: str) -> bool:
    """Return whether a tokenizer preserves every byte and yields the same IDs when text is split at safe points."""
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}

    def is_split_safe(token: dict) -> bool:
        prefixed = np.frombuffer(f" {token['content']}".encode(), np.uint8)
        return not (
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or _find_safe_split_points(prefixed).any()
        )

    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(byte in config["model"]["vocab"] for byte in ByteLevel.alphabet())
        and not (
            config["model"].get("continuing_subword_prefix")
            or config["model"].get("end_of_word_suffix")
        )
        and all(map(is_split_safe, config["added_tokens"]))
    )


class Encoder:
    """Produces the same IDs as tokenizing each full text, without special tokens, padding or truncation.

    Each task gets its own copy, which loads the tokenizer and maintains its own word cache.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._by_words = supports_word_splitting(definition)
        self._known_words = self._known_ids = pa.array([], pa.binary())
        if self._by_words:
            config = json.loads(definition)
            sizes = {
                token_id: len(token)
                for token, token_id in config["model"]["vocab"].items()
            }
            sizes |= {
                token["id"]: len(token["content"].encode())
                for token in config["added_tokens"]
            }
            self._token_bytes = np.bincount(list(sizes), list(sizes.values())).astype(
                np.int64
            )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        # The model's internal word cache is not freed with the model, so a worker would leak megabytes per task.
        if hasattr(tokenizer.model, "_resize_cache"):
            tokenizer.model._resize_cache(0)
        return tokenizer

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            texts.cast(pa.string()).to_pylist(), add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
        )
        return ids, lengths_to_offsets([len(encoding) for encoding in encodings])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Concatenate words at safe split points, encode them, and recover per-word IDs from token byte lengths."""
        data, offsets = flatten_bytes(words)
        is_chunk_start = ~_find_safe_split_points(data)[offsets]
        is_chunk_start[::_WORDS_PER_CALL] = True
        ids, _ = self._encode_whole(to_binary_array(data, offsets[is_chunk_start]))
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return to_binary_array(ids.view(np.uint8), token_offsets * ID_TYPE.itemsize)

    def _places_of(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of the given distinct words, encoding and caching any misses."""
        if self._known_ids.nbytes > _MAX_CACHE_BYTES:
            self._known_words = self._known_ids = pa.array([], pa.binary())
        word_indices = pc.index_in(self._known_words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices.drop_null()] = np.flatnonzero(
            word_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known_words) + np.arange(len(misses))
        self._known_words = pa.concat_arrays([self._known_words, words.take(misses)])
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._encode_words(words.take(misses))]
        )
        return cache_indices

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and each text's offsets into them. Texts must be valid UTF-8."""
        if not self._by_words:
            return self._encode_whole(texts)
        data, offsets = flatten_bytes(texts)
        is_split = _find_safe_split_points(data)
        is_split[offsets] = True
        split_points = np.flatnonzero(is_split)
        words = to_binary_array(data, split_points).dictionary_encode()
        cache_indices = self._places_of(words.dictionary)[words.indices.to_numpy()]
        id_bytes, word_offsets = flatten_bytes(self._known_ids.take(cache_indices))
        return (
            id_bytes.view(ID_TYPE),
            word_offsets[np.searchsorted(split_points, offsets)] // ID_TYPE.itemsize,
        )
