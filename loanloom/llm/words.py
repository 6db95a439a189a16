"""Vectorized tokenization of text batches, with no per-word Python loop."""

from string import ascii_lowercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from loanloom.llm.buffers import (
    to_binary_array,
    build_byte_mask,
    flatten_bytes,
    lengths_to_offsets,
)

_SPACE = 0x20
# Fibonacci hashing multiplier (2^64 / golden ratio), which mixes any input into the high bits.
_MIXER = np.uint64(0x9E3779B97F4A7C15)
_IS_WHITESPACE = build_byte_mask(b" \t\n\v\f\r")
_IS_ASCII_SEPARATOR = build_byte_mask(
    set(range(0x80)) - set((ascii_lowercase + digits).encode())
)
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"


class Words(NamedTuple):
    """A tokenized batch of texts, with words indexed consecutively across the batch."""

    # UTF-8 bytes of all words, each followed by one space.
    data: np.ndarray
    # Start offset of each word in `data`, followed by the length of `data`.
    starts: np.ndarray
    # Index of each text's first word, followed by the total word count.
    firsts: np.ndarray
    # Start offset of each word in the concatenated source texts.
    origins: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.firsts)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each word's source text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return the 64-bit hash of each word."""
        words = to_binary_array(self.data, self.starts).dictionary_encode()
        vocab_hashes = map(
            xxhash.xxh64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(vocab_hashes, np.uint64, len(words.dictionary))[
            words.indices.to_numpy()
        ]

    def gram_hashes(self, n: int) -> np.ndarray:
        """Hash every word n-gram, including those that cross text boundaries."""
        hashes = self.hashes()
        ngram_hashes = np.zeros(max(len(hashes) - n + 1, 0), np.uint64)
        for i in range(n):
            ngram_hashes = (ngram_hashes + hashes[i : i + len(ngram_hashes)]) * _MIXER
        return ngram_hashes

    def stem_hashes(self, prefix_bytes: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and prefix hashes of words that are at least `prefix_bytes` long."""
        (word_indices,) = np.nonzero(np.diff(self.starts) > prefix_bytes)
        starts = self.starts[word_indices]
        prefix_hashes = np.uint64(prefix_bytes)
        for i in range(prefix_bytes):
            prefix_hashes = (prefix_hashes + self.data[starts + i]) * _MIXER
        return word_indices, prefix_hashes

    def phrases(
        self, start_indices: np.ndarray, end_indices: np.ndarray
    ) -> list[bytes]:
        """Return the space-joined words in each [start, end) range of word indices."""
        data = self.data.tobytes()
        starts = self.starts[start_indices]
        stops = np.maximum(self.starts[end_indices] - 1, starts)
        return [
            data[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())
        ]


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace without normalizing. Null texts yield no words."""
    return _split(texts, _IS_WHITESPACE)


def split_terms(texts: pa.Array) -> Words:
    """Split texts into lowercase Unicode alphanumeric terms. Null texts yield no terms."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATOR_PATTERN, " "
    )
    return _split(normalized, _IS_ASCII_SEPARATOR)


def _split(texts: pa.Array, separator_mask: np.ndarray) -> Words:
    data, offsets = flatten_bytes(texts)
    padded = np.insert(data, offsets[1:], _SPACE)
    is_sep = separator_mask[padded]
    follows_sep = np.concatenate([[True], is_sep[:-1]])
    starts, ends = np.flatnonzero(is_sep != follows_sep).reshape(-1, 2).T
    padded[ends] = _SPACE
    first_indices = np.searchsorted(starts, offsets + np.arange(len(offsets)))
    source_offsets = starts - np.repeat(np.arange(len(texts)), np.diff(first_indices))
    return Words(
        padded[~(is_sep & follows_sep)],
        lengths_to_offsets(ends - starts + 1),
        first_indices,
        source_offsets,
    )
