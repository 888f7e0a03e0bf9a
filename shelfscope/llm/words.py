"""Vectorised tokenisation of text batches into NumPy arrays of word offsets and 64-bit hashes."""

from __future__ import annotations

import string
from itertools import filterfalse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD = 64
# Hash words in chunks of this size to keep temporary arrays small relative to a long text.
_STEP_WORDS = 2**16


def _translation_table(separators: str, fold_case: bool) -> bytes:
    upper, lower = (
        (string.ascii_uppercase, string.ascii_lowercase) if fold_case else ("", "")
    )
    return bytes.maketrans(
        (separators + upper).encode(), (" " * len(separators) + lower).encode()
    )


EXACT = _translation_table(string.whitespace, fold_case=False)
"""Split on ASCII whitespace without normalising words."""
CASELESS = _translation_table(string.whitespace, fold_case=True)
"""Like ``EXACT``, but lowercase ASCII letters."""
CASELESS_NO_PUNCTUATION = _translation_table(
    string.whitespace + string.punctuation, fold_case=True
)
"""Like ``CASELESS``, but also split on ASCII punctuation."""
ALPHANUMERIC = _translation_table(
    "".join(filterfalse(str.isalnum, map(chr, range(128)))), fold_case=True
)
"""Like ``CASELESS_NO_PUNCTUATION``, but also split on ASCII control characters."""


class Words:
    """The words of ``texts``, flattened into one sequence. A null text has no words.

    Text ``i`` starts at ``raw[origins[i]]`` and contains the words ``bounds[i]:bounds[i + 1]``.
    Word ``j`` is ``raw[starts[j]:ends[j]]``, and ``hashes[j]`` is its hash after normalisation
    with ``translation_table``.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes = EXACT):
        empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
        padded = pc.binary_join_element_wise(
            empty, texts.cast(pa.large_binary()).fill_null(b""), space
        )
        offsets = np.frombuffer(padded.buffers()[1], np.int64, len(texts) + 1)
        self.raw = padded.buffers()[2].to_pybytes()[: offsets[-1]] + b" " * 8
        self.origins = offsets + 1

        normalised = self.raw.translate(translation_table)
        self.starts, self.ends = _edges(normalised)
        self.bounds = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.bounds)
        self._eight_bytes_at = np.ndarray(
            len(normalised) - 7, "<u8", normalised, strides=1
        )
        self.hashes = np.empty(len(self), np.uint64)
        for chunk_start in range(0, len(self), _STEP_WORDS):
            chunk = slice(chunk_start, chunk_start + _STEP_WORDS)
            self.hashes[chunk] = self._hash(
                normalised, self.starts[chunk], self.ends[chunk]
            )

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def places(self) -> np.ndarray:
        """Return each word's zero-based position within its text."""
        return np.arange(len(self)) - np.repeat(self.bounds[:-1], self.counts)

    def kinds(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a representative index for each distinct word, and each word's vocabulary id."""
        encoded = pc.dictionary_encode(
            pa.array(self.hashes), memory_pool=pa.system_memory_pool()
        )
        vocab_ids = encoded.indices.to_numpy()
        representatives = np.empty(len(encoded.dictionary), np.int64)
        representatives[vocab_ids] = np.arange(len(self))
        return representatives, vocab_ids

    def bytes_at(self, positions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight normalised bytes at each position, packed into one integer."""
        return self._eight_bytes_at[positions] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def _hash(
        self, normalised: bytes, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        lengths = ends - starts
        hashes = mix64(
            self.bytes_at(starts, lengths) + lengths.view(np.uint64) * _HASH_MULTIPLIER
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD, 8):
            blocks = self.bytes_at(starts[pending] + offset, lengths[pending] - offset)
            hashes[pending] = combine_hashes(hashes[pending], blocks)
            pending = pending[lengths[pending] > offset + 8]
        for word in pending:
            hashes[word] = xxhash.xxh3_64_intdigest(
                normalised[starts[word] : ends[word]]
            )
        return hashes


def _edges(normalised: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return word start and end offsets. The input must begin and end with a space."""
    boundaries = np.flatnonzero(np.diff(np.frombuffer(normalised, np.uint8) != _SPACE))
    return boundaries[0::2] + 1, boundaries[1::2] + 1


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit values in place."""
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return mix64(left * _HASH_MULTIPLIER + right)


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` words, in a logarithmic number of passes."""
    if length == 1 or len(hashes) < length:
        return hashes[: max(len(hashes) - length + 1, 0)].copy()
    half_length = (length + 1) // 2
    half_hashes = ngram_hashes(hashes, half_length)
    return combine_hashes(
        half_hashes[: half_length - length], half_hashes[length - half_length :]
    )
