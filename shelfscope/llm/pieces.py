"""Vectorized pre-tokenization: split batches of texts into pieces for byte-level BPE.

A piece is a special token, an English contraction, a run of letters, digits or other symbols with
an optional leading space, or the whitespace between those. Boundaries are found by comparing the
classes of adjacent characters, so a run of any length is processed in linear time.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfscope.llm.batches import (
    texts_to_buffer,
    column_to_numpy,
    find_run_starts,
    buffer_to_texts,
)

# Suffixes that form a separate piece with a preceding apostrophe. Matched in lowercase only.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _LETTER, _DIGIT, _BLANK = range(4)
_CLASS_PATTERNS = {_LETTER: r"\p{L}", _DIGIT: r"\p{N}", _BLANK: r"\s"}
_SURROGATES = range(0xD800, 0xE000)


class PreTokenizer:
    """Splits texts into pieces. Overlapping special tokens resolve to the leftmost-longest match."""

    def __init__(self, special_tokens: Iterable[bytes] = ()):
        self._specials = sorted(special_tokens, key=len, reverse=True)
        self._class_runs = _class_runs()

    def split(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return the piece count per text and all pieces in order. Null texts have no pieces."""
        buffer, offsets = texts_to_buffer(texts)
        chars = np.frombuffer(buffer.decode().encode("utf-32-le"), np.uint32)
        byte_offsets = np.flatnonzero(np.frombuffer(buffer + b"\0", np.uint8) >> 6 != 2)
        text_bounds = byte_offsets.searchsorted(offsets)
        special_spans = byte_offsets.searchsorted(
            self._special_spans(texts, buffer, offsets)
        )

        hard_boundaries = np.zeros(len(byte_offsets), bool)
        hard_boundaries[text_bounds] = hard_boundaries[special_spans] = True
        boundaries = _find_piece_boundaries(
            chars, np.repeat(*self._class_runs)[chars], hard_boundaries
        )
        for start, end in special_spans:
            boundaries[start + 1 : end] = False
        boundaries = np.flatnonzero(boundaries)
        return np.diff(boundaries.searchsorted(text_bounds)), buffer_to_texts(
            buffer, byte_offsets[boundaries]
        )

    def _special_spans(
        self, texts: pa.Array, buffer: bytes, offsets: np.ndarray
    ) -> np.ndarray:
        has_special_token = np.zeros(len(texts), bool)
        for token in self._specials:
            has_special_token |= column_to_numpy(
                pc.match_substring(texts, token).fill_null(False)
            )
        pattern = re.compile(b"|".join(map(re.escape, self._specials)))
        spans = [
            match.span()
            for row in np.flatnonzero(has_special_token)
            for match in pattern.finditer(buffer, *offsets[row : row + 2])
        ]
        return np.array(spans, np.int64).reshape(-1, 2)


def _find_piece_boundaries(
    chars: np.ndarray, classes: np.ndarray, hard_boundaries: np.ndarray
) -> np.ndarray:
    """Return a mask of piece boundaries. No piece crosses a position set in ``hard_boundaries``."""
    boundaries = hard_boundaries.copy()
    is_whitespace = classes == _BLANK
    boundaries[1:-1] |= (classes[1:] != classes[:-1]) & (chars[:-1] != ord(" "))
    boundaries[:-2] |= is_whitespace[:-1] & ~is_whitespace[1:] & ~hard_boundaries[1:-1]
    apostrophes = np.flatnonzero((chars == ord("'")) & boundaries[:-1])
    for suffix in CONTRACTIONS:
        positions = apostrophes
        for offset, letter in enumerate(suffix, 1):
            positions = positions[~hard_boundaries[positions + offset]]
            positions = positions[chars[positions + offset] == ord(letter)]
        boundaries[positions + 1], boundaries[positions + 1 + len(suffix)] = False, True
    return boundaries


def _class_runs() -> tuple[np.ndarray, np.ndarray]:
    """Return the character class of every code point, run-length encoded as values and lengths.

    Each Unicode version adds letters, so the classes come from ``tokenizers``, the library that
    defines the vocabulary file format.
    """
    from tokenizers import Regex, normalizers

    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    code_points = np.delete(np.arange(len(classes), dtype="<u4"), _SURROGATES)
    all_chars = code_points.tobytes().decode("utf-32-le")
    for class_id, pattern in _CLASS_PATTERNS.items():
        class_chars = normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(
            all_chars
        )
        classes[np.frombuffer(class_chars.encode("utf-32-le"), "<u4")] = class_id
    run_starts = find_run_starts(classes)
    return classes[run_starts], np.diff(run_starts, append=len(classes))
