"""Vectorised character operations on batches of texts, avoiding per-character Python loops."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# End-of-text sentinel. It is one above the highest Unicode code point, so no text can contain it.
TEXT_END = 0x110000
CODE_POINT_BITS = 21

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and code point of every character.

    Each text is terminated with ``TEXT_END``, so even an empty text has an entry.
    """
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    chars = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    text_indices = np.repeat(np.arange(len(texts)), lengths + 1)
    return text_indices, np.insert(chars, lengths.cumsum(), TEXT_END)


def ngram_hashes(texts: Sequence[str], longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and 48-bit hash of each character n-gram of length 1 to ``longest``."""
    text_indices, chars = code_points(texts)
    index_arrays = [text_indices[:0]]
    hash_arrays = [text_indices[:0]]
    hashes = np.ones(len(chars), np.uint64)
    for offset in range(min(longest, len(chars))):
        num_ngrams = len(chars) - offset
        hashes = _mix_hash(_mix_hash(hashes[:num_ngrams]) ^ chars[offset:])
        in_same_text = text_indices[:num_ngrams] == text_indices[offset:]
        index_arrays.append(text_indices[offset:][in_same_text])
        hash_arrays.append((hashes[in_same_text] >> np.uint64(16)).astype(np.int64))
    return np.concatenate(index_arrays), np.concatenate(hash_arrays)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * _MULTIPLIER
    return values ^ (values >> np.uint64(31))
