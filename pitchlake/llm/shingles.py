"""Word shingles of a text as sorted 64-bit numbers, and sketches of them.

Words are runs of characters other than ASCII white space, with A-Z in lower case.
A text's shingles are its distinct runs of five words; a shorter text is one shingle,
and a text without words has none.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

from pitchlake.llm.tables import mix

SHINGLE_WORDS = 5

_BLOCK = 1 << 20
_WHITE = re.compile(rb"[\x20\x09-\x0d]")
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
# A random number for each byte; 0 for white space; the same for both cases of a letter.
_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * _GOLDEN)
_BYTES[ord("A") : ord("Z") + 1] = _BYTES[ord("a") : ord("z") + 1]
_IS_WHITE = np.zeros(256, bool)
_IS_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_WORD_PLACES = mix(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)


def _blocks(raw: bytes) -> Iterator[bytes]:
    """Parts of about a megabyte, cut at white space, so that working memory stays small."""
    start = 0
    while start < len(raw):
        cut = _WHITE.search(raw, start + _BLOCK) if len(raw) > start + _BLOCK else None
        end = cut.start() if cut else len(raw)
        yield raw[start:end]
        start = end


def _word_hashes(raw: bytes) -> np.ndarray:
    codes = np.frombuffer(raw, np.uint8)
    letter = ~_IS_WHITE[codes]
    first = letter.copy()
    first[1:] &= ~letter[:-1]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.empty(0, np.uint64)
    word = np.maximum(np.cumsum(first) - 1, 0)
    place = (np.arange(len(codes)) - starts[word]).astype(np.uint64)
    weight = (place + np.uint64(1)) * _GOLDEN
    weight = (weight ^ (weight >> np.uint64(29))) | np.uint64(1)
    return mix(np.add.reduceat(np.where(letter, _BYTES[codes] * weight, np.uint64(0)), starts))


def shingles(text: str | None) -> np.ndarray:
    """The distinct shingles of a text, sorted."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = np.concatenate([_word_hashes(block) for block in _blocks(raw)] or [np.empty(0, np.uint64)])
    n = len(words)
    if n < SHINGLE_WORDS:
        whole = (words * _WORD_PLACES[:n]).sum(dtype=np.uint64) + np.uint64(n)
        return mix(np.array([whole], np.uint64)) if n else words
    runs = sum(words[k : n - SHINGLE_WORDS + 1 + k] * _WORD_PLACES[k] for k in range(SHINGLE_WORDS))
    return np.unique(mix(runs))


def set_id(elements: np.ndarray) -> int:
    """A signed 64-bit number that stands for the whole set."""
    total = np.array([mix(elements ^ _GOLDEN).sum(dtype=np.uint64) + np.uint64(len(elements))], np.uint64)
    return int(mix(total).view(np.int64)[0])


def sketch(elements: np.ndarray, size: int) -> np.ndarray:
    """Fast similarity sketch: ``size`` coordinates, each equal in two sketches with the sets' similarity.

    In each of the first ``size`` rounds every element falls into a random bin; in
    round ``size + i`` all elements fall into bin i, so every bin is filled in the
    end. A bin keeps the smallest pair of round and hash. Sets with many elements
    need only a few rounds.
    """
    best = np.full(size, np.iinfo(np.uint64).max, np.uint64)
    step = 2 + size // len(elements)
    for first in range(0, 2 * size, step):
        rounds = np.arange(first, min(first + step, 2 * size), dtype=np.uint64)[:, None]
        hashed = mix(elements[None, :] + (rounds + np.uint64(1)) * _GOLDEN)
        bins = np.where(rounds < size, (hashed >> np.uint64(48)) * np.uint64(size) >> np.uint64(16), rounds - np.uint64(size))
        np.minimum.at(best, bins.ravel().astype(np.int64), ((rounds << np.uint64(48)) | (hashed & np.uint64((1 << 48) - 1))).ravel())
        if best.max() != np.iinfo(np.uint64).max:
            break
    return best


def band_keys(coordinates: np.ndarray, bands: int) -> np.ndarray:
    """One signed 64-bit key for each band of coordinates."""
    rows = coordinates.reshape(bands, -1)
    places = mix(np.arange(1, rows.shape[1] + 1, dtype=np.uint64)) | np.uint64(1)
    numbers = np.arange(bands, dtype=np.uint64) * _GOLDEN
    return mix((mix(rows) * places).sum(axis=1, dtype=np.uint64) + numbers).view(np.int64)
