"""Words and word shingles of whole texts as 64-bit hashes, computed with numpy.

A word is a maximal run of bytes other than blank and the controls 0x09 to
0x0D. Every word gets a polynomial hash over its UTF-8 bytes (from one running
sum over the text), and a shingle mixes the hashes of its words in order. Equal
words and shingles have equal hashes everywhere; different ones collide with a
probability of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_PIECE = 1 << 16  # bytes hashed at once, so that working memory does not follow the text's length
_BASE = 0x9E3779B97F4A7C15
_SPACES = np.zeros(256, dtype=bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
_U64 = np.uint64


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = h ^ (h >> _U64(33))
    h = h * _U64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> _U64(33))
    h = h * _U64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> _U64(33))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_BASE, 2 * _PIECE)
_INVERSE = _powers(pow(_BASE, -1, 1 << 64), 2 * _PIECE)
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_BYTES_LOWER = _BYTES.copy()
_BYTES_LOWER[65:91] = _BYTES[97:123]


def _pieces(data: bytes) -> Iterator[bytes]:
    """The text cut into pieces at blanks; a longer word stays whole."""
    start = 0
    while len(data) - start > _PIECE:
        cut = start + _PIECE
        found = np.flatnonzero(_SPACES[np.frombuffer(data, np.uint8, _PIECE, start)])
        if found.size:
            cut = start + int(found[-1]) + 1
        else:
            while cut < len(data) and not _SPACES[data[cut]]:
                cut += 1
        yield data[start:cut]
        start = cut
    yield data[start:]


def word_hashes(data: bytes, lower: bool = False) -> np.ndarray:
    """Hash of every word in order; ``lower`` reads A-Z as a-z."""
    table = _BYTES_LOWER if lower else _BYTES
    found = []
    for piece in _pieces(data):
        raw = np.frombuffer(piece, dtype=np.uint8)
        inside = np.zeros(raw.size + 2, dtype=np.int8)
        inside[1:-1] = ~_SPACES[raw]
        edges = np.diff(inside)
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        if not starts.size:
            continue
        powers, inverse = _POWERS, _INVERSE
        if raw.size > powers.size:
            powers, inverse = _powers(_BASE, raw.size), _powers(pow(_BASE, -1, 1 << 64), raw.size)
        sums = np.zeros(raw.size + 1, dtype=np.uint64)
        np.cumsum(table[raw] * powers[: raw.size], out=sums[1:])
        found.append(mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64)))
    return np.concatenate(found) if found else np.zeros(0, dtype=np.uint64)


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every window of ``width`` words; a shorter sequence is one shingle, none gives none."""
    if not words.size:
        return words
    span = min(width, words.size)
    total = np.full(words.size - span + 1, span, dtype=np.uint64)
    for i in range(span):
        total = mix(total + words[i : words.size - span + 1 + i])
    return total


def shingle_set(data: bytes, width: int, lower: bool = True) -> np.ndarray:
    """Distinct shingle hashes of a text, ascending."""
    return np.unique(shingle_hashes(word_hashes(data, lower), width))
