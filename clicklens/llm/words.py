"""Words of whole texts as 64-bit hashes, computed with numpy straight from
the UTF-8 bytes of an Arrow column, so that no word becomes a Python object.

A word is a maximal run of bytes other than space and \\t \\n \\v \\f \\r.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Odd multipliers of the polynomial hashes over bytes and over words.
BYTE_FACTOR = 0x9E3779B97F4A7C15
WORD_FACTOR = 0xD6E8FEB86659FD93

#: For each byte whether it is part of a word.
NOT_SPACE = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])

#: Bytes of text hashed at a time; one longer text is a block of its own.
BLOCK_BYTES = 1 << 20


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits; a bijection."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its n + 1 offsets into them; a
    null is an empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[ends[0] : ends[-1]], ends - ends[0]


def blocks(ends: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts that hold at most `limit` bytes, or one text."""
    first = 0
    while first < len(ends) - 1:
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, "right")) - 1)
        yield first, last
        first = last


def hash_words(raw: np.ndarray, ends: np.ndarray, letters: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a block of texts, in order, and the n + 1 word
    positions at which the texts begin. `ends` are offsets into `raw`;
    `letters` tells for each of the 256 bytes whether it belongs to a word."""
    if not len(raw):
        return np.zeros(0, np.uint64), np.zeros(len(ends), np.int64)
    inside = letters[raw]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    borders = ends[:-1][ends[:-1] < len(raw)]
    begins[borders] = inside[borders]
    starts = np.flatnonzero(begins)
    counts = np.searchsorted(starts, ends)
    if not len(starts):
        return np.zeros(0, np.uint64), counts
    raw, inside, starts = raw[starts[0] :], inside[starts[0] :], starts - starts[0]
    place = np.arange(len(raw)) - np.repeat(starts, np.diff(np.append(starts, len(raw))))
    powers = np.cumprod(np.full(int(place.max()) + 1, BYTE_FACTOR, np.uint64))
    values = powers[place] * (raw.astype(np.uint64) + np.uint64(1)) * inside
    return mix(np.add.reduceat(values, starts)), counts


def double(hashes: np.ndarray, shift: int) -> np.ndarray:
    """Hashes of the windows made of each window and the one `shift` words
    later. Windows of n words become windows of n + shift words."""
    if len(hashes) <= shift:
        return np.zeros(0, np.uint64)
    return mix(hashes[:-shift] * np.uint64(WORD_FACTOR) + hashes[shift:])
