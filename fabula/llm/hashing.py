"""64-bit hashes of words and word sequences, computed with numpy over UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_random = np.random.default_rng(20)
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LETTER = _random.integers(1, 2**63, 256, np.uint64) | np.uint64(1)
LETTER[SPACE] = 0
PLACE = _random.integers(1, 2**63, 4096, np.uint64) | np.uint64(1)  # longer words use it again
PIECE = 1 << 20  # bytes hashed at a time


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: bytes) -> np.ndarray:
    """A hash for each word of a UTF-8 text, words being separated by ASCII white space."""
    if len(text) > PIECE:
        return np.concatenate([piece_hashes(text[begin:end]) for begin, end in pieces(text)])
    return piece_hashes(text)


def piece_hashes(text: bytes) -> np.ndarray:
    data = np.frombuffer(text, np.uint8)
    blank = SPACE[data]
    first = ~blank
    first[1:] &= blank[:-1]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.empty(0, np.uint64)
    place = np.arange(len(data)) - starts[np.maximum(np.cumsum(first) - 1, 0)]
    return mixed(np.add.reduceat(LETTER[data] * PLACE[place & 4095], starts))


def pieces(text: bytes) -> Iterator[tuple[int, int]]:
    """Spans of about PIECE bytes that end between words."""
    begin = 0
    while begin < len(text):
        end = begin + PIECE
        while end < len(text) and not SPACE[text[end]]:
            end += 1
        yield begin, min(end, len(text))
        begin = end


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` consecutive words."""
    n = len(words) - length + 1
    if n < 1:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(length):
        total += words[i:i + n] * PLACE[i]
    return mixed(total)


def utf8_texts(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text of an Arrow column, a null giving none."""
    for text in column.cast(pa.binary()):
        yield text.as_py() or b""
