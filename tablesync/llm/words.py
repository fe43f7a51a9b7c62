"""Words of many texts at once, as arrays of 64-bit hashes.

Texts are handled as UTF-8 bytes. Every separator is an ASCII byte, so bytes of longer
characters never split a word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

#: Bytes handled at once; a longer text is handled alone.
BLOCK_BYTES = 1 << 20

_random = np.random.default_rng(20240229)
_BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_IN_WORD = np.uint64(0x9E3779B97F4A7C15)
_BETWEEN_WORDS = np.uint64(0xD6E8FEB86659FD93)


def _byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    found = np.zeros(256, bool)
    for low, high in ranges:
        found[low : high + 1] = True
    return found


#: Everything but white space.
NOT_SPACE = ~_byte_set((0x20, 0x20), (0x09, 0x0D))
#: Letters, digits and all characters beyond ASCII.
ALPHANUMERIC = _byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[0x41:0x5B] = _BYTE_VALUES[0x61:0x7B]


@dataclass
class Words:
    """The words of a block of texts: ``hashes[bounds[i]:bounds[i + 1]]`` are those of text i."""

    hashes: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def blocks(texts: Sequence[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts as UTF-8 (null: empty), about ``BLOCK_BYTES`` at a time, with the first one's position."""
    first, size, block = 0, 0, []
    for i, text in enumerate(texts):
        if block and size >= BLOCK_BYTES:
            yield first, block
            first, size, block = i, 0, []
        block.append(text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b"")
        size += len(block[-1])
    if block:
        yield first, block


def powers(base: np.uint64, count: int) -> np.ndarray:
    """``base`` to the powers 0 to ``count - 1``, modulo 2**64."""
    found = np.full(max(count, 1), base, np.uint64)
    found[0] = 1
    return np.multiply.accumulate(found)


def mixed(values: np.ndarray) -> np.ndarray:
    """The values spread over all 64 bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hashed_words(block: list[bytes], word_bytes: np.ndarray, longest: int | None = None, exact: bool = False) -> Words:
    """Hashes of the words, A-Z read as a-z unless ``exact``; with ``longest``, of each word's first bytes only."""
    data = np.frombuffer(b" ".join(block) + b" ", np.uint8)
    edges = np.flatnonzero(np.diff(word_bytes[data].view(np.int8), prepend=0))
    starts, ends = edges[::2], edges[1::2]
    lengths = ends - starts if longest is None else np.minimum(ends - starts, longest)
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    values = (_BYTE_VALUES if exact else _FOLDED_VALUES)[data[np.repeat(starts, lengths) + place]]
    values *= powers(_IN_WORD, int(lengths.max(initial=0)))[place]
    hashes = mixed(np.add.reduceat(values, first)) if len(starts) else np.zeros(0, np.uint64)
    sizes = np.fromiter(map(len, block), np.int64, len(block)) + 1
    bounds = np.searchsorted(starts, np.concatenate([[0], np.cumsum(sizes)]))
    return Words(hashes, bounds, data, starts, ends)


def rolling(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for every ``width`` consecutive words, whatever text they belong to."""
    count = max(len(hashes) - width + 1, 0)
    found = np.zeros(count, np.uint64)
    for i, factor in enumerate(powers(_BETWEEN_WORDS, width)):
        found += hashes[i : i + count] * factor
    return mixed(found)


def shingle_sets(texts: Sequence[str | None], width: int) -> Iterator[np.ndarray]:
    """Each text's distinct ``width``-word shingles as sorted hashes; a shorter text is one shingle."""
    for _, block in blocks(texts):
        words = hashed_words(block, NOT_SPACE)
        shingles = rolling(words.hashes, width)
        for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
            if b - a >= width:
                yield np.unique(shingles[a : b - width + 1])
            else:
                yield rolling(words.hashes[a:b], b - a) + np.uint64(b - a) if b > a else np.zeros(0, np.uint64)
