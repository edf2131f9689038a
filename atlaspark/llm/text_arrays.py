"""Numpy views of Arrow text columns: UTF-8 bytes, word hashes and word n-grams.

Executor-side helpers. A batch of texts is handled as one byte array with text
offsets, in pieces of about ``PIECE_BYTES`` (one text at least, however long).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 19

# Words are runs of bytes other than space, tab, newline, vertical tab, form feed and carriage return.
_IS_WORD = np.ones(256, bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_powers = (np.empty(0, np.uint64), np.empty(0, np.uint64))


def utf8_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column (null: empty) and the n + 1 offsets of its texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if len(column) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def pieces(data: np.ndarray, offsets: np.ndarray, size: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first text, end text, bytes, offsets) of runs of whole texts of about ``size`` bytes."""
    first = 0
    while first < len(offsets) - 1:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits depend on all of the input's."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64, for n positions."""
    global _powers
    if len(_powers[0]) < n:
        size = max(PIECE_BYTES, 1 << (n - 1).bit_length())
        made = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            table = np.ones(size, np.uint64)
            done = 1
            while done < size:
                table[done : 2 * done] = table[:done] * np.uint64(pow(base, done, 1 << 64) & _MASK)
                done *= 2
            made.append(table)
        _powers = (made[0], made[1])
    return _powers


def word_hashes(data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray = _IS_WORD) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and the n + 1 word offsets of the texts.

    ``kinds`` gives the kind of each byte: a word is a run of one kind other than 0.
    """
    if len(data) == 0:
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    kind = kinds[data]
    changes = np.ones(len(data) + 1, bool)
    changes[1:-1] = kind[1:] != kind[:-1]
    changes[offsets] = True  # words do not run over the ends of texts
    filled = kind != 0
    starts = np.flatnonzero(changes[:-1] & filled)
    ends = np.flatnonzero(changes[1:] & filled)
    powers, inverses = _power_tables(len(data))
    terms = (data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)]
    sums = np.cumsum(terms)
    hashes = (sums[ends] - sums[starts] + terms[starts]) * inverses[starts]
    return mix(hashes), np.searchsorted(starts, offsets)


def shingles(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` consecutive words, and their offsets by text.

    A text of fewer words (one at least) has one shingle of all its words.
    """
    counts = np.diff(offsets)
    factors = [np.uint64(pow(_BASE, 3 * j + 1, 1 << 64)) for j in range(size)]
    sums = np.zeros(len(words), np.uint64)
    for j, factor in enumerate(factors[: len(words)]):
        sums[: len(words) - j] += words[j:] * factor
    whole = np.arange(len(words)) <= np.repeat(offsets[1:] - size, counts)
    short = np.flatnonzero((counts > 0) & (counts < size))
    first = offsets[short]
    whole[first] = True
    sums[first] = 0
    for j, factor in enumerate(factors):
        there = counts[short] > j
        sums[first[there]] += words[first[there] + j] * factor
    sizes = np.where(counts >= size, counts - size + 1, counts > 0)
    return mix(sums[whole]), np.concatenate([[0], np.cumsum(sizes)])


def joined_ids(texts: list[list], known: dict, learn: Callable[[set], None]) -> list[bytes]:
    """The packed ids of each text's words in a row; ``learn`` adds words that ``known`` lacks."""
    new = set().union(*texts).difference(known)
    if new:
        learn(new)
    return [b"".join(map(known.__getitem__, words)) for words in texts]
