"""Word shingles of whole texts as sets of 64-bit hashes, computed per Arrow batch.

Words are maximal runs of bytes other than space and tab to carriage return,
with A-Z lower-cased. A text's set holds the hashes of its distinct five-word
shingles; a text of one to four words has its whole word sequence as its only
shingle, and a null text or one without words has the empty set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORDS_PER_SHINGLE = 5

# Texts are hashed together up to this many bytes at a time, which bounds the
# working arrays; a longer text is hashed alone.
CHUNK_BYTES = 1 << 20

_U = np.uint64
_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[0x41:0x5B] += _U(32)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit affects every output bit."""
    x = x + _U(0x9E3779B97F4A7C15)
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_PLACE = mix(np.arange(1, WORDS_PER_SHINGLE + 1, dtype=np.uint64)) | _U(1)


def _word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in ``data`` and the number of words before each start."""
    inside = ~_SEPARATOR[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    cut = starts[starts < len(data)]
    first[cut] = inside[cut]
    word_at = np.flatnonzero(first)
    words_before = np.searchsorted(word_at, starts)
    if not len(word_at):
        return np.empty(0, np.uint64), words_before
    at = np.flatnonzero(inside)
    heads = np.searchsorted(at, word_at)
    lengths = np.diff(np.append(heads, len(at)))
    place = (at - np.repeat(word_at, lengths)).astype(np.uint64)
    letters = mix(_LOWER[data[at]] + (place << _U(8)))
    return mix(np.add.reduceat(letters, heads)), words_before


def _chunks(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    low, n = 0, len(offsets) - 1
    while low < n:
        high = int(np.searchsorted(offsets, offsets[low] + CHUNK_BYTES, side="right")) - 1
        high = min(max(high, low + 1), n)
        yield low, high
        low = high


def shingle_sets(texts: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
    """Yield the sorted distinct shingle hashes of each text, in order."""
    for part in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        part = part.cast(pa.large_string()).fill_null("")
        if not len(part):
            continue
        _, offsets, data = part.buffers()
        offsets = np.frombuffer(offsets, np.int64)[part.offset:part.offset + len(part) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
        for low, high in _chunks(offsets):
            words, bounds = _word_hashes(data[offsets[low]:offsets[high]],
                                         offsets[low:high + 1] - offsets[low])
            n = len(words) - WORDS_PER_SHINGLE + 1
            runs = np.zeros(max(n, 0), np.uint64)
            for k in range(WORDS_PER_SHINGLE if n > 0 else 0):
                runs += words[k:k + n] * _PLACE[k]
            runs = mix(runs)
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                if b - a >= WORDS_PER_SHINGLE:
                    yield np.unique(runs[a:b - WORDS_PER_SHINGLE + 1])
                elif b > a:
                    yield mix((words[a:b] * _PLACE[:b - a]).sum(keepdims=True) + _U(b - a))
                else:
                    yield np.empty(0, np.uint64)
