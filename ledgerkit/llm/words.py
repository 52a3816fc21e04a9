"""Words and word shingles of texts as 64-bit hashes, for use inside Spark tasks.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return, with A-Z lower-cased. Many texts are hashed in one numpy pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_CHUNK_BYTES = 2_000_000


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_LETTER = mix(np.arange(1, 257, dtype=np.uint64))


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``, modulo 2**64."""
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def text_chunks(texts: list, most: int = _CHUNK_BYTES) -> Iterator[list]:
    """Cut a batch into runs of whole texts of about two megabytes (or ``most``), to bound memory."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most:
            yield texts[start:i]
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield texts[start:]


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, text after text, and where each text's words begin
    (``len(texts) + 1`` positions)."""
    joined = b"\n".join(texts).lower() + b"\n"
    data = np.frombuffer(joined, dtype=np.uint8)
    edges = np.flatnonzero(np.diff(~_SPACE[data], prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_LETTER[data] * _powers(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, len(data))[starts])
    text_starts = np.cumsum([0] + [len(t) + 1 for t in texts])
    return hashes, np.searchsorted(starts, text_starts)


def shingle_sets(texts: list[bytes], width: int) -> Iterator[np.ndarray]:
    """The distinct shingles of ``width`` words of each text, sorted. A text with fewer
    words has its whole sequence as its one shingle; one without words has none."""
    for chunk in text_chunks(texts):
        words, bounds = word_hashes(chunk)
        grams = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
        for i in range(width):
            grams += words[i:i + len(grams)] * np.uint64(_BASE * (2 * i + 3) % (1 << 64) | 1)
        grams = mix(grams)
        for lo, hi in zip(bounds[:-1], bounds[1:]):
            if hi - lo >= width:
                yield np.unique(grams[lo:hi - width + 1])
            elif hi > lo:
                short = words[lo:hi] * mix(np.arange(1, hi - lo + 1, dtype=np.uint64))
                yield mix(np.array([short.sum(dtype=np.uint64) + np.uint64(hi - lo)]))
            else:
                yield np.empty(0, dtype=np.uint64)
