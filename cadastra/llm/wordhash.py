"""Words of texts as numbers, for a whole batch of texts at once.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  The 64-bit hash of a word depends on its bytes
alone, so equal words have equal hashes wherever they stand.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Bytes hashed together; texts are joined up to this size, longer ones stand alone.
CHUNK = 1 << 19

#: Sums of powers modulo 2**64 are equal for some words of a thousand letters and more, so longer words have a hash of another kind.
LONG_WORD = 64

ODD = np.uint64(0x9E3779B97F4A7C15)
MIXER = np.uint64(0xD6E8FEB86659FD93)
HALF = np.uint64(32)

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mixed(values: np.ndarray) -> np.ndarray:
    """Hashes whose every bit depends on every bit of the values."""
    values = values * ODD
    values ^= values >> HALF
    values *= MIXER
    values ^= values >> HALF
    return values


_BYTE = mixed(np.arange(1, 257, dtype=np.uint64))
_BASE = 0x2545F4914F6CDD1D
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd base modulo 2**64, and of its inverse."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2 ** 64))):
            steps = np.full(max(n, CHUNK + 1), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers[0][:n], _powers[1][:n]


@dataclass
class Words:
    """Words of several texts: hashes, first byte and end in ``data``, and where each text's words begin."""

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def words_of(texts: list[bytes], lower: bool = False) -> Words:
    """The words of every text; ``lower`` turns A-Z into a-z first."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    if lower:
        data = _LOWER[data]
    space = _SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    if not space[0]:
        edges = np.concatenate([[0], edges])
    starts, ends = edges[0::2], edges[1::2]
    power, inverse = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * power[:-1], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * inverse[starts])
    for i in np.flatnonzero(ends - starts > LONG_WORD):
        hashes[i] = int.from_bytes(hashlib.blake2b(data[starts[i]:ends[i]], digest_size=8).digest(), "little")
    sizes = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
    return Words(data, hashes, starts, ends, np.searchsorted(starts, np.concatenate([[0], np.cumsum(sizes)])))


def sequences(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` numbers."""
    size, out = 1, hashes
    while size < length:
        step = min(size, length - size)
        out = out[:-step] * MIXER + out[step:]
        out ^= out >> HALF
        out *= ODD
        size += step
    return out


def chunks(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """UTF-8 texts in runs of about ``CHUNK`` bytes, each with the number of its first text; a null text is empty."""
    first, held, size = 0, [], 0
    for number, text in enumerate(texts):
        data = (text.as_py() or "").encode("utf-8")
        if held and size + len(data) > CHUNK:
            yield first, held
            first, held, size = number, [], 0
        held.append(data)
        size += len(data) + 1
    if held:
        yield first, held
