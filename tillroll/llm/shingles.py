"""Sets of word shingles as sorted 64-bit hashes, many texts at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Words in a shingle.
WORDS = 5

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SOLID = np.ones(256, bool)
_SOLID[[9, 10, 11, 12, 13, 32]] = False
_rng = np.random.default_rng(20)
_PLACE = _rng.integers(1, 2**63, WORDS, dtype=np.uint64) | np.uint64(1)

#: A word's hash is its polynomial modulo each of two primes. Modulo a power of
#: two, some regular words would share it whatever the base.
_PRIMES = (2**31 - 1, 2**31 - 19)
_BASES = tuple(int(b) for b in _rng.integers(2**20, 2**30, 2))
_BYTE = _rng.integers(1, 2**30, 256, dtype=np.int64)
_powers: list[np.ndarray] = [np.ones(1, np.int64)] * 4


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _grow(size: int) -> list[np.ndarray]:
    """Powers of each base modulo its prime, and of each base's inverse."""
    for i, prime in enumerate(_PRIMES):
        for j, base in enumerate((_BASES[i], pow(_BASES[i], -1, prime))):
            known = _powers[2 * i + j]
            while len(known) < size:
                known = np.concatenate([known, known * pow(base, len(known), prime) % prime])
            _powers[2 * i + j] = known
    return _powers


def _word_hashes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hashes of all words of a text at once, from running sums."""
    powers, halves = _grow(len(data) + 1), []
    for i, prime in enumerate(_PRIMES):
        total = np.concatenate([[0], np.cumsum(_BYTE[data] * powers[2 * i][: len(data)] % prime)])
        halves.append(((total[ends] - total[begins]) % prime * powers[2 * i + 1][begins] % prime).astype(np.uint64))
    return _mix(halves[0] << np.uint64(32) | halves[1])


def slices(batch: pa.RecordBatch, text: int, most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``most`` bytes of text each."""
    size = np.cumsum([len(t) if t is not None else 0 for t in batch.column(text).cast(pa.binary()).to_pylist()] or [0])
    begin = 0
    while begin < len(batch):
        done = size[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(size, done + most)))
        yield batch.slice(begin, end - begin)
        begin = end


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """The distinct shingles of each text: ``WORDS`` words in a row, A-Z in
    lower case. A text of fewer words is one shingle, one without words none."""
    raw = [(t or "").encode() for t in texts]
    data = _LOWER[np.frombuffer(b"\n".join([*raw, b""]), np.uint8)]
    solid = _SOLID[data]
    edge = np.diff(np.concatenate([[0], solid.view(np.int8)]))
    begins, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    words = _word_hashes(data, begins, ends)
    bounds = np.searchsorted(begins, np.cumsum([0, *[len(r) + 1 for r in raw]]))
    whole = np.zeros(max(0, len(words) - WORDS + 1), np.uint64)
    for j in range(WORDS):
        whole += words[j : j + len(whole)] * _PLACE[j]
    whole = _mix(whole)
    out = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= WORDS:
            out.append(np.unique(whole[a : b - WORDS + 1]))
        else:
            out.append(_mix(np.sum(words[a:b] * _PLACE[: b - a], keepdims=True, dtype=np.uint64)) if b > a else words[:0])
    return out
