"""Words of many texts at once, as numpy arrays over their UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: ASCII white space separates words; every other byte, so every non-ASCII letter, belongs to one.
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Lower-cases A to Z and leaves every other byte alone.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Lower-cases A to Z and turns every ASCII byte that is no letter or digit into a space.
ALNUM = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in LOWER)

_ODD = np.uint64(0x9E3779B97F4A7C15)
_CODES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CHUNK = 1 << 21


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word ``data[start:end]``: a polynomial over its bytes, from one prefix sum."""
    base = int(_ODD)
    up, down = powers(base, len(data) + 1), powers(pow(base, -1, 1 << 64), len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def slices(texts: pa.ChunkedArray | pa.Array, size: int = _CHUNK) -> Iterator[tuple[int, list[bytes]]]:
    """Whole texts in runs of about ``size`` bytes, with the row each run starts at; null counts as empty."""
    first, held, total = 0, [], 0
    for i, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        held.append(text or b"")
        total += len(held[-1])
        if total >= size:
            yield first, held
            first, held, total = i + 1, [], 0
    if held:
        yield first, held


def split(texts: list[bytes], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and how many words each text has."""
    joined = b"\n".join(texts)
    data = np.frombuffer(joined.translate(LOWER) if lower else joined, np.uint8)
    edge = np.diff(np.concatenate(([True], SPACE[data], [True])).astype(np.int8))
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    bounds = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return word_hashes(data, starts, ends), np.diff(np.searchsorted(starts, bounds))
