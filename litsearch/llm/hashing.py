"""Word hashes of whole texts, computed for a block of texts at once with NumPy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. The hash of a word depends on its bytes alone, so equal words have equal
hashes in every text, task and run. Texts are worked on in blocks of bounded size, so memory
does not grow with the number of rows in an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_table(kind: str, base: int, size: int) -> np.ndarray:
    """base ** i modulo 2 ** 64 for i < size; kept between calls."""
    if len(_powers[kind]) < size:
        steps = np.full(max(size, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind]


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values; each seed gives another one."""
    x = values ^ np.uint64((seed * 0xD1B54A32D192ED03 + 0x8CB92BA72F3D8DD7) & (2**64 - 1))
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


@dataclass
class Block:
    """Some neighbouring rows of a batch. Words and bytes of row i are
    hashes[words[i]:words[i + 1]] and data[edges[i]:edges[i + 1]]."""

    first: int
    data: np.ndarray
    edges: np.ndarray
    hashes: np.ndarray
    words: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.edges) - 1

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.words))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of data[start:end] for each span, from one running sum over the bytes."""
    up = _power_table("up", _BASE, len(data) + 1)
    down = _power_table("down", _BASE_INVERSE, len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def blocks(texts: pa.Array, lower: bool = False, hashed: bool = True) -> Iterator[Block]:
    """Blocks of a text column, in order; a null text counts as empty.

    lower: A to Z count as a to z, no other letters change.
    """
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, content = texts.buffers()
    edges = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    content = np.frombuffer(content, np.uint8) if content is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(edges, edges[first] + BLOCK_BYTES, "right")) - 1)
        data, own = content[edges[first] : edges[last]], edges[first : last + 1] - edges[first]
        if lower:
            data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
        inside = (data != 32) & ((data < 9) | (data > 13))
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        bounds = own[1:-1][(own[1:-1] > 0) & (own[1:-1] < len(data))]
        begins[bounds] = inside[bounds]
        stops[bounds - 1] = inside[bounds - 1]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        words = np.searchsorted(starts, own)
        hashes = span_hashes(data, starts, ends) if hashed else np.zeros(0, np.uint64)
        yield Block(first, data, own, hashes, words, starts, ends)
        first = last


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of `size` neighbouring word hashes, whatever rows they belong to.

    The factors by place are scrambled numbers: sums and differences of a regular series, such as
    powers, cancel each other, and runs of the same few words in another order would look equal.
    """
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count, np.uint64)
    for i, factor in enumerate(mix(np.arange(size, dtype=np.uint64), 11) | np.uint64(1)):
        total += hashes[i : i + count] * factor
    return mix(total)


def shingles(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's word runs of `size` words, and where each row's begin.

    A row with fewer words has its whole sequence as its only shingle; one without words none.
    """
    counts = np.diff(block.words)
    per_row = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    edges = np.concatenate([[0], np.cumsum(per_row)])
    every = windows(block.hashes, size)
    out = np.zeros(edges[-1], np.uint64)
    long = np.repeat(counts >= size, per_row)
    at = np.arange(edges[-1]) - np.repeat(edges[:-1] - block.words[:-1], per_row)
    out[long] = every[at[long]]
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        own = block.hashes[block.words[row] : block.words[row + 1]]
        out[edges[row]] = mix(windows(own, len(own)), len(own))[0]
    return out, edges


def seen_before(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Which hashes equal an earlier one of the same row."""
    keys = mix(hashes) + rows.astype(np.uint64) * np.uint64(_BASE)
    order = np.argsort(keys, kind="stable")
    later = np.zeros(len(keys), bool)
    later[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    return later
