"""Words, lines and their hashes over whole Arrow text columns, without a Python loop per row.

A text column's UTF-8 bytes lie in one buffer, so word and line borders of
thousands of documents come from a few numpy passes over that buffer. Blocks
bound the memory of those passes; only a single longer text makes a longer
block, and its hashes are still computed in bounded segments.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_SEGMENT = 1 << 17
#: Powers of a hash base that a task keeps.
_KEPT_POWERS = 1 << 19
_WORD = 1 << 64

#: Separators of words: space, tab, newline, vertical tab, form feed, carriage return.
WHITE = np.zeros(256, bool)
WHITE[[32, 9, 10, 11, 12, 13]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def _random_bytes(seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95, 0x2545F4914F6CDD1D)
_TABLES = [_random_bytes(seed) for seed in range(len(_BASES))]
_FOLDED = [table[LOWER] for table in _TABLES]
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def _powers(n: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of a hash base and of its inverse, modulo 2**64."""
    have = _POWERS.get(seed)
    if have is None or len(have[0]) < n:
        size = max(n, _SEGMENT + 1)
        out = []
        for base in (_BASES[seed], pow(_BASES[seed], -1, _WORD)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            out.append(np.cumprod(steps, dtype=np.uint64))
        have = (out[0], out[1])
        if size <= _KEPT_POWERS:
            _POWERS[seed] = have
    return have


@dataclass
class Block:
    """Some rows of a text column: ``offsets`` mark each row's bytes in ``data``; null texts are empty."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def totals(self, flags: np.ndarray) -> np.ndarray:
        """Number of set byte flags in each row."""
        sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return np.diff(sums[self.offsets])


@dataclass
class Spans:
    """Ascending spans of bytes in a block; ``bounds`` holds the first span of each row and the total."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text column into blocks of whole rows of about ``size`` bytes."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    if not len(texts):
        return
    wide = pa.types.is_large_string(texts.type)
    _, places, data = texts.buffers()
    offsets = np.frombuffer(places, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield Block(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end
    pa.default_memory_pool().release_unused()


def words(block: Block, between: np.ndarray = WHITE) -> Spans:
    """Maximal runs of bytes other than white space (or the bytes marked in ``between``), within each row."""
    n = len(block.data)
    solid = np.zeros(n + 2, bool)
    np.logical_not(between[block.data], out=solid[1:-1])
    opens, closes = solid[1:-1] & ~solid[:-2], solid[1:-1] & ~solid[2:]
    inner = block.offsets[(block.offsets > 0) & (block.offsets < n)]
    opens[inner] = solid[1:-1][inner]
    closes[inner - 1] = solid[1:-1][inner - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Spans(starts, ends, np.searchsorted(starts, block.offsets))


def lines(block: Block) -> Spans:
    """The pieces of each row between newlines; an empty row is one empty line."""
    breaks = np.flatnonzero(block.data == 10)
    row_of = np.searchsorted(block.offsets, breaks, "right") - 1
    counts = np.bincount(row_of, minlength=block.rows) + 1
    bounds = np.concatenate(([0], np.cumsum(counts)))
    starts, ends = np.empty(bounds[-1], np.int64), np.empty(bounds[-1], np.int64)
    first, last = np.zeros(len(starts), bool), np.zeros(len(starts), bool)
    first[bounds[:-1]], last[bounds[1:] - 1] = True, True
    starts[first], starts[~first] = block.offsets[:-1], breaks + 1
    ends[last], ends[~last] = block.offsets[1:], breaks
    return Spans(starts, ends, bounds)


def stripped(block: Block, spans: Spans) -> Spans:
    """The same spans without white space at both ends (an empty span where nothing is left)."""
    solid = np.flatnonzero(~WHITE[block.data])
    if not len(solid):
        return Spans(spans.starts, spans.starts, spans.bounds)
    low, high = np.searchsorted(solid, spans.starts), np.searchsorted(solid, spans.ends) - 1
    empty = high < low
    starts = np.where(empty, spans.starts, solid[np.minimum(low, len(solid) - 1)])
    ends = np.where(empty, spans.starts, solid[high] + 1)
    return Spans(starts, ends, spans.bounds)


def hashes(block: Block, spans: Spans, fold_case: bool = False, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each span's bytes; ``fold_case`` reads A-Z as a-z."""
    table = (_FOLDED if fold_case else _TABLES)[seed]
    starts, ends, n = spans.starts, spans.ends, len(spans.starts)
    out = np.empty(n, np.uint64)
    i = 0
    while i < n:
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _SEGMENT, "right")))
        low, high = starts[i], max(ends[j - 1], starts[i])
        powers, inverse = _powers(int(high - low) + 1, seed)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(table[block.data[low:high]] * powers[: high - low], out=sums[1:])
        a, b = starts[i:j] - low, ends[i:j] - low
        out[i:j] = (sums[b] - sums[a]) * inverse[np.minimum(a, len(inverse) - 1)]
        i = j
    return mix(out + (ends - starts).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def window_hashes(values: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """A hash of every ``width`` consecutive values, in order; shorter input has none."""
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    base = np.uint64(_BASES[seed])
    if width <= 8:
        out = values[:n].copy()
        for j in range(1, width):
            out = out * base + values[j : j + n]
        return mix(out)
    powers, inverse = _powers(len(values) + 1, seed)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * powers[: len(values)], dtype=np.uint64)))
    return mix((sums[width:] - sums[:n]) * inverse[:n])


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """A hash of the values in each range, in order; equal for equal sequences at any place."""
    powers, inverse = _powers(len(values) + 1, seed)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * powers[: len(values)], dtype=np.uint64)))
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def whole_windows(spans: Spans, width: int) -> np.ndarray:
    """For each start of :func:`window_hashes` over a block, whether the window lies within one row."""
    n = len(spans.starts) - width + 1
    if n <= 0:
        return np.zeros(0, bool)
    row = spans.rows
    return row[:n] == row[width - 1 :]


def covered(starts: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of ``n`` items lie in a window of ``width`` items that begins at one of ``starts``."""
    steps = np.zeros(n + width + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + width, -1)
    return np.cumsum(steps[:n]) > 0


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = ranked[1:] == ranked[:-1]
    out = np.empty(len(keys), bool)
    out[order] = same[1:] | same[:-1]
    return out
