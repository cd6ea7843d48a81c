"""Best-fit packing of tokenized documents into training sequences of a fixed length.

Documents are cut into pieces, pieces are dealt into groups of bounded size,
and each group is packed on its own, so one task never holds more than a group.
A group starts from the best-fit solution. While that is above the lower bound,
bin completion looks for a better one: it fills bins around the largest piece
left, first with a few full fillings and then with all of them, and gives up a
branch as soon as its waste exceeds what a better solution could afford.

A null or empty text is a document of only the end mark.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuskit.llm.staging import row_key, written
from corpuskit.llm.tokens import token_ids, vocabulary_path

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
#: Pieces packed together; a group wastes at most about one sequence more than the whole would.
GROUP_PIECES = 40_000
#: Fillings that bin completion may try in a group before it keeps the best solution found.
SEARCH_STEPS = 20_000

_PIECE = pa.schema([
    ("row", pa.int64()), ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
    ("ids_crc32", pa.int64()),
])


def _pieces(batches: Iterator[pa.RecordBatch], path: str, size: int, end: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns: list[list] = [[] for _ in _PIECE]
        for row, doc, ids in zip(
            batch.column("row").to_pylist(), batch.column("doc_id").to_pylist(), token_ids(batch.column("text"), path),
            strict=True,
        ):
            ids = np.append(ids, np.uint32(end)).astype("<u4")
            start, stop, piece = 0, len(ids) % size or size, 0
            while start < len(ids):
                values = (row, doc, piece, start, stop - start, zlib.crc32(ids[start:stop].tobytes()))
                for column, value in zip(columns, values, strict=True):
                    column.append(value)
                start, stop, piece = stop, stop + size, piece + 1
        yield pa.record_batch(columns, schema=_PIECE)


def best_fit(lengths: np.ndarray, size: int) -> list[list[int]]:
    """Place pieces, longest first, each into the fullest open bin that still takes it."""
    open_bins: list[list[list[int]]] = [[] for _ in range(size + 1)]
    room, bins = 0, []
    for n in np.sort(lengths)[::-1].tolist():
        fitting = room >> n
        if fitting:
            left = n + (fitting & -fitting).bit_length() - 1
            chosen = open_bins[left].pop()
            if not open_bins[left]:
                room &= ~(1 << left)
        else:
            left, chosen = size, []
            bins.append(chosen)
        chosen.append(n)
        if left > n:
            open_bins[left - n].append(chosen)
            room |= 1 << (left - n)
    return bins


def least_bins(lengths: np.ndarray, size: int) -> int:
    """A lower bound on the number of bins: pieces over half a bin need their own, the rest must fit beside them."""
    counts = np.bincount(lengths, minlength=size + 1)
    number, total = np.cumsum(counts), np.cumsum(counts * np.arange(size + 1))
    half, bound = size // 2, int(-(-total[-1] // size))
    for small in range(half + 1):
        below = max(small - 1, 0)
        alone = number[size] - number[size - small]
        large, large_sum = number[size - small] - number[half], total[size - small] - total[half]
        middle = total[half] - total[below]
        more = max(0, -(-int(middle - (large * size - large_sum)) // size))
        bound = max(bound, int(alone + large) + more)
    return bound


def _fillings(counts: list[int], present: int, room: int) -> list[tuple[int, ...]]:
    """The fullest sets of at most three pieces that fit into ``room``, fullest first."""

    def largest(most: int) -> int:
        return (present & ((1 << (most + 1)) - 1)).bit_length() - 1 if most > 0 else 0

    single = max(largest(room), 0)
    if not single:
        return [()]
    found = [(single,)]
    if single == room:
        return found
    best = single
    first = single
    while first > 0 and 2 * first >= best - first:
        second = max(largest(min(room - first, first)), 0)
        if second == first and counts[first] < 2:
            second = max(largest(first - 1), 0)
        if second and first + second > single:
            found.append((first, second))
            best = max(best, first + second)
            third = max(largest(min(room - first - second, second)), 0)
            if third and counts[third] > (third == first) + (third == second):
                found.append((first, second, third))
                best = max(best, first + second + third)
        if best == room:
            break
        first = max(largest(first - 1), 0)
    return sorted(set(found), key=lambda f: (-sum(f), len(f)))[:8] if len(found) > 8 else sorted(set(found), key=lambda f: (-sum(f), len(f)))


def _every_filling(counts: list[int], present: int, room: int) -> Iterator[tuple[int, ...]]:
    """All sets of pieces that fit into ``room`` and take no further piece as small as their smallest, larger pieces first."""

    def grow(chosen: tuple[int, ...], most: int, left: int) -> Iterator[tuple[int, ...]]:
        fitting, full = present & ((1 << (min(most, left) + 1)) - 1), True
        while fitting:
            n = fitting.bit_length() - 1
            fitting ^= 1 << n
            if counts[n] > chosen.count(n):
                full = False
                yield from grow((*chosen, n), n, left - n)
        if full:
            yield chosen

    return grow((), room, room)


def complete_bins(lengths: np.ndarray, size: int, bins: list[list[int]], steps: int = SEARCH_STEPS) -> list[list[int]]:
    """Search for a packing with fewer bins than ``bins`` by depth-first bin completion.

    Most solutions are found with a few full fillings of each bin. If those don't lead to the lower bound,
    the search starts again with every filling that there is. Both may take ``steps``.
    """
    for fillings in (_fillings, _every_filling):
        bins = _completed(lengths, size, bins, steps, fillings)
    return bins


def _completed(lengths: np.ndarray, size: int, bins: list[list[int]], steps: int, fillings: Callable) -> list[list[int]]:
    bound, total = least_bins(lengths, size), int(lengths.sum())
    while len(bins) > bound and steps > 0:
        counts = np.bincount(lengths, minlength=size + 1).tolist()
        present = sum(1 << n for n, c in enumerate(counts) if c and n)
        left, spare = len(lengths), (len(bins) - 1) * size - total
        path: list[tuple[list[int], Iterator, int]] = []
        done, better = False, None

        def take(pieces, sign):
            nonlocal present, left
            for n in pieces:
                counts[n] -= sign
                left -= sign
                present = present | (1 << n) if counts[n] else present & ~(1 << n)

        while not done and steps > 0:
            if not left:
                better = [pieces for pieces, _, _ in path]
                break
            largest = present.bit_length() - 1
            take((largest,), 1)
            options = iter(fillings(counts, present, size - largest))
            path.append(([largest], options, 0))
            while path:
                (pieces, options, waste), steps = path[-1], steps - 1
                take(pieces[1:], -1)
                spare += waste
                filling = next(options, None)
                waste = size - pieces[0] - sum(filling) if filling is not None else None
                if waste is not None and waste <= spare and steps > 0:
                    take(filling, 1)
                    spare -= waste
                    path[-1] = ([pieces[0], *filling], options, waste)
                    break
                take(pieces[:1], -1)
                path.pop()
            done = not path
        if better is None:
            break
        bins = better
    return bins


def pack(lengths: np.ndarray, size: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and place within the bin of each piece, using as few bins as the search finds."""
    bins = complete_bins(lengths, size, best_fit(lengths, size))
    flat = np.array([n for b in bins for n in b], np.int64)
    number = np.repeat(np.arange(len(bins)), [len(b) for b in bins])
    ends = np.cumsum(flat)
    first = np.concatenate(([True], number[1:] != number[:-1]))
    places = ends - flat - (ends - flat)[first][number]
    given, asked = np.argsort(flat, kind="stable"), np.argsort(lengths, kind="stable")
    sequence, offset = np.empty(len(flat), np.int64), np.empty(len(flat), np.int64)
    sequence[asked], offset[asked] = number[given], places[given]
    return sequence, offset


def pack_documents(
    documents: DataFrame, tokenizer_dir: str | None = None, size: int = SEQUENCE_TOKENS, group: int = GROUP_PIECES
) -> DataFrame:
    """One row per piece: its document, ids, and place in a sequence."""
    path = vocabulary_path(tokenizer_dir)
    source = documents.select(row_key().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "row long, doc_id long, piece int, start long, length long, ids_crc32 long"
    pieces = written(source.mapInArrow(lambda b: _pieces(b, path, size, END_TOKEN), schema), "token-pieces")
    groups = -(-pieces.count() // group) or 1
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("row", "piece"), F.lit(groups)))

    def packed(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "row", "piece"], kind="stable")
        sequence, rows["offset"] = pack(rows["length"].to_numpy(), size)
        rows["sequence_id"] = rows["part"] * (1 << 32) + sequence
        return rows[["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]]

    return dealt.groupBy("part").applyInPandas(
        packed, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )
