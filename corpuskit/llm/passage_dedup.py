"""Substring deduplication: cut passages that an earlier document already holds.

A window of ``WINDOW`` words repeats only if its anchor, the word sequence with
the smallest hash in it, repeats. Neighbouring windows share an anchor, so they
are handled as one group.

1. Every partition counts its anchors in a sparse count-min sketch. The merged
   sketch never counts too low, so a group whose anchor it saw once is done.
2. The other groups are compared exactly, first whole: a group that an earlier
   document holds word for word is cut without looking at its windows.
3. Only anchors that stand in different groups have their windows compared, and
   for each distinct group only those of the first document that holds it.

The sketch has a fixed size. On a corpus that fills it, it lets more groups
through to the exact steps, which stay linear in the corpus.

Documents without an id are neither cut nor compared. Rows with equal ids do not
cut each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuskit.llm.blocks import Block, Spans, blocks, hashes, mix, range_hashes, whole_windows, window_hashes, words
from corpuskit.llm.staging import row_key, written

WINDOW = 50
ANCHOR_WORDS = 8

_ROWS = 2
_CELL_BITS = 26
_PAGE_BITS = 16
_PAGES = _ROWS << (_CELL_BITS - _PAGE_BITS)
#: Anchors that a task gathers before it passes on their counts.
_FLUSH = 4_000_000


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _window_groups(block: Block) -> tuple[Spans, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words, their hashes, and for each group of windows its anchor, first window and number of windows."""
    found = words(block)
    keys = hashes(block, found)
    inside = np.flatnonzero(whole_windows(found, WINDOW))
    if not len(inside):
        return found, keys, *[np.zeros(0, t) for t in (np.uint64, np.int64, np.int64)]
    anchors = _sliding_least(window_hashes(keys, ANCHOR_WORDS), WINDOW - ANCHOR_WORDS + 1)[inside]
    row = found.rows[inside]
    begins = np.flatnonzero(np.concatenate(([True], (anchors[1:] != anchors[:-1]) | (row[1:] != row[:-1]))))
    return found, keys, anchors[begins], inside[begins], np.diff(np.append(begins, len(inside)))


def _cells(anchors: np.ndarray) -> np.ndarray:
    """Cell numbers of anchors in each row of the sketch."""
    rows = [mix(anchors ^ np.uint64(0x9E37 + i)) >> np.uint64(64 - _CELL_BITS) for i in range(_ROWS)]
    return np.stack(rows).astype(np.int64) + (np.arange(_ROWS)[:, None] << _CELL_BITS)


def _count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A partition's sketch as pages of cell numbers; a cell counted twice or more is listed twice."""
    waiting: list[np.ndarray] = []

    def pages() -> pa.RecordBatch:
        cell, counts = np.unique(np.concatenate(waiting), return_counts=True)
        cell = np.repeat(cell, np.minimum(counts, 2))
        page, begins = np.unique(cell >> _PAGE_BITS, return_index=True)
        parts = np.split((cell & ((1 << _PAGE_BITS) - 1)).astype("<u2"), begins[1:])
        return pa.record_batch([pa.array(page, pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())],
                               names=["page", "cells"])

    for batch in batches:
        for block in blocks(batch.column("text")):
            found, _, anchors, first, _ = _window_groups(block)
            row = found.rows[first].astype(np.uint64)
            _, once = np.unique(anchors ^ mix(row + np.uint64(1)), return_index=True)
            waiting.append(_cells(anchors[once]).ravel())
        if sum(map(len, waiting)) > _FLUSH:
            yield pages()
            waiting = []
    if any(map(len, waiting)):
        yield pages()


def _merge_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up sorted pages of all partitions; a merged page says which cells were counted more than once."""
    now, counts = None, None

    def merged() -> pa.RecordBatch:
        return pa.record_batch([pa.array([now], pa.int32()), pa.array([np.packbits(counts > 1).tobytes()])],
                               names=["page", "repeated"])

    for batch in batches:
        for page, cells in zip(batch.column("page").to_pylist(), batch.column("cells"), strict=True):
            if page != now:
                if now is not None:
                    yield merged()
                now, counts = page, np.zeros(1 << _PAGE_BITS, np.uint8)
            counts += np.minimum(np.bincount(np.frombuffer(cells.as_py(), "<u2"), minlength=1 << _PAGE_BITS), 2).astype(np.uint8)
            np.minimum(counts, 2, out=counts)
    if now is not None:
        yield merged()


def repeated_cells(documents: DataFrame) -> np.ndarray:
    """The merged sketch of all documents as one bit per cell (16 MB, whatever the corpus)."""
    sketches = documents.select("text").mapInArrow(_count_anchors, "page int, cells binary")
    merged = (
        sketches.repartition("page").sortWithinPartitions("page")
        .mapInArrow(_merge_pages, "page int, repeated binary").collect()
    )
    bits = np.zeros((_PAGES, 1 << (_PAGE_BITS - 3)), np.uint8)
    for r in merged:
        bits[r.page] = np.frombuffer(r.repeated, np.uint8)
    return bits.ravel()


def _may_repeat(bits: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    cells = _cells(anchors)
    return ((bits[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8)) & 1).all(0)


_GROUP = "doc long, row long, anchor long, low long, high long, first int, windows int"


def _groups(batches: Iterator[pa.RecordBatch], bits) -> Iterator[pa.RecordBatch]:
    """Groups whose anchor may repeat, with a 128-bit hash of all their words."""
    for batch in batches:
        doc, row = np.asarray(batch.column("doc")), np.asarray(batch.column("row"))
        for block in blocks(batch.column("text")):
            found, keys, anchors, first, windows = _window_groups(block)
            some = _may_repeat(bits.value, anchors)
            anchors, first, windows = anchors[some], first[some], windows[some]
            local = found.rows[first]
            ends = first + windows + WINDOW - 1
            low, high = (range_hashes(keys, first, ends, seed).view(np.int64) for seed in (0, 1))
            place = (first - found.bounds[local]).astype(np.int32)
            at = local + block.first
            yield pa.record_batch(
                [doc[at], row[at], anchors.view(np.int64), low, high, place, windows.astype(np.int32)],
                names=["doc", "row", "anchor", "low", "high", "first", "windows"],
            )


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """128-bit hashes of the single windows in the listed groups of each document."""
    for batch in batches:
        doc, row, groups = np.asarray(batch.column("doc")), np.asarray(batch.column("row")), batch.column("groups")
        for block in blocks(batch.column("text")):
            found = words(block)
            keys = hashes(block, found)
            own = groups.slice(block.first, block.rows)
            flat, counts = own.flatten(), np.asarray(own.value_lengths())
            local = np.repeat(np.arange(block.rows), counts)
            first, windows = np.asarray(flat.field("first")).astype(np.int64), np.asarray(flat.field("windows"))
            each = np.repeat(np.arange(len(first)), windows)
            place = first[each] + np.arange(len(each)) - np.repeat(np.cumsum(windows) - windows, windows)
            start = place + found.bounds[local[each]]
            low, high = (range_hashes(keys, start, start + WINDOW, seed).view(np.int64) for seed in (0, 1))
            at = local[each] + block.first
            yield pa.record_batch([doc[at], row[at], low, high, place.astype(np.int32)],
                                  names=["doc", "row", "low", "high", "first"])


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Ranges of words (``row``, ``first``, ``end``) that windows of earlier documents cover."""
    known = documents.where("doc_id IS NOT NULL")
    source = known.select(F.col("doc_id").cast("long").alias("doc"), row_key().alias("row"), "text")
    bits = documents.sparkSession.sparkContext.broadcast(repeated_cells(known))
    groups = written(source.mapInArrow(lambda b: _groups(b, bits), _GROUP), "window-groups")

    same = ["anchor", "low", "high"]
    distinct = written(groups.groupBy(same).agg(F.min("doc").alias("holder")), "distinct-groups")
    whole = (
        groups.join(distinct, same).where("doc > holder")
        .select("row", "first", (F.col("first") + F.col("windows") + WINDOW - 1).alias("end"))
    )

    mixed = distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("holder").alias("a"), F.max("holder").alias("b"))
    mixed = written(mixed.where("n > 1 AND a < b").select("anchor"), "mixed-anchors")
    unclear = (
        groups.join(mixed, "anchor", "left_semi").join(distinct, same).where("doc = holder")
        .groupBy("row").agg(F.collect_set(F.struct("first", "windows")).alias("groups"))
    )
    texts = source.join(written(unclear, "unclear-groups"), "row")
    windows = written(
        texts.select("doc", "row", "groups", "text").mapInArrow(_windows, "doc long, row long, low long, high long, first int"),
        "single-windows",
    )
    least = windows.groupBy("low", "high").agg(F.min("doc").alias("a"), F.max("doc").alias("b")).where("a < b")
    single = (
        windows.join(least.select("low", "high", "a"), ["low", "high"])
        .where("doc > a").select("row", "first", (F.col("first") + WINDOW).alias("end"))
    )
    return whole.union(single)


def kept_words(text: Column, ranges: Column) -> Column:
    """Struct of a text's words, the words removed, and the rest joined by single spaces."""

    @F.arrow_udf("struct<n_words:bigint,n_removed:bigint,text:string>")
    def of(texts: pa.Array, cuts: pa.Array) -> pa.Array:
        counts, removed, left = [], [], []
        for t, cut in zip(texts, cuts, strict=True):
            found = (t.as_py() or "").encode().split()
            gone = 0
            if cut.is_valid:
                steps = np.zeros(len(found) + 1, np.int64)
                np.add.at(steps, np.asarray(cut.values.field("first")), 1)
                np.add.at(steps, np.asarray(cut.values.field("end")), -1)
                stay = np.flatnonzero(np.cumsum(steps[:-1]) == 0)
                gone = len(found) - len(stay)
                counts.append(len(found))
                found = [found[i] for i in stay]
            else:
                counts.append(len(found))
            removed.append(gone)
            left.append(b" ".join(found).decode() if t.is_valid else None)
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(left, texts.type)],
            names=["n_words", "n_removed", "text"],
        )

    return of.asNondeterministic()(text, ranges)


def drop_repeated_passages(documents: DataFrame) -> DataFrame:
    """Every document with ``kept``: its words, how many were removed, and the text that stays (null stays null)."""
    cuts = repeated_passages(documents).groupBy(F.col("row").alias("_row")).agg(
        F.collect_set(F.struct("first", "end")).alias("_cuts")
    )
    joined = documents.withColumn("_row", row_key()).join(written(cuts, "passage-cuts"), "_row", "left")
    return joined.withColumn("kept", kept_words(F.col("text"), F.col("_cuts"))).drop("_row", "_cuts")
