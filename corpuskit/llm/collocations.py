"""Phrases whose words occur together more often than apart, counted with weighted automata.

Each task sorts the word sequences of a block of texts and builds an acyclic
automaton from them: a path spells a sequence, its last arc carries the count, and
states with equal continuations are stored once. The automaton is cut by ranges of
the hash of a path's first two words, so a very common word is spread over many
ranges. The automata of one range are united, adding up the counts, a bounded
number of paths at a time. Only sequences that are frequent enough leave that
step. A part of a frequent phrase is at least as frequent, so all parts of
a phrase are found among them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpuskit.llm.blocks import LOWER, WHITE, Block, blocks, hashes, mix, words
from corpuskit.llm.staging import batches_of, written

#: Longest phrase in words, and the least count of a phrase.
LONGEST = 3
LEAST = 10
#: A phrase is dropped if this share of its occurrences, in percent, lies within one longer phrase.
ABSORBED_PERCENT = 50
TOP = 2000
#: Text for each range of paths.
RANGE_BYTES = 16 << 20
#: Texts or automata that a task takes at a time.
BATCH_BYTES = 8 << 20
_SEGMENT = 1 << 19
#: Bits for the number of a word of one segment, and their places in the number of a path.
_BITS = 20
_SHIFTS = [_BITS * d for d in reversed(range(LONGEST))]
_UNITE = 1 << 20
_KEY = f"S{4 * LONGEST}"

_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?", 10, 11, 12, 13]] = True
_BETWEEN = WHITE | _BREAKS
_AUTOMATON = "lang string, range int, words string, states binary, arcs binary"


def _summed(paths: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct paths in order, a path before its continuations, with the sums of their counts."""
    if not len(paths):
        return paths, counts
    base = int(paths.max()) + 1
    if base ** paths.shape[1] < 2**63:
        key = paths[:, 0].astype(np.int64)
        for d in range(1, paths.shape[1]):
            key *= base
            key += paths[:, d]
        order = np.argsort(key)
        del key
    else:
        order = np.lexsort(paths.T[::-1])
    paths = paths[order]
    first = np.flatnonzero(np.concatenate(([True], (paths[1:] != paths[:-1]).any(axis=1))))
    return paths[first], np.add.reduceat(counts[order], first)


def build_automaton(paths: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """States and arcs of sorted distinct paths, built from the last words to the first.

    A path is a row of word numbers from 1 on, filled up with 0. State ``s`` has
    the arcs from ``states[s]`` to ``states[s + 1]``, each with a word, the count of
    the path that ends there (0 if none does) and the next state. State 0 has no
    arcs; the last state is the start.
    """
    n, depth = paths.shape
    begins = np.ones((depth + 1, n), bool)
    for d in range(depth + 1):
        begins[d, 1:] = (paths[1:, :d] != paths[:-1, :d]).any(axis=1)
    below = np.zeros(n, np.int64)
    sizes, arcs = [np.zeros(1, np.int64)], []
    known = 1
    for d in range(depth, 0, -1):
        at = np.flatnonzero(begins[d] & (paths[:, d - 1] > 0))
        ends_here = paths[at, d] == 0 if d < depth else np.ones(len(at), bool)
        own = np.stack((paths[at, d - 1], np.where(ends_here, counts[at], 0), below[at]), axis=1)
        parent = np.maximum.accumulate(np.where(begins[d - 1], np.arange(n), 0))[at]
        first = np.flatnonzero(np.concatenate(([True], parent[1:] != parent[:-1])))[: len(at)]
        below = np.zeros(n, np.int64)
        if not len(at):
            continue
        print_of = mix(mix(mix(own[:, 0].astype(np.uint64)) + own[:, 1].astype(np.uint64)) + own[:, 2].astype(np.uint64))
        _, once, which = np.unique(np.add.reduceat(print_of, first), return_index=True, return_inverse=True)
        below[parent[first]] = known + which
        size = np.diff(np.append(first, len(at)))[once]
        arcs.append(own[np.repeat(first[once] - np.cumsum(size) + size, size) + np.arange(size.sum())])
        sizes.append(size)
        known += len(once)
    return np.concatenate(([0], np.cumsum(np.concatenate(sizes)))), np.concatenate(arcs) if arcs else np.zeros((0, 3), np.int64)


def read_automaton(states: np.ndarray, arcs: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """All paths of an automaton with their counts."""
    at, prefix = np.array([len(states) - 2]), np.zeros((1, depth), np.int32)
    paths, counts = [], []
    for d in range(depth):
        size = states[at + 1] - states[at]
        arc = arcs[np.repeat(states[at] - np.cumsum(size) + size, size) + np.arange(size.sum())]
        prefix = np.repeat(prefix, size, axis=0)
        prefix[:, d] = arc[:, 0]
        paths.append(prefix[arc[:, 1] > 0])
        counts.append(arc[arc[:, 1] > 0, 1])
        prefix, at = prefix[arc[:, 2] > 0], arc[arc[:, 2] > 0, 2]
    return np.concatenate(paths), np.concatenate(counts)


def _sequences(block: Block) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Words, paths, counts and the hash of each path's first two words, for bounded runs of a block's words."""
    found = words(block, _BETWEEN)
    text = LOWER[block.data][~_BETWEEN[block.data]]
    ends = np.concatenate(([0], np.cumsum(found.ends - found.starts)))
    keys = hashes(block, found, fold_case=True)
    piece = np.concatenate(([0], np.cumsum(_BREAKS[block.data])))[found.starts] + found.rows
    for at in range(0, len(keys), _SEGMENT):
        stop = min(at + _SEGMENT + LONGEST - 1, len(keys))
        places = (ends[at : stop + 1] - ends[at]).astype(np.int32)
        coded = pa.StringArray.from_buffers(stop - at, pa.py_buffer(places), pa.py_buffer(text[ends[at] : ends[stop]])).dictionary_encode()
        number = np.asarray(coded.indices) + np.int32(1)
        key = np.zeros(len(coded.dictionary) + 1, np.uint64)
        key[number] = keys[at:stop]
        every = []
        for size in range(1, LONGEST + 1):
            first = np.arange(max(min(_SEGMENT, len(number) - size + 1), 0))
            first = first[piece[at + first] == piece[at + first + size - 1]]
            path = number[first].astype(np.int64) << _SHIFTS[0]
            for d in range(1, size):
                path |= number[first + d].astype(np.int64) << _SHIFTS[d]
            every.append(path)
        path = np.concatenate(every)
        del every
        path.sort()
        first = np.flatnonzero(np.concatenate(([True], path[1:] != path[:-1])))[: len(path)]
        counts, path = np.diff(np.append(first, len(path))), path[first]
        paths = np.stack([(path >> shift) & ((1 << _BITS) - 1) for shift in _SHIFTS], axis=1).astype(np.int32)
        del path, first
        yield coded.dictionary, paths, counts, mix(key[paths[:, 0]] + mix(key[paths[:, 1]]))


def _stored(lang, number: int, names: pa.Array, paths: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """One automaton as a row, with only the words that it uses."""
    used, paths = np.unique(np.append(0, paths), return_inverse=True)
    states, arcs = build_automaton(paths[1:].reshape(-1, LONGEST), counts)
    own = pa.ListArray.from_arrays(pa.array([0, len(used) - 1], pa.int32()), names.take(pa.array(used[1:] - 1)))
    return pa.record_batch(
        [pa.array([lang], pa.string()), pa.array([number], pa.int32()), pc.binary_join(own, " "),
         pa.array([states.astype(np.int32).tobytes()], pa.binary()), pa.array([arcs.astype(np.int32).tobytes()], pa.binary())],
        names=["lang", "range", "words", "states", "arcs"],
    )


def _count_blocks(ranges: int) -> Callable:
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch.column("lang")):
                texts = batch.filter(pc.equal(batch.column("lang"), lang)).column("text")
                for block in blocks(texts, 3 << 20):
                    for names, paths, counts, key in _sequences(block):
                        number = ((key >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
                        order = np.argsort(number, kind="stable")
                        cuts = np.searchsorted(number[order], np.arange(ranges + 1, dtype=np.uint64))
                        for r in np.flatnonzero(np.diff(cuts)):
                            own = order[cuts[r] : cuts[r + 1]]
                            yield _stored(lang.as_py(), int(r), names, paths[own], counts[own])

    return of


class _Union:
    """The sum of automata: distinct paths in order with their counts, into which new ones are merged many at a time.

    Words keep their numbers as more are added. A path is stored as the bytes of its numbers, highest first, which sort like the path.
    """

    def __init__(self) -> None:
        self.names = pa.array([], pa.string())
        self.keys, self.counts = np.zeros(0, _KEY), np.zeros(0, np.int64)
        self.new, self.added = [], 0

    def add(self, names: pa.Array, paths: np.ndarray, counts: np.ndarray) -> None:
        self.new.append((names, paths, counts))
        self.added += len(paths)
        if self.added > _UNITE:
            self._merge()

    def _merge(self) -> None:
        if not self.new:
            return
        names, paths, counts = zip(*self.new)
        self.new, self.added = [], 0
        coded = pa.chunked_array([self.names, *names], pa.string()).combine_chunks().dictionary_encode()
        number = np.asarray(coded.indices)[len(self.names) :] + np.int32(1)
        ends = np.cumsum([len(n) for n in names])
        own = [np.append(np.int32(0), number[end - len(n) : end])[p] for n, end, p in zip(names, ends, paths)]
        self.names = coded.dictionary
        del names, paths, coded
        paths, counts = _summed(np.concatenate(own), np.concatenate(counts))
        del own
        keys = paths.astype(">i4").view(_KEY).ravel()
        at = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == keys[inside]
        self.counts[at[known]] += counts[known]
        self.keys = np.insert(self.keys, at[~known], keys[~known])
        self.counts = np.insert(self.counts, at[~known], counts[~known])

    def often(self, least: int) -> tuple[pa.Array, np.ndarray, np.ndarray, int]:
        """Words, the paths found ``least`` times with their counts, and the number of all words."""
        self._merge()
        single = self.keys.view(">i4").reshape(-1, LONGEST)[:, 1] == 0
        often = self.counts >= least
        return self.names, self.keys[often].view(">i4").reshape(-1, LONGEST).astype(np.int32), self.counts[often], self.counts[single].sum()


def _unite(least: int) -> Callable:
    """Frequent phrases of each language and range, and the range's word occurrences as the phrase null."""

    def phrases(lang, union: _Union) -> pa.RecordBatch:
        names, paths, counts, total = union.often(least)
        sizes = (paths > 0).sum(axis=1)
        ends = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32))
        text = pc.binary_join(pa.ListArray.from_arrays(ends, names.take(pa.array(paths[paths > 0] - 1))), " ")
        return pa.record_batch(
            [pa.array([lang] * (len(counts) + 1), pa.string()), pa.concat_arrays([text.cast(pa.string()), pa.nulls(1, pa.string())]),
             pa.array(np.append(sizes, 0).astype(np.int32)), pa.array(np.append(counts, total))],
            names=["lang", "phrase", "size", "f"],
        )

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, union = None, _Union()
        for batch in batches:
            for i, key in enumerate(zip(batch.column("lang").to_pylist(), batch.column("range").to_pylist())):
                if held is not None and key != held:
                    yield phrases(held[0], union)
                    union = _Union()
                held = key
                states, arcs = (np.frombuffer(batch.column(c)[i].as_py(), np.int32).astype(np.int64) for c in ("states", "arcs"))
                union.add(pc.split_pattern(batch.column("words").slice(i, 1), " ").flatten(), *read_automaton(states, arcs.reshape(-1, 3), LONGEST))
        if held is not None:
            yield phrases(held[0], union)

    return of


def count_phrases(documents: DataFrame, least: int = LEAST) -> DataFrame:
    """``lang, phrase, size, f``: all phrases of up to three words found ``least`` times, and each language's
    number of words in rows without a phrase."""
    source = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text").where("text IS NOT NULL")
    ranges = (source.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // RANGE_BYTES + 1
    automata = source.mapInArrow(_count_blocks(ranges), _AUTOMATON)
    together = automata.repartition("lang", "range").sortWithinPartitions("lang", "range")
    with batches_of(documents.sparkSession, BATCH_BYTES):
        return written(together.mapInArrow(_unite(least), "lang string, phrase string, size int, f long"), "phrase-counts")


def _ratio(a: Column, left: Column, right: Column) -> Column:
    """floor(1,000,000 a a / (left right)), exact in decimals of up to 38 digits."""
    wide = [c.cast("decimal(15,0)") for c in (a, left, right)]
    return F.call_function("div", wide[0] * wide[0] * F.lit(1_000_000).cast("decimal(7,0)"), wide[1] * wide[2])


def mine_collocations(documents: DataFrame, top: int = TOP, least: int = LEAST) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``documents`` has ``text`` and ``lang`` (null counts as ``und``). Phrases have two
    or three words, lie between punctuation marks and line ends, and read A-Z as a-z.
    ``a`` is a phrase's count, ``l`` and ``r`` those of its parts at the cut with the
    lowest score, ``n`` the language's words. Equal scores rank by count, then by
    phrase. Repeated rows count each. Null and empty texts hold nothing, and an
    empty table gives no rows.
    """
    counts = count_phrases(documents, least)
    totals = counts.where("phrase IS NULL").groupBy("lang").agg(F.sum("f").alias("n"))
    known = counts.where("phrase IS NOT NULL")
    phrases = known.where("size > 1").withColumnRenamed("f", "a")
    cut = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cut = cut.withColumns({"left": F.expr("substring_index(phrase, ' ', k)"), "right": F.expr("substring_index(phrase, ' ', k - size)")})
    parts = [known.select("lang", F.col("phrase").alias(side), F.col("f").alias(f)) for side, f in (("left", "l"), ("right", "r"))]
    scored = cut.join(parts[0], ["lang", "left"]).join(parts[1], ["lang", "right"])
    scored = scored.withColumn("score", _ratio(F.col("a"), F.col("l"), F.col("r")))
    lowest = F.min(F.struct("score", "k", "l", "r")).alias("cut")
    scored = scored.groupBy("lang", "phrase", "size").agg(F.first("a").alias("a"), lowest)
    longer = phrases.where(F.col("size") == LONGEST).select(
        "lang", F.explode(F.array(F.substring_index("phrase", " ", LONGEST - 1), F.substring_index("phrase", " ", 1 - LONGEST))).alias("phrase"), F.col("a").alias("f"))
    absorbing = longer.groupBy("lang", "phrase").agg(F.max("f").alias("f"))
    kept = scored.join(absorbing, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("f") < ABSORBED_PERCENT * F.col("a"), F.lit(True)))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    best = kept.withColumn("rank", place).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
