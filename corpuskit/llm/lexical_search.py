"""Ranked keyword search for a whole table of texts, with pair-bound MaxScore.

Terms are runs of ASCII letters, digits and all characters beyond ASCII; A-Z
count as a-z. A document's score sums, over the terms of the searched text,
the term's weight times its damped frequency in the document, all in integers.

The index holds one row for each block of documents: the posting lists of the
searched terms with their impacts, each list's highest impact, and, for pairs of
terms that stand together in a searched text, the highest joint impact in the
intersection of their lists. Searching a block, the commonest terms of a text are
left out for as long as the bound on their sum stays below the text's current
last place. Pair bounds make that sum smaller than single maxima can, because
two terms seldom reach their maxima in one document. Only documents that the
other terms bring up are looked up in the lists left out.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpuskit.llm.blocks import Block, blocks, hashes, words
from corpuskit.llm.staging import written

TOP = 20
#: Searched texts of one pass; more take further passes over the documents.
PASS_BYTES = 8 << 20
_BLOCK_BYTES = 8 << 20
_HALF = np.int64(32)

#: Bytes between terms: all of ASCII but letters and digits.
_BETWEEN = np.arange(256) < 128
_BETWEEN[[*range(48, 58), *range(65, 91), *range(97, 123)]] = False

_INDEX = "doc_ids binary, terms binary, begins binary, places binary, impacts binary, tops binary, pairs binary, pair_tops binary"


def _terms(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and hash of every term occurrence, and the occurrences of each row."""
    found = words(block, _BETWEEN)
    return found.rows, hashes(block, found, fold_case=True).view(np.int64), found.counts


def _unique(major: np.ndarray, minor: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs in order, with how often each occurs."""
    keys, times = np.unique((major.astype(np.int64) << _HALF) | minor, return_counts=True)
    return keys >> _HALF, keys & np.int64(0xFFFFFFFF), times


@dataclass
class Searched:
    """Some searched texts: their distinct terms, and for each text (``of``) its terms with their repeats (``times``)."""

    vocabulary: np.ndarray
    of: np.ndarray
    term: np.ndarray
    times: np.ndarray

    def within(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which occurrences are terms of these texts, and of which number."""
        if not len(self.vocabulary):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, keys), len(self.vocabulary) - 1)
        hit = np.flatnonzero(self.vocabulary[at] == keys)
        return hit, at[hit]


def read_texts(texts: pa.Array) -> Searched:
    of, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for block in blocks(texts):
        row, own, _ = _terms(block)
        of.append(row + block.first)
        keys.append(own)
    vocabulary, term = np.unique(np.concatenate(keys), return_inverse=True)
    return Searched(vocabulary, *_unique(np.concatenate(of), term))


def _frequencies(searched: Searched) -> Callable:
    """Documents that hold each searched term; then documents with any term, and terms in all."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = len(searched.vocabulary)
        total = np.zeros(n + 2, np.int64)
        for batch in batches:
            for block in blocks(batch.column("text"), _BLOCK_BYTES):
                row, keys, counts = _terms(block)
                hit, term = searched.within(keys)
                total[:n] += np.bincount(_unique(term, row[hit])[0], minlength=n)
                total[n:] += np.count_nonzero(counts), counts.sum()
        some = np.flatnonzero(total)
        yield pa.record_batch([pa.array(some), pa.array(total[some])], names=["term", "n"])

    return of


@dataclass
class Weights:
    """Weight of each searched term, and the two corpus totals that document lengths are measured against."""

    weight: np.ndarray
    documents: int
    occurrences: int

    def impacts(self, term: np.ndarray, frequency: np.ndarray, length: np.ndarray) -> np.ndarray:
        relative = 75 + 25 * length * self.documents // max(self.occurrences, 1)
        return self.weight[term] * (1_000_000_000 * frequency // (1000 * frequency + 12 * relative))


def term_weights(documents: DataFrame, searched: Searched) -> Weights:
    """Weights by how few documents hold a term, counted over all documents."""
    counted = documents.select("text").mapInArrow(_frequencies(searched), "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    n, table = len(searched.vocabulary), counted.toArrow()
    total = np.zeros(n + 2, np.int64)
    total[np.asarray(table["term"])] = np.asarray(table["n"])
    held = int(total[n])
    weight = [math.floor(1000 * math.log((2 * held + 2) / (2 * x + 1))) if x else 0 for x in total[:n].tolist()]
    return Weights(np.array(weight, np.int64), held, int(total[n + 1]))


def _by_weight(searched: Searched, weights: Weights) -> tuple[Searched, np.ndarray]:
    """The texts' terms from the lightest on, and the distinct pairs of neighbours in that order."""
    order = np.lexsort((searched.term, weights.weight[searched.term], searched.of))
    of, term = searched.of[order], searched.term[order]
    beside = of[1:] == of[:-1]
    pairs = np.unique((term[:-1][beside] << _HALF) | term[1:][beside])
    return Searched(searched.vocabulary, of, term, searched.times[order]), pairs


def _joint_tops(pairs: np.ndarray, lists: dict[int, tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs with both terms in a block, and their highest joint impact in one document (0: never together)."""
    kept, tops = [], []
    for pair in pairs.tolist():
        a, b = lists.get(pair >> 32), lists.get(pair & 0xFFFFFFFF)
        if a and b:
            _, left, right = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
            kept.append(pair)
            tops.append((a[1][left] + b[1][right]).max(initial=0))
    return np.array(kept, np.int64), np.array(tops, np.int64)


def _posting_lists(searched: Searched, weights: Weights, pairs: np.ndarray) -> Callable:
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text"), _BLOCK_BYTES):
                ids = batch.column("doc_id").slice(block.first, block.rows)
                named = np.asarray(ids.is_valid())
                row, keys, counts = _terms(block)
                hit, term = searched.within(keys)
                use = named[row[hit]]
                term, place, times = _unique(term[use], row[hit][use])
                impact = weights.impacts(term, times, counts[place])
                own, begin = np.unique(term, return_index=True)
                ends = np.append(begin, len(term))
                lists = {t: (place[a:b], impact[a:b]) for t, a, b in zip(own.tolist(), ends, ends[1:])}
                tops = np.maximum.reduceat(impact, begin) if len(own) else impact
                columns = (np.asarray(ids.fill_null(0)), own, ends, place.astype(np.int32), impact, tops, *_joint_tops(pairs, lists))
                yield pa.record_batch([pa.array([c.tobytes()], pa.binary()) for c in columns],
                                      names=[c.split()[0] for c in _INDEX.split(", ")])

    return of


def build_index(documents: DataFrame, searched: Searched, weights: Weights) -> DataFrame:
    """Write the posting lists of the searched terms, with single and pair bounds, in blocks of documents."""
    _, pairs = _by_weight(searched, weights)
    source = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return written(source.mapInArrow(_posting_lists(searched, weights, pairs), _INDEX), "posting-lists")


def _sum_bounds(terms: list[int], times: list[int], top: dict[int, int], joint: dict[int, int]) -> list[int]:
    """The most that the first terms can add to one document, for each number of them."""
    bounds = [0]
    for i, t in enumerate(terms):
        bound = bounds[i] + times[i] * top.get(t, 0)
        if i and (pair := joint.get(terms[i - 1] << 32 | t)) is not None:
            before, single = terms[i - 1], (times[i - 1] * top[terms[i - 1]], times[i] * top[t])
            both = max(times[i - 1], times[i]) * pair
            bound = min(bound, bounds[i - 1] + max(*single, both)) if before in top else bound
        bounds.append(bound)
    return bounds


def _candidates(terms, times, bounds, last: int, lists: dict, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of a block's documents that reach the score ``last``."""
    skipped = int(np.searchsorted(bounds, last)) - 1
    if skipped == len(terms):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    score = np.zeros(n, np.int64)
    for t, c in zip(terms[skipped:], times[skipped:]):
        if t in lists:
            place, impact = lists[t]
            score[place] += c * impact
    left = np.flatnonzero(score)
    for i in range(skipped - 1, -1, -1):
        left = left[score[left] + bounds[i + 1] >= last]
        if not len(left):
            break
        if terms[i] in lists:
            place, impact = lists[terms[i]]
            at = np.minimum(np.searchsorted(place, left), len(place) - 1)
            hit = place[at] == left
            score[left[hit]] += times[i] * impact[at[hit]]
    left = left[score[left] >= last]
    return left, score[left]


def _search(searched: Searched, top: int) -> Callable:
    """The best documents of a partition for each text, carrying last places from block to block."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, begin = np.unique(searched.of, return_index=True)
        ends = np.append(begin, len(searched.of))
        best = {i: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for i in texts.tolist()}
        for batch in batches:
            for row in batch.to_pylist():
                kinds = {"places": np.int32}
                ids, own, begins, places, impacts, tops, pairs, joint = (np.frombuffer(x, kinds.get(c, np.int64)) for c, x in row.items())
                lists = {t: (places[a:b], impacts[a:b]) for t, a, b in zip(own.tolist(), begins, begins[1:])}
                highest, together = dict(zip(own.tolist(), tops.tolist())), dict(zip(pairs.tolist(), joint.tolist()))
                for i, a, b in zip(best, ends, ends[1:]):
                    terms, times = searched.term[a:b].tolist(), searched.times[a:b].tolist()
                    scores, docs = best[i]
                    last = int(scores[-1]) if len(scores) == top else 1
                    found, new = _candidates(terms, times, _sum_bounds(terms, times, highest, together), last, lists, len(ids))
                    if len(found):
                        scores, docs = np.append(scores, new), np.append(docs, ids[found])
                        order = np.lexsort((docs, -scores))[:top]
                        best[i] = scores[order], docs[order]
        number = np.repeat(texts, [len(best[i][0]) for i in best])
        scores, docs = (np.concatenate([b[j] for b in best.values()] or [np.zeros(0, np.int64)]) for j in (0, 1))
        yield pa.record_batch([pa.array(number), pa.array(docs), pa.array(scores)], names=["number", "doc_id", "score"])

    return of


def _rank_part(documents: DataFrame, items: DataFrame, top: int) -> DataFrame:
    spark, table = documents.sparkSession, items.toArrow()
    searched = read_texts(table["text"])
    weights = term_weights(documents, searched)
    index = build_index(documents, searched, weights)
    ordered, _ = _by_weight(searched, weights)
    found = index.mapInArrow(_search(ordered, top), "number long, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("number").orderBy(F.desc("score"), "doc_id"))
    best = found.withColumn("rank", place).where(F.col("rank") <= top)
    names = spark.createDataFrame(pa.table({"number": np.arange(len(table)), "item_id": table["item_id"]}))
    return written(best.join(F.broadcast(names), "number").select("item_id", "rank", "doc_id", "score"), "ranked")


def rank_documents(documents: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents (``doc_id``, ``text``) for each item (``item_id``, ``text``): ``item_id, rank, doc_id, score``.

    Equal scores rank by ``doc_id``, and repeated document rows rank each. Equal
    item rows count once; an item without an id is ranked under a null id.
    Documents without an id count in the statistics but have no rank. Null texts
    and texts without terms match nothing, and an empty table gives no rows.
    """
    wanted = written(items.select("item_id", "text").distinct(), "items")
    parts = (wanted.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0) // PASS_BYTES + 1
    own = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    return reduce(DataFrame.union, [_rank_part(documents, wanted.where(own == i), top) for i in range(parts)])
