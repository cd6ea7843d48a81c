"""Language of each document from a linear-chain conditional random field over its words.

Affixes, character trigrams and the word itself score every language for a
word; learned transitions make neighbouring words agree, so text that switches
language is labelled run by run. A document's language is the one with the
largest share of its words, by forward-backward probabilities over the whole text.

The model learns from a bounded sample of documents with a known language,
joined into sequences that switch language. Null texts and texts without a
letter are ``und``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpuskit.llm.blocks import LOWER, Block, Spans, blocks, hashes, mix, words

UNDETERMINED = "und"
#: Documents and words of each that the model learns from, at most.
TRAINING_DOCUMENTS = 1500
TRAINING_WORDS = 96
RUN = 12
EPOCHS = 4
_BITS = 16
_SIZE = 1 << _BITS
_SEGMENT = 64


def _word_features(block: Block, found: Spans) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of the words, and for each feature the word it belongs to."""
    data = np.concatenate((LOWER[block.data].astype(np.uint64), np.zeros(3, np.uint64)))
    triples = data[:-2] | (data[1:-1] << np.uint64(8)) | (data[2:] << np.uint64(16))
    codes = mix(triples) >> np.uint64(64 - _BITS)
    n, sizes = len(found.starts), found.ends - found.starts
    inner = np.maximum(sizes - 2, 0)
    owner = np.repeat(np.arange(n), inner)
    places = np.arange(inner.sum()) - np.repeat(np.cumsum(inner) - inner, inner) + found.starts[owner]
    first = np.where(sizes >= 3, codes[found.starts], mix(hashes(block, found, True)) >> np.uint64(64 - _BITS))
    last = np.where(sizes >= 3, codes[np.maximum(found.ends - 3, 0)], first)
    lexicon = hashes(block, found, fold_case=True) >> np.uint64(64 - _BITS)
    every = np.arange(n)
    features = np.concatenate((codes[places], first + _SIZE, last + 2 * _SIZE, lexicon + 3 * _SIZE))
    return features.astype(np.int64), np.concatenate((owner, every, every, every))


@dataclass
class Tagger:
    """Weights of features and transitions for each of ``labels``."""

    labels: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, features: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
        return np.column_stack([np.bincount(owner, w[features], n) for w in self.weights]) if n else np.zeros((0, len(self.labels)))


def _messages(emit, real, step, start, end) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward messages in chains that run side by side.

    ``emit`` is (time, chain, label); places where ``real`` is false close a
    chain early. The forward message leaves out a word's own score and the
    backward message holds it, so their product gives its probabilities.
    """
    forward, backward = np.empty_like(emit), np.empty_like(emit)
    now = start
    for t in range(len(emit)):
        forward[t] = now
        after = (now * emit[t]) @ step
        now = np.where(real[t][:, None], after / after.sum(1, keepdims=True), now)
    now = end
    for t in range(len(emit) - 1, -1, -1):
        before = emit[t] * (now @ step.T)
        now = np.where(real[t][:, None], before / before.sum(1, keepdims=True), now)
        backward[t] = now
    return forward, backward


def _normal(x: np.ndarray) -> np.ndarray:
    return x / x.sum(-1, keepdims=True)


def _potentials(scores: np.ndarray) -> np.ndarray:
    return np.exp(scores - scores.max(-1, keepdims=True)) + 1e-12


def word_probabilities(scores: np.ndarray, bounds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Label probabilities of every word; each document is one chain, closed by a word without evidence.

    Chains are cut into segments that run side by side. A segment's transfer
    matrix carries messages across it, so cutting changes no result.
    """
    k, emit, step = scores.shape[1], _potentials(scores), np.exp(transitions)
    sizes = np.diff(bounds)
    parts = -(-sizes // _SEGMENT)
    first = np.concatenate(([0], np.cumsum(parts)))
    row = np.repeat(np.arange(len(sizes)), parts)
    places = bounds[row] + (np.arange(first[-1]) - first[row]) * _SEGMENT + np.arange(_SEGMENT)[:, None]
    real = places < bounds[row + 1]
    grid = np.where(real[..., None], emit[np.minimum(places, len(emit) - 1)], 1.0)

    across = np.broadcast_to(np.eye(k), (first[-1], k, k)).copy()
    if parts.max() > 1:
        for t in range(_SEGMENT):
            moved = ((across * grid[t][:, None, :]).reshape(-1, k) @ step).reshape(-1, k, k)
            across = np.where(real[t][:, None, None], moved / moved.max((1, 2), keepdims=True), across)
    start, end = np.ones((first[-1], k)), np.ones((first[-1], k))
    for j in range(1, int(parts.max())):
        now = first[:-1][parts > j] + j
        start[now] = _normal(np.einsum("nj,njk->nk", start[now - 1], across[now - 1]))
        now = first[1:][parts > j] - 1 - j
        end[now] = _normal(np.einsum("njk,nk->nj", across[now + 1], end[now + 1]))
    forward, backward = _messages(grid, real, step, start, end)
    out = np.empty_like(scores)
    out[places[real]] = _normal(forward[real] * backward[real])
    return out


def _training_sequences(bounds: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Word numbers of sequences made of runs of words from different documents, one sequence per row."""
    starts = np.concatenate([np.arange(a, b - RUN + 1, RUN) for a, b in zip(bounds, bounds[1:]) if b - a >= RUN] or [[]])
    starts = rng.permutation(starts.astype(np.int64))
    runs = starts[: len(starts) // 4 * 4].reshape(-1, 4)
    return (runs[..., None] + np.arange(RUN)).reshape(len(runs), -1)


def learn(texts: list[str], langs: list[str], seed: int = 3) -> Tagger | None:
    """Fit a tagger by stochastic gradient steps on the likelihood of the known languages; None without any."""
    labels = sorted(set(langs))
    if not labels:
        return None
    rng = np.random.default_rng(seed)
    block = next(blocks(pa.array(texts, pa.string()), 1 << 40))
    found = words(block)
    features, owner = _word_features(block, found)
    order = np.argsort(owner, kind="stable")
    features, counts = features[order], np.bincount(owner, minlength=len(found.starts))
    begin = np.cumsum(counts) - counts
    truth = np.searchsorted(labels, langs)[found.rows]
    k = len(labels)
    weights, transitions = np.zeros((k, 4 * _SIZE)), np.zeros((k, k))
    squares, moved = np.full((k, 4 * _SIZE), 1e-2), np.full((k, k), 1e-2)
    for _ in range(EPOCHS):
        sequences = _training_sequences(found.bounds, rng)
        for chosen in np.array_split(sequences, max(1, len(sequences) // 256)):
            if not len(chosen):
                continue
            flat = chosen.T.ravel()
            sizes = counts[flat]
            own = np.repeat(np.arange(len(flat)), sizes)
            used = features[np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + begin[flat][own]]
            shape = (chosen.shape[1], len(chosen), k)
            emit = _potentials(np.column_stack([np.bincount(own, w[used], len(flat)) for w in weights])).reshape(shape)
            step, ones = np.exp(transitions), np.ones(shape[1:])
            forward, backward = _messages(emit, np.ones(shape[:2], bool), step, ones, ones)
            is_true = np.eye(k)[truth[flat]].reshape(shape)
            missed = (is_true - _normal(forward * backward)).reshape(-1, k)
            pairs = (forward * emit)[:-1, :, :, None] * step * backward[1:, :, None, :]
            pairs /= pairs.sum((2, 3), keepdims=True)
            turn = np.einsum("tni,tnj->ij", is_true[:-1], is_true[1:]) - pairs.sum((0, 1))
            moved += turn**2
            transitions += 0.2 * turn / np.sqrt(moved)
            for i in range(k):
                slope = np.bincount(used, missed[own, i], 4 * _SIZE)
                squares[i] += slope**2
                weights[i] += 0.2 * slope / np.sqrt(squares[i])
    return Tagger(labels, weights.astype(np.float32), transitions)


def train_tagger(documents: DataFrame, limit: int = TRAINING_DOCUMENTS) -> Tagger | None:
    """Learn from at most ``limit`` documents of each language: those with the smallest hashes of their ids.

    Every language with a text is learned, however rare it is. Equal rows count once. Each document gives one passage of ``TRAINING_WORDS`` words from a place that depends on the same hash.
    """
    known = documents.where("lang IS NOT NULL AND text IS NOT NULL AND doc_id IS NOT NULL")
    place = F.xxhash64("doc_id")
    first = F.row_number().over(Window.partitionBy("lang").orderBy(place, "doc_id"))
    chosen = known.groupBy("doc_id").agg(F.min("lang").alias("lang")).withColumn("first", first).where(F.col("first") <= limit)
    chosen = chosen.select("doc_id")
    cut = known.join(F.broadcast(chosen), "doc_id", "left_semi").select(
        place.alias("p"), "lang", F.split("text", "[ \\t\\n\\x0B\\f\\r]+").alias("w")
    )
    at = F.pmod("p", F.greatest(F.size("w") - TRAINING_WORDS, F.lit(0)) + 1).cast("int") + 1
    rows = cut.select("p", "lang", F.array_join(F.slice("w", at, TRAINING_WORDS), " ").alias("text"))
    found = sorted(rows.distinct().collect())
    return learn([r.text for r in found], [r.lang for r in found])


def _has_letter(block: Block) -> np.ndarray:
    low = block.data | 32
    found = block.totals((low >= 97) & (low <= 122)) > 0
    for i in np.flatnonzero(~found & (block.totals(block.data >= 128) > 0)):
        found[i] = any(c.isalpha() for c in block.data[block.offsets[i] : block.offsets[i + 1]].tobytes().decode())
    return found


def detect_language(text: Column, tagger: Tagger | None) -> Column:
    """Struct of the language with the largest share of a text's words (``lang``), and that share (``score``)."""

    @F.arrow_udf("struct<lang:string,score:double>")
    def of(texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        for block in blocks(texts):
            found = words(block)
            best, share = np.full(block.rows, -1), np.zeros(block.rows)
            known = _has_letter(block) & (found.counts > 0)
            if tagger is not None and known.any():
                each = tagger.scores(*_word_features(block, found), len(found.starts))
                each = word_probabilities(each, found.bounds, tagger.transitions)
                sums = np.column_stack([np.bincount(found.rows, p, block.rows) for p in each.T])
                best = np.where(known, sums.argmax(1), -1)
                share = np.where(known, sums.max(1) / np.maximum(found.counts, 1), 0.0)
            langs += [tagger.labels[i] if i >= 0 else UNDETERMINED for i in best]
            scores.append(np.clip(share, 0, 1))
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(np.concatenate(scores) if scores else [], pa.float64())],
            names=["lang", "score"],
        )

    return of(text)
