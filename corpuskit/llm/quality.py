"""Quality rules: text statistics, fixed limits on them, and an isolation forest for odd combinations.

The forest is grown on labelled good documents. A document that few random
splits of its statistics set apart from them is an outlier; the threshold is
the outlier score that all but a stated share of the good labelled documents
stay under.

Null or empty texts have no words and fail the fixed limits. Without a
labelled good document only the fixed limits decide.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuskit.llm.blocks import WHITE, blocks, covered, hashes, lines, mix, repeated, whole_windows, window_hashes, words

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"

#: Labelled documents that the forest and its threshold are fitted on, at most.
LABELLED_ROWS = 20_000
TREES = 100
TREE_ROWS = 1024
#: Share of good labelled documents that the threshold may reject.
GOOD_REJECTED = 0.002

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_SHAPES = ["n_upper", "n_digits", "n_marks", "n_distinct_words"]
_TYPE = "struct<" + ",".join(f"{c}:bigint" for c in COUNTS + _SHAPES) + ">"


def _flags(chars: bytes) -> np.ndarray:
    flags = np.zeros(256, bool)
    flags[list(chars)] = True
    return flags


_SYMBOL, _DIGIT, _MARK = _flags(SYMBOLS), _flags(b"0123456789"), _flags(b"!?;:,.\"'()[]{}-_/\\=+~^@`")
_UPPER = _flags(bytes(range(65, 91)))
_CHARACTER = ~WHITE & ((np.arange(256) & 0xC0) != 0x80)


def _block_statistics(block) -> list[np.ndarray]:
    found = words(block)
    row, n = found.rows, len(found.starts)
    keys = hashes(block, found)
    salt = mix(np.arange(block.rows, dtype=np.uint64) + np.uint64(1))

    windows = window_hashes(keys, REPEAT_WINDOW)
    inside = np.flatnonzero(whole_windows(found, REPEAT_WINDOW))
    twice = inside[repeated(windows[inside] ^ salt[row[inside]])]
    in_repeat = np.bincount(row[covered(twice, REPEAT_WINDOW, n)], minlength=block.rows)

    cut = lines(block)
    with_word = np.searchsorted(found.starts, cut.ends) > np.searchsorted(found.starts, cut.starts)
    line_row = cut.rows[with_word]
    _, first = np.unique(hashes(block, cut)[with_word] ^ salt[line_row], return_index=True)
    dup_lines = np.bincount(line_row, minlength=block.rows) - np.bincount(line_row[first], minlength=block.rows)
    _, first = np.unique(keys ^ salt[row], return_index=True)

    return [
        found.counts,
        block.totals(_CHARACTER[block.data]),
        block.totals(_SYMBOL[block.data]),
        dup_lines,
        in_repeat,
        block.totals(_UPPER[block.data]),
        block.totals(_DIGIT[block.data]),
        block.totals(_MARK[block.data]),
        np.bincount(row[first], minlength=block.rows),
    ]


def _statistics(texts: pa.Array) -> pa.Array:
    parts = [_block_statistics(b) for b in blocks(texts)]
    names = COUNTS + _SHAPES
    columns = [np.concatenate([p[i] for p in parts]) if parts else np.zeros(0) for i in range(len(names))]
    return pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names=names)


def statistics(text: Column) -> Column:
    """Struct of counts over a whole text: words, their characters, symbols, repeated lines and passages, shapes."""
    return F.arrow_udf(_statistics, _TYPE).asNondeterministic()(text)


def base_failed(stats: Column) -> Column:
    """Whether a text breaks the fixed limits: too few words, or too many of them in repeated passages."""
    return (stats["n_words"] < MIN_WORDS) | (100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * stats["n_words"])


def features(counts: np.ndarray) -> np.ndarray:
    """Shares of the counts, one row per document; added constants keep short texts from looking odd by chance."""
    words_, chars, symbols, dup_lines, in_repeat, upper, digits, marks, distinct = counts.astype(float).T
    n, c = words_ + 20, chars + 200
    return np.column_stack([
        (chars + 120) / n, symbols / n, dup_lines / np.sqrt(n), in_repeat / n, upper / c, digits / c, marks / n,
        (words_ - distinct) / n**1.25,
    ])


def _mean_path(n):
    n = np.maximum(np.asarray(n, float), 2)
    return 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n


@dataclass
class Forest:
    """Trees of random splits, each as flat arrays: feature (-1 in a leaf), cut, first child, and path length in a leaf."""

    feature: list[np.ndarray]
    cut: list[np.ndarray]
    child: list[np.ndarray]
    length: list[np.ndarray]
    scale: float
    threshold: float = 1.0

    def score(self, x: np.ndarray) -> np.ndarray:
        """Outlier score of each row, from near 0 (deep in every tree) to 1 (split off at once)."""
        total = np.zeros(len(x))
        at_row = np.arange(len(x))
        for feature, cut, child, length in zip(self.feature, self.cut, self.child, self.length, strict=True):
            node = np.zeros(len(x), np.int64)
            while (inner := feature[node] >= 0).any():
                rows, nodes = at_row[inner], node[inner]
                node[inner] = child[nodes] + (x[rows, feature[nodes]] >= cut[nodes])
            total += length[node]
        return 2.0 ** (-total / (len(self.feature) * self.scale))


def grow_forest(
    x: np.ndarray, low: np.ndarray, high: np.ndarray, trees: int = TREES, tree_rows: int = TREE_ROWS, seed: int = 7
) -> Forest:
    """Grow trees that halve the box from ``low`` to ``high`` at random places until rows stand alone.

    Splitting the box, not the range of the rows, also sets apart regions that
    hold no row, so values never seen among ``x`` end on short paths.
    """
    rng = np.random.default_rng(seed)
    size = min(tree_rows, len(x))
    depth_limit = 2 * int(np.ceil(np.log2(max(size, 2))))
    open_ = np.flatnonzero(high > low)
    grown = []
    for _ in range(trees):
        feature, cut, child, length = [-1], [0.0], [0], [0.0]
        waiting = [(0, x[rng.choice(len(x), size, replace=False)], 0, low, high)]
        while waiting:
            node, rows, depth, a, b = waiting.pop()
            if len(rows) < 2 or depth >= depth_limit or not len(open_):
                length[node] = depth + (float(_mean_path(len(rows))) if len(rows) > 1 else 0)
                continue
            f = rng.choice(open_)
            at = rng.uniform(a[f], b[f])
            right = rows[:, f] >= at
            feature[node], cut[node], child[node] = f, at, len(feature)
            left_high, right_low = b.copy(), a.copy()
            left_high[f] = right_low[f] = at
            waiting += [(len(feature), rows[~right], depth + 1, a, left_high)]
            waiting += [(len(feature) + 1, rows[right], depth + 1, right_low, b)]
            feature += [-1, -1]
            cut += [0.0, 0.0]
            child += [0, 0]
            length += [0.0, 0.0]
        grown.append([np.array(v) for v in (feature, cut, child, length)])
    return Forest(*map(list, zip(*grown, strict=True)), float(_mean_path(size)))


def fit_forest(documents: DataFrame, labels: DataFrame, limit: int = LABELLED_ROWS) -> Forest | None:
    """Grow a forest on the good ones of at most ``limit`` labelled documents and calibrate it; None without any.

    The bad ones only widen the range of values that trees split. The sample is the labels with the smallest hashes of their ids, so reruns take the same documents.
    """
    chosen = (
        labels.where("quality IS NOT NULL AND doc_id IS NOT NULL")
        .groupBy("doc_id").agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    )
    stats = (
        documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .select(F.xxhash64("doc_id").alias("place"), "quality", statistics(F.col("text")).alias("s"))
        .where(~base_failed(F.col("s")))
        .select("place", "quality", "s.*").toPandas()
        .sort_values(["place", *COUNTS])
    )
    x, good = features(stats[COUNTS + _SHAPES].to_numpy()), (stats["quality"] == 1).to_numpy()
    if good.sum() < 2:
        return None
    forest = grow_forest(x[good], x.min(0), x.max(0))
    forest.threshold = float(np.quantile(forest.score(x[good]), 1 - GOOD_REJECTED, method="higher"))
    return forest


def verdict(text: Column, forest: Forest | None) -> Column:
    """Struct of a text's ``stats``, ``base_failed``, ``outlier_score`` (0 without a forest) and ``kept``."""
    limit = forest.threshold if forest else 1.0

    @F.arrow_udf(f"struct<stats:{_TYPE},base_failed:boolean,outlier_score:double,kept:boolean>")
    def of(texts: pa.Array) -> pa.Array:
        stats = _statistics(texts)
        table = np.column_stack([np.asarray(stats.field(c)) for c in COUNTS + _SHAPES])
        score = forest.score(features(table)) if forest and len(table) else np.zeros(len(table))
        n_words, n_repeat = (np.asarray(stats.field(c)) for c in ("n_words", "n_repeat_words"))
        failed = (n_words < MIN_WORDS) | (100 * n_repeat > MAX_REPEAT_PERCENT * n_words)
        return pa.StructArray.from_arrays([stats, pa.array(failed), pa.array(score), pa.array(~failed & (score <= limit))],
                                          names=["stats", "base_failed", "outlier_score", "kept"])

    return of.asNondeterministic()(text)


def judge_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document with its ``stats``, ``base_failed``, ``outlier_score`` and ``kept``.

    All columns of ``documents`` stay; the four new ones replace columns of the same names.
    """
    judged = documents.withColumn("kept", verdict(F.col("text"), fit_forest(documents, labels)))
    return judged.withColumns({c: F.col("kept")[c] for c in ("stats", "base_failed", "outlier_score", "kept")})


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns only."""
    return documents.where(verdict(F.col("text"), fit_forest(documents, labels))["kept"])
