"""Pairs of chunks with nearly the same vector.

Equal vectors are folded into one node first, so boilerplate that repeats word
for word costs one comparison. Nodes whose vectors lie on the same side of
several random planes share a band and are compared exactly, where they meet: only
pairs that are alike leave the task, each from the first band that the two share. With
more nodes the bands get narrower and more numerous, so bands stay small while a
pair at the limit is still found with the same chance.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuskit.session import checkpoint_root

LEAST_COSINE = 0.95
#: Share of the pairs exactly at the limit that may be missed.
MISSED = 0.03
#: Vectors that a band holds together on average, as a power of two.
BAND_BITS = 8
_TOGETHER = 1024


def band_plan(n: int, least: float = LEAST_COSINE, missed: float = MISSED) -> tuple[int, int]:
    """Planes per band, and bands, for ``n`` vectors."""
    planes = min(max(math.ceil(math.log2(max(n, 2))) - BAND_BITS, 8), 40)
    together = (1 - math.acos(least) / math.pi) ** planes
    return planes, math.ceil(math.log(missed) / math.log(1 - together))


def _keys(vectors: np.ndarray, planes: int, bands: int, seed: int = 5) -> np.ndarray:
    """The side of each band's planes that each vector lies on, as one number for each band."""
    normals = np.random.default_rng(seed).normal(size=(vectors.shape[1], planes * bands))
    sides = (vectors @ normals > 0).reshape(len(vectors), bands, planes)
    return sides @ (1 << np.arange(planes, dtype=np.int64))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return np.asarray(vectors.flatten(), np.float64).reshape(len(vectors), -1)


def _bands(vector: Column, planes: int, bands: int) -> Column:
    @F.arrow_udf("array<long>")
    def of(vectors: pa.Array) -> pa.Array:
        return pa.array(list(_keys(_matrix(vectors), planes, bands)) if len(vectors) else [], pa.list_(pa.int64()))

    return of(vector)


def _alike(planes: int, bands: int, least: float) -> Callable:
    """Pairs of at least the cosine ``least`` among rows with the same band and keys, which must follow each other."""

    def pairs(rows: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(rows).combine_chunks().to_batches()[0]
        if table.num_rows < 2:
            return
        node, band, vectors = table.column("node"), table.column("band")[0].as_py(), _matrix(table.column("embedding"))
        keys = _keys(vectors, planes, bands)[:, :band]
        for at in range(0, len(vectors), _TOGETHER):
            cosine = np.rint(vectors[at : at + _TOGETHER] @ vectors[at:].T * 1e6) / 1e6
            a, b = np.nonzero(np.triu(cosine >= least, 1))
            new = ~(keys[a + at] == keys[b + at]).any(1)
            a, b = a[new], b[new]
            yield pa.record_batch([node.take(pa.array(a + at)), node.take(pa.array(b + at)), pa.array(cosine[a, b])], names=["node", "node_b", "cosine"])

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last = [], None
        for batch in batches:
            run = np.stack([np.asarray(batch.column(c), np.int64) for c in ("band", "key")], 1)
            if not len(run):
                continue
            if held and tuple(run[0]) != last:
                yield from pairs(held)
                held = []
            last = tuple(run[-1])
            cuts = np.flatnonzero((run[1:] != run[:-1]).any(1)) + 1
            for start, stop in pairwise([0, *cuts.tolist(), len(run)]):
                held.append(batch.slice(start, stop - start))
                if stop < len(run):
                    yield from pairs(held)
                    held = []
        if held:
            yield from pairs(held)

    return of


def _cosine(a: str, b: str) -> Column:
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.round(F.aggregate(products, F.lit(0.0), lambda s, x: s + x), 6)


def near_duplicates(entries: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """``id_a, id_b, cosine`` for pairs of entries (``id``, ``embedding``) with a cosine of at least ``least``.

    Zero vectors are like nothing. All pairs with equal vectors are found, others with a
    chance that grows with their cosine from ``1 - MISSED`` on.
    """
    checkpoint_root(entries.sparkSession)
    used = entries.select("id", "embedding").where(F.exists("embedding", lambda x: x != 0))
    nodes = used.groupBy("embedding").agg(F.min("id").alias("node")).checkpoint()
    members = used.join(nodes, "embedding").select("id", "node", _cosine("embedding", "embedding").alias("cosine")).checkpoint()
    planes, bands = band_plan(nodes.count(), least)
    banded = nodes.select("node", "embedding", F.posexplode(_bands(F.col("embedding"), planes, bands)).alias("band", "key"))
    together = banded.repartition("band", "key").sortWithinPartitions("band", "key")
    near = together.mapInArrow(_alike(planes, bands, least), "node string, node_b string, cosine double")
    second = members.select(F.col("id").alias("other"), F.col("node").alias("node_b"))
    unlike = near.join(members.select("id", "node"), "node").join(second, "node_b").select("id", "other", "cosine")
    equal = members.join(second, F.col("node") == F.col("node_b")).where("id < other").select("id", "other", "cosine")
    return unlike.union(equal).select(F.least("id", "other").alias("id_a"), F.greatest("id", "other").alias("id_b"), "cosine")
