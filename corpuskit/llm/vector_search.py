"""Exact search for the largest inner products, in buckets of vectors of similar length.

Vectors are stored from the longest to the shortest, and every run of rows is a
bucket. A query's k-th best product so far, divided by its own length and the
bucket's greatest length, is the cosine that a vector there must reach. Where no
vector can, the bucket is passed over. A high cosine confines each coordinate of a
vector to a narrow range, so only vectors within the narrowest ranges are left
to multiply. A low cosine leaves pruning by length: the bucket is multiplied down
to the last vector that is long enough. All remaining products are computed exactly.

Components are scaled to integers, so equal products are equal in every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpuskit.llm.staging import written

SCALE = 256
TOP = 5
#: Queries sent to all tasks at once; more take further passes over the buckets.
PASS_BYTES = 32 << 20
BUCKET_ROWS = 4096
#: From this cosine on, a bucket is pruned by coordinates instead of lengths.
STEEP = 0.7
_TOGETHER = 128
_ROWS = "vec_id long, size int, length double, components binary"


def _scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as 64-bit integer components with their length; rows that hold no whole finite vector are left out."""
    for batch in batches:
        batch = batch.filter(pc.and_(batch.column("embedding").is_valid(), batch.column("vec_id").is_valid()))
        lists = batch.column("embedding")
        sizes = np.asarray(pc.list_value_length(lists), np.int64)
        flat = np.asarray(lists.flatten().cast(pa.float64()).fill_null(np.nan))
        ends = np.cumsum(sizes)
        broken = np.bincount(np.repeat(np.arange(len(sizes)), sizes), ~np.isfinite(flat), len(sizes))
        whole = np.flatnonzero((broken == 0) & (sizes > 0))
        parts = [np.floor(SCALE * flat[ends[i] - sizes[i] : ends[i]]) for i in whole]
        lengths = [float(np.sqrt(v @ v)) for v in parts]
        yield pa.record_batch(
            [batch.column("vec_id").take(pa.array(whole)), pa.array(sizes[whole].astype(np.int32)), pa.array(lengths, pa.float64()),
             pa.array([v.astype(np.int64).tobytes() for v in parts], pa.binary())],
            names=["vec_id", "size", "length", "components"],
        )


def build_buckets(vectors: DataFrame) -> DataFrame:
    """Write all vectors from the longest to the shortest; ids split runs of equal length over tasks."""
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").mapInArrow(_scaled, _ROWS)
    order = ["size", F.desc("length"), "vec_id"]
    return written(rows.repartitionByRange(*order).sortWithinPartitions(*order), "vector-buckets")


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int64).reshape(-1, size)


class Bucket:
    """Vectors of similar length, the longest first."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, vectors: np.ndarray):
        self.ids, self.lengths, self.vectors = ids, lengths, vectors
        self._sorted: tuple[np.ndarray, np.ndarray] | None = None

    def near(self, query: np.ndarray, length: float, cosine: float) -> np.ndarray:
        """Rows that can have this cosine with the query: those in the coordinate ranges that hold the fewest."""
        if self._sorted is None:
            units = self.vectors / np.maximum(self.lengths, 1e-300)[:, None]
            order = np.argsort(units, axis=0)
            self._sorted = order, np.take_along_axis(units, order, 0)
        order, values = self._sorted
        angle, spread = np.arccos(np.clip(query / length, -1, 1)), np.arccos(min(cosine, 1.0)) + 1e-7
        low, high = np.cos(np.minimum(angle + spread, np.pi)) - 1e-9, np.cos(np.maximum(angle - spread, 0)) + 1e-9
        focus = np.argsort(-np.abs(query))[:4]
        ranges = [(np.searchsorted(values[:, f], low[f]), np.searchsorted(values[:, f], high[f], "right"), f) for f in focus]
        a, b, first = min(ranges, key=lambda r: r[1] - r[0])
        rows = order[a:b, first]
        for f in focus[focus != first]:
            unit = self.vectors[rows, f] / np.maximum(self.lengths[rows], 1e-300)
            rows = rows[(unit >= low[f]) & (unit <= high[f])]
        return rows


def _best(query: np.ndarray, score: np.ndarray, ids: np.ndarray, top: int) -> tuple[np.ndarray, ...]:
    """The ``top`` largest scores of each query in order, ties to the smaller id, with their places."""
    order = np.lexsort((ids, -score, query))
    query, score, ids = query[order], score[order], ids[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    keep = place < top
    return query[keep], score[keep], ids[keep], place[keep]


def _search(ids: np.ndarray, lengths: np.ndarray, queries: np.ndarray, top: int) -> Callable:
    """The best vectors of a partition for queries of one size, with thresholds carried from bucket to bucket."""

    def reached(bucket: Bucket, last: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        whole = float(lengths.max() * bucket.lengths[0]) < 2**53
        exact = np.float64 if whole else np.int64
        vectors, own = bucket.vectors.astype(exact), queries.astype(exact)
        most = lengths * bucket.lengths[0] * (1 + 1e-9)
        alive = most >= last
        cosine = np.where(most > 0, last / np.maximum(most, 1e-300), -1.0)
        for i in np.flatnonzero(alive & (cosine >= STEEP)):
            rows = bucket.near(queries[i], lengths[i], cosine[i])
            score = vectors[rows] @ own[i]
            hit = (score >= last[i]) & (bucket.ids[rows] != ids[i])
            yield np.full(hit.sum(), i), score[hit], bucket.ids[rows[hit]]
        flat = np.flatnonzero(alive & (cosine < STEEP))
        for at in range(0, len(flat), _TOGETHER):
            some = flat[at : at + _TOGETHER]
            needed = np.where(last[some] > 0, last[some] / np.maximum(lengths[some] * (1 + 1e-9), 1e-300), 0).min()
            n = int(np.searchsorted(-bucket.lengths, -needed, "right"))
            score = own[some] @ vectors[:n].T
            mine = ids[some][:, None] == bucket.ids[None, :n]
            enough = last[some]
            if n > top:
                enough = np.maximum(enough, np.partition(np.where(mine, -np.inf, score), n - top, axis=1)[:, n - top])
            row, column = np.nonzero((score >= enough[:, None]) & ~mine)
            yield some[row], score[row, column], bucket.ids[column]

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = np.full(len(ids), -np.inf)
        best = tuple(np.zeros(0, np.int64) for _ in range(3))
        for batch in batches:
            batch = batch.filter(pc.equal(batch.column("size"), queries.shape[1]))
            for at in range(0, batch.num_rows, BUCKET_ROWS):
                part = batch.slice(at, BUCKET_ROWS)
                part = part.take(pc.sort_indices(part, [("length", "descending")]))
                bucket = Bucket(np.asarray(part.column("vec_id")), np.asarray(part.column("length")), _matrix(part.column("components"), queries.shape[1]))
                found = [best, *reached(bucket, last)]
                query, score, vec, place = _best(*(np.concatenate([f[j] for f in found]).astype(np.int64) for j in range(3)), top)
                best = query, score, vec
                full = place == top - 1
                last[query[full]] = score[full]
        yield pa.record_batch([pa.array(ids[best[0]]), pa.array(best[2]), pa.array(best[1])], names=["query_id", "vec_id", "score"])

    return of


def top_products(vectors: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` vectors with the largest inner product for each query: ``query_id, rank, vec_id, score``.

    Both tables hold ``vec_id`` and ``embedding``. A component x counts as
    floor(256 x). Rows with a query's own id are no candidates of it. Equal
    scores rank by ``vec_id``; repeated rows rank each, and a repeated query counts
    once. Vectors that are null, empty or hold null or non-finite components take
    no part, nor do rows without an id. Vectors of another size have no product
    with a query. An empty table gives no rows.
    """
    buckets = build_buckets(vectors)
    wanted = queries.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").mapInArrow(_scaled, _ROWS)
    wanted = written(wanted.dropDuplicates(["vec_id"]), "vector-queries")
    sizes = wanted.groupBy("size").agg(F.count(F.lit(1)).alias("n")).collect()
    found = []
    for size, n in sizes:
        parts = n * (size + 2) * 8 // PASS_BYTES + 1
        for i in range(parts):
            own = wanted.where((F.col("size") == size) & (F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == i)).toArrow()
            if len(own):
                matrix = _matrix(own["components"], size)
                search = _search(np.asarray(own["vec_id"]), np.asarray(own["length"]), matrix, top)
                found.append(written(buckets.mapInArrow(search, "query_id long, vec_id long, score long"), "products"))
    if not found:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return reduce(DataFrame.union, found).withColumn("rank", place).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")
