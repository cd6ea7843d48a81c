"""Index and search jobs checked against brute-force Python statements of the same rules."""

from __future__ import annotations

import hashlib
import math
import time

import numpy as np
import pyarrow as pa
import pytest
from corpuskit.operators import near_chunks

SCALE = "sf0.01"


def _ranked(scores: dict[str, float], k: int) -> list[tuple[str, float]]:
    rounded = sorted(((round(s, 6), i) for i, s in scores.items()), key=lambda t: (-t[0], t[1]))
    return [(i, s) for s, i in rounded[:k]]


def test_near_duplicates_among_vectors_around_one_direction(spark):
    """Vectors that are all somewhat alike meet in many bands, but only pairs that are nearly the same are worth storing."""
    # Made-up vectors: the last 100 are near copies of the first 100.
    rng = np.random.default_rng(2)
    some = rng.normal(size=(15_000, 64)) * 0.06 + np.eye(64)[0]
    table = np.concatenate([some, some[:100] + rng.normal(size=(100, 64)) * 0.005])
    table = (table / np.linalg.norm(table, axis=1, keepdims=True)).astype(np.float32)
    rows = pa.table({"id": [f"{i:06d}" for i in range(len(table))], "embedding": pa.array(table.tolist(), pa.list_(pa.float32()))})
    start = time.monotonic()
    got = near_chunks.near_duplicates(spark.createDataFrame(rows)).collect()
    assert time.monotonic() - start < 40
    pairs = {(int(r.id_a), int(r.id_b)): r.cosine for r in got}
    exact = table.astype(np.float64)
    assert len(pairs) == len(got) and all(a < b and abs(exact[a] @ exact[b] - c) < 1e-6 and c >= 0.95 for (a, b), c in pairs.items())
    assert sum((i, 15_000 + i) in pairs for i in range(100)) >= 90
