"""The stored index, its stream, and near-duplicate chunks."""

from __future__ import annotations

import json

import numpy as np
import pytest

from corpuskit.operators import index as ix
from corpuskit.operators import near_chunks
from corpuskit.streaming import streams

PAPERS = "paper_id string, title string, authors array<string>, summary string, pdf_url string, published long, processed long, volume_path string, ingest_ts timestamp"


def _chunks(spark, texts: dict[str, str]):
    rows = [(i, "p", i, t, None, None, None, 2026, 1, 1) for i, t in texts.items()]
    return spark.createDataFrame(rows, ", ".join(f"{c} {'int' if c in ('year', 'month', 'day') else 'string'}" for c in ix.INDEX_COLUMNS[:-1]))


def test_streamed_index_drops_papers_parsed_to_no_text(spark, tmp_path):
    """Made-up parses land in two runs of the stream."""
    papers = spark.createDataFrame([], PAPERS)

    def land(name, *parses):
        rows = [(f"/lake/{p}.pdf", json.dumps({"document": {"elements": e}}) if e is not None else "{broken", b) for p, b, e in parses]
        spark.createDataFrame(rows, streams.PARSED_DOCS_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/landing/{name}")

    def run():
        streams.run_index_stream(spark, f"{tmp_path}/landing/*", papers, f"{tmp_path}/out", f"{tmp_path}/progress")
        return {r.id: r.text for r in streams.read_index_stream(spark, f"{tmp_path}/out").collect()}

    words = [{"id": "1", "type": "text", "content": "some words"}]
    land("1", ("p", 1, words), ("q", 1, words), ("r", 1, words), ("s_1", 1, words), ("s", 1, [{"id": "1_1", "type": "text", "content": "first"}]))
    assert run() == {"p_1": "some words", "q_1": "some words", "r_1": "some words", "s_1_1": "first"}
    land("2", ("p", 2, [{"id": "1", "type": "figure", "content": "x"}]), ("q", 2, None), ("s", 2, []))
    assert run() == {"q_1": "some words", "r_1": "some words", "s_1_1": "some words"}


def test_near_duplicate_chunks(spark):
    """Made-up vectors: groups around common centres, equal ones, and a zero vector."""
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(60, 64))
    vectors = centres[rng.integers(0, 60, 800)] + 0.2 * rng.normal(size=(800, 64))
    vectors[700:740] = vectors[700]
    vectors = (vectors / np.linalg.norm(vectors, axis=1)[:, None]).astype(np.float32)
    vectors[799] = 0
    ids = [f"c{i}" for i in range(800)]
    table = spark.createDataFrame(list(zip(ids, vectors.tolist())), "id string, embedding array<float>")
    cosines = np.round(vectors.astype(float) @ vectors.astype(float).T, 6)
    want = {(min(ids[a], ids[b]), max(ids[a], ids[b])) for a, b in np.argwhere(cosines >= 0.95) if a < b}
    rows = near_chunks.near_duplicates(table).collect()
    got = {(r.id_a, r.id_b) for r in rows}
    assert len(rows) == len(got) and got <= want and len(got) >= 0.9 * len(want) > 0
    assert {p for p in want if {int(x[1:]) for x in p} <= set(range(700, 740))} <= got
