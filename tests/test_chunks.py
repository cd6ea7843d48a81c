"""Chunk extraction, cleaning and enrichment."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from corpuskit.functions import text
from corpuskit.operators import chunks as ch
from corpuskit.operators import index as ix
from corpuskit.operators.ingest import PAPERS_SCHEMA
from corpuskit.plans import chunking

from .conftest import assert_same, data_dir, duck, rows_of

SQL_DIR = Path(chunking.__file__).parent


@pytest.mark.parametrize(
    "raw, want",
    [
        ("docu-\nments", "documents"),
        ("é- \r\n  è", "éè"),
        ("a-\nb-\nc", "ab- c"),
        ("10-\n20", "1020"),
        ("a -\nb", "a - b"),
        ("well-known", "well-known"),
        ("\t a \u001fb \n", "a b"),
        ("x　 y", "x y"),
        ("", ""),
    ],
)
def test_clean_chunk_text(spark, raw, want):
    got = spark.createDataFrame([(raw,)], "t string").select(text.clean_chunk_text("t")).first()[0]
    assert got == want


@pytest.mark.parametrize(
    "path, want",
    [("/x/2601.00001v1.pdf", "2601.00001v1"), ("/x/a.pdf.b.pdf", "a.b"), ("/x/A.PDF", "A.PDF")],
)
def test_paper_id_from_path(spark, path, want):
    assert spark.createDataFrame([(path,)], "p string").select(text.paper_id_from_path("p")).first()[0] == want


def test_edge_documents(spark):
    # Documents made up for the test: broken JSON, an empty object, elements without ids or content.
    rows = [
        ("/d/1/p.pdf", '{"document": {"elements": [{"id": "0", "type": "title", "content": "T"},'
         ' {"type": "text"}, {"id": 7, "type": "text", "content": "x-\\n y"}, {"id": null, "type": "text", "content": null}]}}', 1),
        ("/d/1/q.pdf", "{}", 1),
        ("/d/1/r.pdf", '{"document": {"elements": [{"id": "0", "type": "tit', 1),
        ("/d/1/s.pdf", '{"document": {"elements": [{"id": "0", "type": "figure", "content": "f"}]}}', 1),
        ("/d/1/p.pdf", '{"document": {"elements": [{"id": "0", "type": "title", "content": "T"},'
         ' {"type": "text"}, {"id": 7, "type": "text", "content": "x-\\n y"}, {"id": null, "type": "text", "content": null}]}}', 1),
    ]
    parsed = spark.createDataFrame(rows, "path string, parsed_content string, processed bigint")
    papers = spark.createDataFrame(
        [("p", "old", None, "s", "u", 202601020304, 1, "/v", None), ("p", "new", ["a", None, "b"], "s", "u", 202612312359, 2, "/v", None)],
        "paper_id string, title string, authors array<string>, summary string, pdf_url string, published bigint, "
        "processed bigint, volume_path string, ingest_ts timestamp",
    )
    docs = ch.distinct_documents(parsed)
    got = sorted(ch.build_chunks(docs, papers).collect(), key=lambda r: r.position)
    assert [(r.id, r.position, r.text) for r in got] == [("p_", 1, ""), ("p_7", 2, "xy"), ("p_", 3, "")]
    assert {(r.title, r.authors, r.year, r.month, r.day) for r in got} == {("new", "a, b", 2026, 12, 31)}
    assert sorted(r.path for r in ch.unreadable_documents(docs).collect()) == ["/d/1/r.pdf"]


def _parsed(spark, rows):
    return ch.distinct_documents(spark.createDataFrame(rows, "path string, parsed_content string, processed bigint"))


def _document(**contents):
    return json.dumps({"document": {"elements": [{"id": i, "type": "text", "content": c} for i, c in contents.items()]}})


def test_items_that_are_no_objects_cost_no_text(spark):
    text_item = '{"id": "3", "type": "text", "content": "kept"}'
    docs = _parsed(spark, [("/d/p.pdf", '{"document": {"elements": ["x", null, 5, ' + text_item + "]}}", 1)])
    assert [(r.position, r.chunk_id, r.raw) for r in ch.text_elements(docs).collect()] == [(3, "3", "kept")]


@pytest.mark.parametrize(
    "content, readable",
    [('{"a": 1}', True), (' {"a": {"end": 0}}\n', True), ('{"a": 1} junk', False), ('{"a": 1}, {"b": 2}', False),
     ('{"a": 1}}', False), ("[1]", False), ("5", False), ("", False), (None, False)],
)
def test_only_whole_objects_are_readable(spark, content, readable):
    assert _parsed(spark, [("/d/p.pdf", content, 1)]).first().readable is readable


@pytest.mark.parametrize(
    "first, second",
    [
        ([("x", {"1_2": "long id"}), ("x_1", {"2": "short id"})], [("x_1", {"2": "changed"})]),
        ([("x", {"1_2": "long id"}), ("x_1", {"2": "short id"})], [("x", {"9": "other"})]),
        ([("x", {"1_2": "long id"}), ("x_1", {"2": "short id"})], [("x_1", {"9": "other"})]),
        ([("x_1", {"2": "short id"})], [("x", {"1_2": "long id"})]),
        ([], [("x", {"1_2": "long id"}), ("x_1", {"2": "short id"})]),
    ],
)
def test_changes_of_ids_that_papers_share(spark, first, second):
    """Paper x with chunk 1_2 and paper x_1 with chunk 2 share an id; applied changes give the rebuilt index."""
    rows = [(f"/d/{p}.pdf", _document(**c), b) for b, batch in ((1, first), (2, second)) for p, c in batch]
    docs = _parsed(spark, rows)
    papers = spark.createDataFrame([], PAPERS_SCHEMA)
    old, new = ch.last_two_batches(docs)
    before = ix.build_vector_index(ch.index_chunks(ch.build_chunks_current(docs, papers, old)))
    changes = ch.chunk_changes_rows(docs, papers, old, new)
    synced = ix.apply_changes(before if old else before.limit(0), changes)
    rebuilt = ix.build_vector_index(ch.index_chunks(ch.build_chunks_current(docs, papers)))
    assert rows_of(synced) == rows_of(rebuilt)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_all_batches_match_sql(spark, scale):
    df = chunking.build_chunks_all(spark, data_dir(scale))
    assert_same(df, duck(scale), (SQL_DIR / "chunks_of_all_batches.sql").read_text())


def test_batch_filter_prunes_partitions(spark, tmp_path):
    parsed = spark.read.parquet(f"{data_dir('sf0.01')}/parsed_docs.parquet")
    path = str(tmp_path / "parsed_docs")
    parsed.write.partitionBy("processed").parquet(path)
    b = ch.latest_batch(parsed)
    plan = spark.read.parquet(path).where(F.col("processed") == b)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(processed" in plan and str(b) in plan
