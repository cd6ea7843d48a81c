"""Ingest runs on a small made-up feed."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from corpuskit.operators import chunks as ch
from corpuskit.operators import ingest
from corpuskit.plans import chunking, ingesting
from corpuskit.plans.ingesting import run_paper_ingest
from corpuskit.session import new_run_dir

from .conftest import data_dir

NOW = datetime(2026, 7, 1, 4, 0, tzinfo=timezone.utc)
FEED = (
    "paper_id string, title string, authors array<struct<name:string>>, summary string, pdf_url string, "
    "categories array<string>, primary_category string, published_ts timestamp, updated_ts timestamp, fetched_ts timestamp"
)


def test_a_rerun_stores_the_same_papers(spark):
    """One paper is published in the closing minute, where a window that starts at the run itself would begin."""
    times = {"a": NOW - timedelta(hours=20), "b": NOW - timedelta(hours=2), "c": NOW}
    feed = spark.createDataFrame(
        [(i, i, [("n",)], "s", "u", ["cs.AI"], "cs.AI", t, t, NOW) for i, t in times.items()], FEED
    )
    files = spark.createDataFrame(
        [(f"/lake/raw/papers/1/{i}.pdf", NOW, 5, bytearray(b"%PDF-")) for i in times],
        "path string, modification_time timestamp, length long, content binary",
    )
    papers = f"{new_run_dir(spark, 'papers')}/papers.parquet"
    spark.createDataFrame([], ingest.PAPERS_SCHEMA).write.partitionBy("processed").parquet(papers)
    stored = spark.createDataFrame([("old", "t", [], "s", "u", 202606290000, 202606300400, "v", NOW)],
                                   "paper_id string, title string, authors array<string>, summary string, pdf_url string, "
                                   "published long, processed long, volume_path string, ingest_ts timestamp")
    stored.write.mode("append").partitionBy("processed").parquet(papers)
    runs = []
    for _ in range(2):
        run_paper_ingest(spark, feed, files, papers, papers.replace("papers.parquet", "report.parquet"), NOW)
        runs.append(sorted((r.paper_id, r.published) for r in spark.read.parquet(papers).collect()))
    assert [i for i, _ in runs[0]] == ["a", "b", "c", "old"] and runs[0] == runs[1]


def test_files_that_the_text_parser_cannot_read(spark):
    files = spark.createDataFrame(
        [("a", bytearray(b"%PDF-1.7 binary")), ("b", bytearray(b"Title\nFirst line")), ("c", bytearray(b"\xff\xfe\xfa")), ("d", None)],
        "path string, content binary",
    )
    docs = ch.distinct_documents(ingest.parse_documents(files, 1))
    assert sorted(r.path for r in ch.unreadable_documents(docs).collect()) == ["a", "c"]
    assert [r.raw for r in ch.text_elements(docs).collect()] == ["First line"]


def test_stages_of_papers(spark):
    """One made-up paper for each stage; a later parse without text takes a paper out of the index."""
    text, figure = ('{"document": {"elements": [{"id": "1", "type": "%s", "content": "x"}]}}' % kind for kind in ("text", "figure"))
    wanted = ["nofile", "landed", "stored", "broken", "empty", "found", "emptied"]
    feed = spark.createDataFrame([(i, ["cs.AI", "cs.CL"]) for i in wanted] + [("other", ["cs.AIX"])], "paper_id string, categories array<string>")
    files = spark.createDataFrame([("/1/landed.pdf", 5), ("/1/nofile.pdf", 0), ("/1/nofile.PDF", 5), ("/1/unlisted.pdf", 5)], "path string, length long")
    papers = spark.createDataFrame([(i, run) for i in wanted[2:] for run in (1, 2)], "paper_id string, processed long")
    parsed = spark.createDataFrame(
        [("/1/broken.pdf", '{"docu', 1), ("/1/empty.pdf", "{}", 1), ("/1/found.pdf", text, 1), ("/1/found.pdf", text, 1),
         ("/2/found.pdf", None, 2), ("/1/emptied.pdf", text, 1), ("/2/emptied.pdf", figure, 2), ("/1/extra.pdf", text, 1)],
        "path string, parsed_content string, processed long")
    got = {r.paper_id: tuple(r)[1:] for r in ingest.paper_stages(feed, files, papers, parsed).collect()}
    assert got == {"nofile": ("no_file", 0, None), "landed": ("not_stored", 0, None), "stored": ("not_parsed", 0, 2),
                   "broken": ("unreadable", 0, 2), "empty": ("no_text", 0, 2), "found": ("searchable", 1, 2),
                   "emptied": ("no_text", 0, 2), "extra": ("searchable", 1, None)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_searchable_papers_are_those_with_chunks(spark, scale):
    report = {r.paper_id: r.n_chunks for r in ingesting.paper_stage_report(spark, data_dir(scale)).where("stage = 'searchable'").collect()}
    chunks = chunking.build_chunks_current(spark, data_dir(scale)).groupBy("paper_id").count().collect()
    assert report == {r.paper_id: r["count"] for r in chunks}
