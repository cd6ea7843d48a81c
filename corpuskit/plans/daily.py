"""The scheduled daily run: watermark, feed window, papers, parse, chunks and index sync.

Tables live in a lake folder: ``papers``, ``parsed_docs`` and ``chunks``
partitioned by ``processed``, and one folder per index state. Papers are
written last, after their documents are parsed and chunked, so a failed run
does not advance the window. A run with no new paper writes nothing.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuskit.operators import chunks as ch
from corpuskit.operators import index as ix
from corpuskit.operators import ingest
from corpuskit.sources.tables import write_batch_partitions

SUMMARY_SCHEMA = "batch bigint, window_start bigint, n_papers bigint, n_parsed bigint, n_chunks bigint, n_index bigint, skipped boolean"


def run_daily_ingest(
    spark: SparkSession, feed: DataFrame, files: DataFrame, lake: str, now: datetime, lake_root: str = "/lake/raw/papers",
    parser=None,
) -> DataFrame:
    """One scheduled run against the tables below ``lake``; returns a one-row summary.

    ``parser`` reads the documents (see :func:`corpuskit.operators.ingest.parse_documents`).
    Those that it cannot read go to the table ``parsed_docs_quarantine``.
    """
    papers_path, parsed_path, chunks_path = (f"{lake}/{n}.parquet" for n in ("papers", "parsed_docs", "chunks"))
    stored = spark.read.schema(ingest.PAPERS_SCHEMA).parquet(papers_path)
    start, end = ingest.window_bounds(ingest.earlier_batches(stored, now), now)
    batch = ingest.new_paper_batch(feed, stored, files, start, end, lake_root).select(*ingest.PAPER_COLUMNS).checkpoint()
    n_papers = batch.count()
    if n_papers == 0:
        return spark.createDataFrame([(end, start, 0, 0, 0, None, True)], SUMMARY_SCHEMA)
    docs_files = ingest.landed_documents(files).where(F.col("length") > 0).join(batch.select("paper_id"), "paper_id", "left_semi")
    parsed = ingest.parse_documents(files.join(docs_files.select("path"), "path", "left_semi"), end, parser)
    write_batch_partitions(parsed, parsed_path)
    all_parsed = spark.read.parquet(parsed_path)
    docs = ch.distinct_documents(all_parsed.where(F.col("processed") == end))
    write_batch_partitions(ch.unreadable_documents(docs), f"{lake}/parsed_docs_quarantine.parquet")
    papers_after = stored.where(F.col("processed") != end).unionByName(batch)
    write_batch_partitions(ch.build_chunks(docs, papers_after), chunks_path)
    all_docs = ch.distinct_documents(all_parsed)
    b1, b2 = ch.last_two_batches(all_docs)
    previous = f"{lake}/index-{b1}"
    try:
        start_index = spark.read.parquet(previous)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        start_index = ix.build_vector_index(ch.index_chunks(ch.build_chunks_current(all_docs, papers_after, b1)))
    changes = ch.chunk_changes_rows(all_docs, papers_after, b1, b2).checkpoint()
    ix.apply_changes(start_index, changes).write.mode("overwrite").parquet(f"{lake}/index-{b2}")
    write_batch_partitions(batch, papers_path)
    n_parsed = spark.read.parquet(parsed_path).where(F.col("processed") == end).count()
    n_chunks = spark.read.schema(ch.CHUNK_SCHEMA).parquet(chunks_path).where(F.col("processed") == end).count()
    n_index = spark.read.parquet(f"{lake}/index-{b2}").count()
    return spark.createDataFrame([(end, start, n_papers, n_parsed, n_chunks, n_index, False)], SUMMARY_SCHEMA)
