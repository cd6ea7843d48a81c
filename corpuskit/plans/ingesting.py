"""Ingest jobs: the window, the feed, document files and the papers table.

The papers table a run appends to lives at ``papers_path``, partitioned by
``processed``; a run writes its batch with dynamic partition overwrite, so a
rerun with the same clock replaces its own batch and leaves the rest alone.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuskit.operators import ingest
from corpuskit.session import new_run_dir
from corpuskit.sources.tables import append_rows, read_table, write_batch_partitions

RUN_TIME = datetime(2026, 7, 1, 4, 0, tzinfo=timezone.utc)
LAKE_ROOT = "/lake/raw/papers"


def ingest_watermark(spark: SparkSession, root: str, now: datetime = RUN_TIME) -> DataFrame:
    """Start and end of the next ingest window."""
    return ingest.ingest_window(read_table(spark, root, "papers"), now)


def feed_window_select(spark: SparkSession, root: str, now: datetime = RUN_TIME) -> DataFrame:
    """Landed feed rows in cs.AI submitted inside the ingest window."""
    start, end = ingest.window_bounds(read_table(spark, root, "papers"), now)
    return ingest.select_feed_window(read_table(spark, root, "paper_feed"), start, end)


def normalize_feed(spark: SparkSession, root: str, batch: int = 202607010400, lake_root: str = LAKE_ROOT) -> DataFrame:
    """Every landed feed row typed into the stored papers layout for one batch stamp."""
    return ingest.normalize_feed(read_table(spark, root, "paper_feed"), batch, lake_root)


def missing_documents_report(spark: SparkSession, root: str) -> DataFrame:
    """For each landed feed paper: whether its document file arrived, arrived empty, or is missing."""
    return ingest.document_status(read_table(spark, root, "paper_feed"), read_table(spark, root, "landed_files"))


def paper_stage_report(spark: SparkSession, root: str) -> DataFrame:
    """How far every wanted paper got from the feed to the search index."""
    return ingest.paper_stages(*(read_table(spark, root, name) for name in ("paper_feed", "landed_files", "papers", "parsed_docs")))


def landed_files_scan(spark: SparkSession, root: str) -> DataFrame:
    """Landed files with paper id, run folder, size and a PDF signature check."""
    return ingest.landed_files_scan(read_table(spark, root, "landed_files"))


def parse_documents(spark: SparkSession, root: str, now: datetime = RUN_TIME) -> DataFrame:
    """Parse every landed document into typed elements stamped with the run's batch."""
    files = read_table(spark, root, "landed_files").where(F.col("length") > 0)
    return ingest.parse_documents(files, ingest.stamps.stamp_of(now))


def parsed_docs_validate(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Status of every distinct parsed row; malformed rows go to a quarantine table."""
    checked = ingest.validate_parsed(read_table(spark, root, "parsed_docs"))
    quarantine = checked.where(F.col("status") == "malformed").select("path", "parsed_content", "processed")
    append_rows(quarantine, f"{out or new_run_dir(spark, 'parsed-validate')}/parsed_docs_quarantine.parquet")
    return checked.select("path", "processed", "status", "n_elements", "n_text")


def run_paper_ingest(
    spark: SparkSession, feed: DataFrame, files: DataFrame, papers_path: str, report_path: str,
    now: datetime = RUN_TIME, lake_root: str = LAKE_ROOT,
) -> DataFrame:
    """One daily ingest run against the papers table at ``papers_path``.

    Reports feed papers without a usable file, then appends the batch of new
    papers (nothing when it is empty) and returns the batch as stored.
    """
    stored = spark.read.schema(ingest.PAPERS_SCHEMA).parquet(papers_path)
    start, end = ingest.window_bounds(ingest.earlier_batches(stored, now), now)
    append_rows(ingest.document_status(feed, files).where(F.col("status") != "present"), report_path)
    batch = ingest.new_paper_batch(feed, stored, files, start, end, lake_root).select(*ingest.PAPER_COLUMNS)
    if batch.isEmpty():
        return spark.createDataFrame([], ingest.PAPERS_SCHEMA)
    write_batch_partitions(batch, papers_path)
    return spark.read.schema(ingest.PAPERS_SCHEMA).parquet(papers_path).where(F.col("processed") == end)
