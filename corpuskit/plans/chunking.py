"""Chunking jobs over a folder of corpus tables.

Each job reads ``parsed_docs`` and ``papers`` below ``root``, writes its
tables below a fresh run folder (or ``out``), and returns the stored chunks.
Chunks are written partitioned by ``processed`` with dynamic partition
overwrite, so rerunning a batch replaces exactly that batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuskit.operators import chunks as ch
from corpuskit.session import new_run_dir
from corpuskit.sources.tables import append_rows, read_table, write_batch_partitions


def _out(spark: SparkSession, out: str | None, name: str) -> str:
    return out.rstrip("/") if out else new_run_dir(spark, name)


def write_chunks(spark: SparkSession, docs: DataFrame, chunks: DataFrame, out: str) -> DataFrame:
    """Quarantine unreadable documents, store chunks by batch, and read the chunks back."""
    append_rows(ch.unreadable_documents(docs), f"{out}/parsed_docs_quarantine.parquet")
    path = f"{out}/chunks.parquet"
    write_batch_partitions(chunks, path)
    return spark.read.schema(ch.CHUNK_SCHEMA).parquet(path).select(*ch.CHUNK_COLUMNS)


def build_chunks_batch(spark: SparkSession, root: str, batch: int | None = None, out: str | None = None) -> DataFrame:
    """Chunks of one parsed batch (default: the newest), enriched with paper metadata.

    Only the batch's partition of ``parsed_docs`` is read: the batch filter
    reaches the scan as a partition or row-group filter.
    """
    parsed = read_table(spark, root, "parsed_docs")
    if batch is None:
        batch = ch.latest_batch(parsed)
    docs = ch.distinct_documents(parsed.where(F.col("processed") == F.lit(batch)))
    chunks = ch.build_chunks(docs, read_table(spark, root, "papers"))
    stored = write_chunks(spark, docs, chunks, _out(spark, out, "chunks-batch"))
    return stored.where(F.col("processed") == F.lit(batch))


def build_chunks_all(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rebuild the chunks of every stored batch in one job."""
    docs = ch.distinct_documents(read_table(spark, root, "parsed_docs"))
    chunks = ch.build_chunks(docs, read_table(spark, root, "papers"))
    return write_chunks(spark, docs, chunks, _out(spark, out, "chunks-all"))


def build_chunks_current(spark: SparkSession, root: str) -> DataFrame:
    """Chunks of each paper's newest readable parse: the state the search index holds."""
    docs = ch.distinct_documents(read_table(spark, root, "parsed_docs"))
    return ch.build_chunks_current(docs, read_table(spark, root, "papers"))


def chunk_changes(spark: SparkSession, root: str) -> DataFrame:
    """Inserted, updated and deleted chunks between the states before and after the newest batch."""
    docs = ch.distinct_documents(read_table(spark, root, "parsed_docs"))
    b1, b2 = ch.last_two_batches(docs)
    if b2 is None:
        return spark.createDataFrame([], "id string, change string, text_before string, text_after string")
    rows = ch.chunk_changes_rows(docs, read_table(spark, root, "papers"), b1, b2)
    return ch.chunk_changes(rows)
