"""Restartable triggered streams over landed arrivals.

Each stream reads newly landed Parquet files with Structured Streaming,
consumes everything available and stops (``Trigger.AvailableNow``), and keeps
its progress in a checkpoint folder, so the next run resumes where the last
one ended. Output goes through :mod:`corpuskit.streaming.sinks`, which makes
replayed micro-batches harmless.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuskit.functions import stamps
from corpuskit.operators import chunks as ch
from corpuskit.operators import index as ix
from corpuskit.operators import ingest, serving
from corpuskit.streaming.sinks import read_epochs, write_epoch

PARSED_DOCS_SCHEMA = "path string, parsed_content string, processed bigint"
FEED_SCHEMA = (
    "paper_id string, title string, authors array<struct<name: string>>, summary string, pdf_url string, "
    "categories array<string>, primary_category string, published_ts timestamp, updated_ts timestamp, fetched_ts timestamp"
)
LOG_SCHEMA = (
    "request_id string, session_id string, endpoint_name string, model_version string, request_ts timestamp, "
    "logged_ts timestamp, status_code int, execution_ms bigint, request string, response string"
)


def _run(stream: DataFrame, handler, checkpoint: str, files_per_trigger: int | None) -> None:
    query = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _source(spark: SparkSession, source: str, schema: str, files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


# Chunks ---------------------------------------------------------------------

CHUNK_STORE_SCHEMA = "doc_key string, " + ch.CHUNK_SCHEMA + ", epoch int"


def doc_key() -> F.Column:
    """Identity of a parsed document row: a SHA-256 of path, batch and content."""
    return F.sha2(F.concat_ws("\u0000", F.col("path"), F.col("processed").cast("string"), F.col("parsed_content")), 256)


def run_chunk_stream(
    spark: SparkSession, source: str, papers: DataFrame, out: str, checkpoint: str, files_per_trigger: int | None = 1
) -> None:
    """Build chunks for parsed documents as they land; each distinct document row is chunked once."""

    def handle(batch: DataFrame, epoch: int) -> None:
        docs = ch.distinct_documents(batch).withColumn("doc_key", doc_key())
        write_epoch(spark, _chunks_with_doc_key(docs, papers), epoch, f"{out}/chunks", ["doc_key"], "processed",
                    CHUNK_STORE_SCHEMA)
        ch.unreadable_documents(docs).write.mode("overwrite").parquet(f"{out}/quarantine/epoch={epoch}")

    _run(_source(spark, source, PARSED_DOCS_SCHEMA, files_per_trigger), handle, checkpoint, files_per_trigger)


def _chunks_with_doc_key(docs: DataFrame, papers: DataFrame) -> DataFrame:
    rows = ch.chunk_rows(ch.text_elements(docs, "doc_key"), "doc_key")
    return rows.join(ch.paper_metadata(papers), "paper_id", "left").select("doc_key", *ch.CHUNK_COLUMNS)


def read_chunk_stream(spark: SparkSession, out: str) -> DataFrame:
    """The chunks stored by the stream so far, each document's rows once."""
    rows = read_epochs(spark, f"{out}/chunks", CHUNK_STORE_SCHEMA)
    if rows is None:
        return spark.createDataFrame([], ch.CHUNK_SCHEMA)
    return rows.select(*ch.CHUNK_COLUMNS)


# Index ----------------------------------------------------------------------

INDEX_STORE_SCHEMA = (
    "id string, paper_id string, chunk_id string, text string, title string, summary string, authors string, "
    "year int, month int, day int, embedding array<float>, position int, processed bigint, epoch int"
)
PARSES_SCHEMA = "paper_id string, processed bigint, epoch int"


def run_index_stream(
    spark: SparkSession, source: str, papers: DataFrame, out: str, checkpoint: str, files_per_trigger: int | None = 1
) -> None:
    """Refresh the index from parsed documents as they land; a later readable parse replaces a paper's entries.

    Each trigger stores which papers it saw parsed, and the embedded entries of
    their newest parse. A parse without text stores no entries, but still ends
    those of earlier parses. Nothing already stored is rewritten.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        docs = ch.current_documents(ch.distinct_documents(batch))
        rows = ch.build_chunks(docs, papers).withColumn("embedding", ix.hashed_embedding("text"))
        entries = rows.select(*ix.INDEX_COLUMNS, "position", "processed")
        entries.write.mode("overwrite").partitionBy("processed").parquet(f"{out}/entries/epoch={epoch}")
        docs.select("paper_id", "processed").distinct().write.mode("overwrite").parquet(f"{out}/parses/epoch={epoch}")

    _run(_source(spark, source, PARSED_DOCS_SCHEMA, files_per_trigger), handle, checkpoint, files_per_trigger)


def read_index_stream(spark: SparkSession, out: str) -> DataFrame:
    """The index state: the entries of each paper's newest parse, one entry per id."""
    parses = read_epochs(spark, f"{out}/parses", PARSES_SCHEMA)
    rows = read_epochs(spark, f"{out}/entries", INDEX_STORE_SCHEMA)
    if parses is None or rows is None:
        return spark.createDataFrame([], INDEX_STORE_SCHEMA).select(*ix.INDEX_COLUMNS)
    newest = parses.groupBy("paper_id").agg(F.max("processed").alias("processed"))
    current = rows.join(newest, ["paper_id", "processed"], "left_semi")
    return ch.one_per_id(current, ["paper_id", "position"]).select(*ix.INDEX_COLUMNS)


# Inference log --------------------------------------------------------------

MONITOR_SCHEMA = (
    "request_id string, session_id string, endpoint_name string, model_version string, request_ts timestamp, "
    "status_code int, execution_ms bigint, question string, answer string, day date, epoch int"
)


def run_inference_stream(spark: SparkSession, source: str, out: str, checkpoint: str, files_per_trigger: int | None = 1) -> None:
    """Append served requests with question and answer to a monitoring table, each request once.

    Copies of a request share its request time, so the duplicate check reads
    only the days a micro-batch touches, however late a copy arrives.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        rows = serving.monitoring_rows(serving.distinct_requests(batch)).withColumn("day", stamps.utc_date("request_ts"))
        write_epoch(spark, rows, epoch, f"{out}/monitoring", ["request_id"], "day", MONITOR_SCHEMA)

    _run(_source(spark, source, LOG_SCHEMA, files_per_trigger), handle, checkpoint, files_per_trigger)


def read_inference_stream(spark: SparkSession, out: str) -> DataFrame:
    rows = read_epochs(spark, f"{out}/monitoring", MONITOR_SCHEMA)
    cols = ["request_id", "session_id", "endpoint_name", "model_version", "request_ts", "status_code", "execution_ms",
            "question", "answer"]
    if rows is None:
        return spark.createDataFrame([], MONITOR_SCHEMA).select(*cols)
    return rows.select(*cols)


# Paper feed -----------------------------------------------------------------

FEED_STORE_SCHEMA = ingest.PAPERS_SCHEMA + ", fetched_ts timestamp, epoch int"


def run_feed_stream(
    spark: SparkSession, source: str, stored: DataFrame, files: DataFrame, out: str, checkpoint: str,
    first_run: datetime, root: str = "/lake/raw/papers", files_per_trigger: int | None = 1,
) -> None:
    """Ingest landed feed rows into papers, one batch stamp per micro-batch (a day after the previous one).

    A paper qualifies when it lists cs.AI, is not among the ``stored`` papers
    and has a non-empty landed file; late rows count like others. Each
    micro-batch stores its papers' latest-fetched rows; readers keep, per
    paper, the row fetched last.
    """
    known = stored.select("paper_id")
    with_file = ingest.landed_documents(files).where(F.col("length") > 0).select("paper_id")

    def handle(batch: DataFrame, epoch: int) -> None:
        stamp = stamps.stamp_of(first_run + timedelta(days=int(epoch)))
        fresh = batch.where(F.array_contains("categories", ingest.CATEGORY)).join(known, "paper_id", "left_anti").join(
            with_file, "paper_id", "left_semi"
        )
        cols = ["title", "authors", "summary", "pdf_url", "published_ts", "fetched_ts"]
        latest = fresh.groupBy("paper_id").agg(F.max_by(F.struct(*[F.col(c) for c in cols]), "fetched_ts").alias("r")).select(
            "paper_id", "r.*"
        )
        rows = ingest.normalize_feed(latest, stamp, root).join(latest.select("paper_id", "fetched_ts"), "paper_id").withColumn(
            "ingest_ts", F.current_timestamp()
        ).select(*ingest.PAPER_COLUMNS, "fetched_ts")
        rows.write.mode("overwrite").partitionBy("processed").parquet(f"{out}/papers/epoch={epoch}")

    _run(_source(spark, source, FEED_SCHEMA, files_per_trigger), handle, checkpoint, files_per_trigger)


def read_feed_stream(spark: SparkSession, out: str) -> DataFrame:
    """Papers stored by the stream: per paper, the row fetched last."""
    rows = read_epochs(spark, f"{out}/papers", FEED_STORE_SCHEMA)
    cols = ["paper_id", "title", "authors", "summary", "pdf_url", "published", "processed", "volume_path"]
    if rows is None:
        return spark.createDataFrame([], ingest.PAPERS_SCHEMA).select(*cols)
    return rows.groupBy("paper_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in cols[1:]]), F.struct("fetched_ts", "processed")).alias("r")
    ).select("paper_id", "r.*")
