"""Daily ingest of landed feed papers and their document files.

Window rule: the next window starts at the newest stored batch stamp
(``max(papers.processed)``) or, for an empty table, 72 hours before the run,
and ends at the run's own stamp; both ends are inclusive. Papers already
stored by *other* batches are dropped, so a rerun of the same batch rewrites
its own partition and nothing else.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from datetime import datetime
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuskit.functions import jsonpaths, stamps, text

PAPERS_SCHEMA = (
    "paper_id string, title string, authors array<string>, summary string, pdf_url string, "
    "published bigint, processed bigint, volume_path string, ingest_ts timestamp"
)
PAPER_COLUMNS = [
    "paper_id", "title", "authors", "summary", "pdf_url", "published", "processed", "volume_path", "ingest_ts",
]
LOOKBACK_HOURS = 72
CATEGORY = "cs.AI"
PDF_MAGIC_HEX = "255044462D"  # the bytes '%PDF-'


def ingest_window(papers: DataFrame, now: datetime, lookback_hours: int = LOOKBACK_HOURS) -> DataFrame:
    """One row ``(window_start, window_end)``; an empty table (or only null stamps) falls back to the lookback."""
    end = stamps.stamp_of(now)
    fallback = stamps.shift_stamp(end, -lookback_hours)
    return papers.agg(
        F.coalesce(F.max("processed"), F.lit(fallback)).cast("long").alias("window_start"),
        F.lit(end).cast("long").alias("window_end"),
    )


def window_bounds(papers: DataFrame, now: datetime, lookback_hours: int = LOOKBACK_HOURS) -> tuple[int, int]:
    """The window as two scalars (one small aggregate comes back to the driver)."""
    row = ingest_window(papers, now, lookback_hours).first()
    return int(row["window_start"]), int(row["window_end"])


def earlier_batches(papers: DataFrame, now: datetime) -> DataFrame:
    """Stored papers without the batch of the run at ``now``, so that a rerun gets the window of the first try."""
    return papers.where(F.col("processed").isNull() | (F.col("processed") != stamps.stamp_of(now)))


def select_feed_window(feed: DataFrame, start: int, end: int, category: str = CATEGORY) -> DataFrame:
    """Feed rows listing ``category`` exactly whose submission minute lies in ``[start, end]``; repeats stay."""
    published = stamps.minute_stamp("published_ts")
    return feed.where(F.array_contains("categories", category) & published.between(start, end)).select(
        "paper_id", "fetched_ts", published.alias("published")
    )


def author_names(col: Column | str) -> Column:
    """Author names in order, skipping null names; a null array stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.transform(F.filter(c, lambda a: a["name"].isNotNull()), lambda a: a["name"])


def volume_path(root: str, batch: Column, paper_id: Column) -> Column:
    return F.concat(F.lit(root.rstrip("/") + "/"), batch.cast("string"), F.lit("/"), paper_id, F.lit(".pdf"))


def normalize_feed(feed: DataFrame, batch: int | Column, root: str) -> DataFrame:
    """Feed rows typed into the stored papers layout for one batch stamp (no ``ingest_ts``)."""
    b = batch if isinstance(batch, Column) else F.lit(batch).cast("long")
    return feed.select(
        "paper_id", "title", author_names("authors").alias("authors"), "summary", "pdf_url",
        stamps.minute_stamp("published_ts").alias("published"),
        b.alias("processed"),
        volume_path(root, b, F.col("paper_id")).alias("volume_path"),
    )


def landed_documents(files: DataFrame) -> DataFrame:
    """Landed files named ``<paper_id>.pdf`` (exact case), with the paper id they belong to."""
    name = text.file_name("path")
    return files.where(name.endswith(".pdf")).select(
        F.expr("substring(substring_index(path, '/', -1), 1, length(substring_index(path, '/', -1)) - 4)").alias("paper_id"),
        "path", "length", "modification_time",
    )


def document_status(feed: DataFrame, files: DataFrame) -> DataFrame:
    """Per distinct feed paper: ``present`` (a non-empty file), ``empty`` or ``missing``, with the file used."""
    docs = landed_documents(files)
    per = docs.groupBy("paper_id").agg(
        F.count_if(F.col("length") > 0).alias("n_full"),
        F.min_by(F.when(F.col("length") > 0, F.col("path")),
                 F.when(F.col("length") > 0, F.struct(-F.unix_micros("modification_time"), F.col("path")))).alias("file_path"),
    )
    ids = feed.select("paper_id").distinct()
    joined = ids.join(per, "paper_id", "left")
    status = F.when(F.col("n_full") > 0, "present").when(F.col("n_full").isNotNull(), "empty").otherwise("missing")
    return joined.select("paper_id", status.alias("status"), F.when(F.col("n_full") > 0, F.col("file_path")).alias("file_path"))


def paper_stages(feed: DataFrame, files: DataFrame, papers: DataFrame, parsed_docs: DataFrame, category: str = CATEGORY) -> DataFrame:
    """How far every wanted, stored or parsed paper got, with its current chunks and its last stored run.

    Stages from last to first: ``searchable``, ``no_text`` (readable, but without text), ``unreadable``,
    ``not_parsed``, ``not_stored`` (its file has landed) and ``no_file``. Documents are reduced to their
    number of text elements before copies are removed, so no text is shuffled.
    """
    elements = F.filter(jsonpaths.document_elements("parsed_content"), lambda e: e["type"] == "text")
    docs = parsed_docs.select(
        "path", "processed", F.sha2("parsed_content", 256).alias("content"), text.paper_id_from_path("path").alias("paper_id"),
        jsonpaths.is_json_object("parsed_content").alias("readable"), F.coalesce(F.size(elements), F.lit(0)).alias("n_text"),
    ).distinct()
    runs = docs.groupBy("paper_id", "processed").agg(F.bool_or("readable").alias("readable"), F.sum("n_text").alias("n_text"))
    file = text.file_name("path")
    landed = files.where((F.col("length") > 0) & file.endswith(".pdf")).select(F.regexp_replace(file, r"\.pdf$", "").alias("paper_id"))
    sources = [
        feed.where(F.array_contains("categories", category)).select("paper_id", F.lit("wanted").alias("source")),
        landed.withColumn("source", F.lit("landed")),
        papers.select("paper_id", F.lit("stored").alias("source"), "processed"),
        runs.withColumn("source", F.lit("parsed")),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sources)
    source, readable = F.col("source"), F.coalesce("readable", F.lit(False))
    per = rows.groupBy("paper_id").agg(
        F.bool_or(source != "landed").alias("listed"), F.bool_or(source == "landed").alias("landed"),
        F.bool_or(source == "parsed").alias("parsed"), F.bool_or(readable).alias("readable"),
        F.coalesce(F.max_by("n_text", F.when(readable, F.col("processed"))), F.lit(0)).cast("long").alias("n_chunks"),
        F.max(F.when(source == "stored", F.col("processed"))).alias("last_run"),
    )
    stage = (
        F.when(F.col("n_chunks") > 0, "searchable").when(F.col("readable"), "no_text").when(F.col("parsed"), "unreadable")
        .when(F.col("last_run").isNotNull(), "not_parsed").when(F.col("landed"), "not_stored").otherwise("no_file")
    )
    return per.where("listed").select("paper_id", stage.alias("stage"), "n_chunks", "last_run")


def new_paper_batch(
    feed: DataFrame, stored: DataFrame, files: DataFrame, start: int, end: int, root: str, category: str = CATEGORY
) -> DataFrame:
    """The batch a run appends: new window papers with a non-empty landed file, one row each.

    Each paper's values come from its row with the latest ``fetched_ts``.
    Papers stored by other batches are left out.
    """
    published = stamps.minute_stamp("published_ts")
    window = feed.where(F.array_contains("categories", category) & published.between(start, end))
    known = stored.where(F.col("processed") != end).select("paper_id")
    with_file = landed_documents(files).where(F.col("length") > 0).select("paper_id")
    fresh = window.join(known, "paper_id", "left_anti").join(with_file, "paper_id", "left_semi")
    cols = ["title", "authors", "summary", "pdf_url", "published_ts"]
    latest = fresh.groupBy("paper_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), "fetched_ts").alias("r")
    ).select("paper_id", "r.*")
    return normalize_feed(latest, end, root).withColumn("ingest_ts", F.current_timestamp())


def scan_documents(spark, path: str, pattern: str = "*") -> DataFrame:
    """Files below ``path`` with path, modification time, length and bytes (Spark's binary file source)."""
    return (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", "true").load(path)
        .select("path", "modificationTime", "length", "content")
        .withColumnRenamed("modificationTime", "modification_time")
    )


def landed_files_scan(files: DataFrame) -> DataFrame:
    """Each landed file with its paper id, run folder stamp, size and whether it starts like a PDF."""
    folder = F.substring_index(F.substring_index("path", "/", -2), "/", 1)
    return files.select(
        "path",
        text.paper_id_from_path("path").alias("paper_id"),
        F.when(folder.rlike("^[0-9]{12}$"), folder.cast("long")).alias("run_stamp"),
        "length",
        (F.hex(F.substring("content", 1, 5)) == PDF_MAGIC_HEX).alias("is_pdf"),
    )


def _plain_text_elements(content: bytes) -> str | None:
    if content.startswith(bytes.fromhex(PDF_MAGIC_HEX)):
        return None
    try:
        body = content.decode("utf-8")
    except UnicodeDecodeError:
        return None
    lines = [ln for ln in body.splitlines() if any(ch.isalpha() for ch in ln)]
    elements = [{"id": str(i), "type": "title" if i == 0 else "text", "content": ln} for i, ln in enumerate(lines)]
    return json.dumps({"document": {"elements": elements, "pages": []}, "metadata": {"parser": "plain-text"}})


def parse_documents(files: DataFrame, batch: int, parser: Callable[[bytes], str] | None = None) -> DataFrame:
    """Turn each document's bytes into parser JSON (``document.elements``), stamped with the batch.

    ``parser`` maps file bytes to the JSON text; the default reads the bytes
    as UTF-8 text, one element per line with a letter, the first being the
    title. Files that it can't read, PDFs among them, get null content, which
    the chunker quarantines. A PDF layout parser can be passed in; it runs in
    ``mapInPandas`` on the executors, one batch of files at a time.
    """
    fn = parser or _plain_text_elements

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"path": b["path"], "parsed_content": [fn(bytes(c) if c is not None else b"") for c in b["content"]]})

    parsed = files.select("path", "content").mapInPandas(run, "path string, parsed_content string")
    return parsed.withColumn("processed", F.lit(batch).cast("long"))


def validate_parsed(docs: DataFrame) -> DataFrame:
    """Status of each distinct parsed row: malformed, empty, no_text or ok, with element counts."""
    distinct = docs.select("path", "parsed_content", "processed").distinct()
    els = jsonpaths.document_elements("parsed_content")
    readable = jsonpaths.is_json_object("parsed_content")
    n_text = F.size(F.filter(els, lambda e: e["type"] == "text"))
    status = (
        F.when(~readable, "malformed")
        .when(els.isNull(), "empty")
        .when(n_text == 0, "no_text")
        .otherwise("ok")
    )
    return distinct.select(
        "path", "processed", "parsed_content", status.alias("status"),
        F.when(readable & els.isNotNull(), F.size(els)).cast("int").alias("n_elements"),
        F.when(readable & els.isNotNull(), n_text).cast("int").alias("n_text"),
    )
