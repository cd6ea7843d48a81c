"""One job per operator over the whole ``documents`` or ``pages`` table below a folder of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuskit.llm import (
    collocations,
    decontamination,
    language_id,
    lexical_search,
    line_dedup,
    near_duplicates,
    packing,
    passage_dedup,
    personal_data,
    quality,
    secret_scan,
    url_filter,
    vector_search,
)
from corpuskit.session import new_run_dir
from corpuskit.sources.tables import read_table


def _sha256(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def rate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Statistics of each document's text, the fixed limits, and the verdict with the isolation forest."""
    judged = quality.judge_quality(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return judged.select("doc_id", *[F.col(f"stats.{c}") for c in quality.COUNTS], "base_failed", "kept", "outlier_score")


def drop_shared_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines of each document, how many of them other documents share, and a digest of the rest."""
    cleaned = line_dedup.drop_common_lines(read_table(spark, sf_dir, "documents"))
    kept = F.col("kept")
    return cleaned.select("doc_id", kept["n_lines"].alias("n_lines"), kept["n_dropped"].alias("n_dropped"),
                          _sha256(kept["text"]).alias("kept_sha256"))


def pack_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The pieces of every tokenized document and their places in training sequences."""
    return packing.pack_documents(read_table(spark, sf_dir, "documents"))


def scan_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in each document, counted by kind, with their positions; starts a ledger of its own."""
    found = secret_scan.find_secrets(read_table(spark, sf_dir, "documents"), new_run_dir(spark, "secret-ledger"))
    spans = F.col("spans")
    counts = [_count(spans, kind) for kind in ("assign", "access", "hex")]
    listed = _listed(spans)
    return found.select("doc_id", *counts, _sha256(listed).alias("base_sha256"), listed.alias("spans"))


def filter_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Block or allow every page by its address.

    An address ends in the number of the document taken from the page, so the
    labels of documents tell which pages were bad.
    """
    pages, labels = read_table(spark, sf_dir, "pages"), read_table(spark, sf_dir, "labels")
    number = F.regexp_extract(url_filter.url_path(F.col("url")), "([0-9]{1,18})[^0-9/]*/?$", 1)
    bad = F.when((F.col("quality") == 0) | (F.col("toxic") == 1), 1).otherwise(0)
    known = labels.select("doc_id", bad.alias("bad"))
    labelled = pages.select("url", F.try_to_number(number, F.lit("9" * 18)).cast("long").alias("doc_id")).join(known, "doc_id")
    return url_filter.judge_urls(pages, labelled).select("page_id", "host", "path", "rule", "verdict")


def predict_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the documents; the others are held out."""
    documents = read_table(spark, sf_dir, "documents")
    third = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    held_out = F.coalesce(third == 1, F.lit(False))
    tagger = language_id.train_tagger(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), language_id.detect_language(F.col("text"), tagger).alias("f"))
    return found.select("doc_id", "held_out", F.col("f.lang").alias("lang_pred"), F.col("f.score").alias("score"))


def find_benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row for each document and benchmark item that it holds, with the edits between item and passage."""
    marked = decontamination.mark_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return marked.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.item_id", "leak.edits")


def find_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in each document: counts and a digest of the patterns' findings, and all spans."""
    documents = read_table(spark, sf_dir, "documents")
    field = personal_data.train_field(documents)
    found = documents.select("doc_id", personal_data.personal_spans(F.col("text"), field).alias("f"))
    clear = F.col("f.clear")
    counts = [_count(clear, kind) for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, _sha256(_listed(clear)).alias("base_sha256"), _listed(F.col("f.spans")).alias("spans"))


def drop_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of each document, how many an earlier document's passages cover, and a digest of the rest."""
    kept = F.col("kept")
    cleaned = passage_dedup.drop_repeated_passages(read_table(spark, sf_dir, "documents"))
    return cleaned.select("doc_id", kept["n_words"].alias("n_words"), kept["n_removed"].alias("n_removed"),
                          _sha256(kept["text"]).alias("kept_sha256"))


def group_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document, named by its smallest document id."""
    return near_duplicates.link_documents(read_table(spark, sf_dir, "documents")).select("doc_id", "n_shingles", "component_id")


def mine_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Phrases of two or three words that belong together, for each language."""
    return collocations.mine_collocations(read_table(spark, sf_dir, "documents"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The vectors with the largest products for every fiftieth vector, searched among all."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return vector_search.top_products(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def rank_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that match each benchmark item best by keywords."""
    return lexical_search.rank_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
