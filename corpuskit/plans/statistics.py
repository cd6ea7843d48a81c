"""Chunk-length statistics jobs over a folder of corpus tables.

All of them start from the raw lengths of the text elements of the distinct,
readable rows of ``parsed_docs``, before any cleaning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpuskit.operators import stats
from corpuskit.sources.tables import read_table


def _lengths(spark: SparkSession, root: str) -> DataFrame:
    return stats.raw_text_lengths(read_table(spark, root, "parsed_docs"))


def chunk_length_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, minimum, maximum and mean of raw text-element lengths, per batch and overall."""
    return stats.length_summary(stats.length_counts(_lengths(spark, root)))


def chunk_length_upper_median(spark: SparkSession, root: str) -> DataFrame:
    """Upper median (sorted index n // 2) of raw text-element lengths, per batch and overall."""
    return stats.length_upper_median(stats.length_counts(_lengths(spark, root)))


def chunk_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Counts of raw text-element lengths in 30 equal-width bins."""
    return stats.length_histogram(stats.length_counts(_lengths(spark, root)))


def chunk_length_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles, whiskers and outlier count of raw text-element lengths, per batch and overall."""
    return stats.length_box_stats(stats.length_counts(_lengths(spark, root)))


def chunk_length_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of raw text-element lengths in six fixed buckets, per batch and overall."""
    return stats.length_buckets(stats.length_counts(_lengths(spark, root)))


def chunk_length_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of raw text-element lengths."""
    return stats.length_quantiles_approx(_lengths(spark, root))
