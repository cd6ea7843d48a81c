"""Jobs answering questions over the stored papers table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpuskit.operators import catalog
from corpuskit.operators.chunks import papers_current as current_rows
from corpuskit.sources.tables import read_table


def papers_current(spark: SparkSession, root: str) -> DataFrame:
    """One row per stored paper: its newest stored version."""
    return current_rows(read_table(spark, root, "papers"))


def latest_papers(spark: SparkSession, root: str) -> DataFrame:
    """The ten most recently submitted stored papers."""
    return catalog.latest_papers(read_table(spark, root, "papers")).drop("authors")


def latest_paper_authors(spark: SparkSession, root: str) -> DataFrame:
    """Authors of the ten most recently submitted papers, one row per position."""
    return catalog.latest_paper_authors(read_table(spark, root, "papers"))


def column_examples(spark: SparkSession, root: str) -> DataFrame:
    """Three example values per papers column, to describe the table to a question-answering service."""
    return catalog.column_examples(read_table(spark, root, "papers"))


def value_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most frequent values of each papers text column."""
    return catalog.value_dictionary(read_table(spark, root, "papers"))


def latest_batch_per_table(spark: SparkSession, root: str) -> DataFrame:
    """Newest batch version of the papers and parsed_docs tables, as strings."""
    return catalog.latest_batch_per_table(
        {name: read_table(spark, root, name).select("processed") for name in ("papers", "parsed_docs")}
    )
