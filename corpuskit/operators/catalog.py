"""Questions over the stored papers table, and descriptions of it for a question-answering service.

Top-k results use ``row_number`` filters, which Spark plans as a partial
window group limit before the shuffle, so each task forwards at most k rows
per group however large a group is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpuskit.functions import stamps
from corpuskit.operators.chunks import papers_current

EXAMPLE_COLUMNS = ["paper_id", "title", "summary", "pdf_url", "published", "processed", "volume_path", "ingest_ts"]
DICTIONARY_COLUMNS = ["pdf_url", "summary", "title", "volume_path"]


def latest_papers(papers: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most recently submitted current papers, ranked 1..n."""
    top = papers_current(papers).orderBy(F.col("published").desc_nulls_last(), F.col("paper_id")).limit(n)
    w = Window.orderBy(F.col("published").desc_nulls_last(), F.col("paper_id"))
    return top.select(F.row_number().over(w).alias("rank"), "paper_id", "title", "published", "authors")


def latest_paper_authors(papers: DataFrame, n: int = 10) -> DataFrame:
    """One row per author position of the ``n`` latest papers; null names stay, empty arrays give nothing."""
    return latest_papers(papers, n).select("paper_id", F.posexplode("authors").alias("position", "author")).select(
        "paper_id", F.col("position").cast("int").alias("position"), "author"
    )


def _as_text(df: DataFrame, name: str):
    dtype = dict(df.dtypes)[name]
    if dtype.startswith("timestamp"):
        return stamps.utc_text(name)
    return F.col(name).cast("string")


def _long_values(df: DataFrame, columns: list[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), _as_text(df, c).alias("value")) for c in columns])
    return df.select(F.inline(pairs)).where(F.col("value").isNotNull())


def column_examples(papers: DataFrame, columns: list[str] | None = None, n: int = 3) -> DataFrame:
    """``n`` distinct example values per column: the smallest MD5 of the text (ties: smaller value)."""
    values = _long_values(papers, columns or EXAMPLE_COLUMNS).distinct()
    w = Window.partitionBy("column_name").orderBy(F.md5("value"), F.col("value"))
    return values.select("column_name", F.row_number().over(w).alias("n"), "value").where(F.col("n") <= n)


def value_dictionary(papers: DataFrame, columns: list[str] | None = None, limit: int = 20) -> DataFrame:
    """The ``limit`` most frequent non-null values per text column, with counts (ties: smaller value)."""
    counts = _long_values(papers, columns or DICTIONARY_COLUMNS).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("value"))
    return counts.select("column_name", F.row_number().over(w).alias("rank"), "value", "n").where(F.col("rank") <= limit)


def latest_batch_per_table(tables: dict[str, DataFrame]) -> DataFrame:
    """Newest ``processed`` of each table, written as a decimal string (null when there is none)."""
    parts = [
        df.agg(F.max("processed").cast("string").alias("latest_version")).select(
            F.lit(name).alias("table_name"), "latest_version"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
