"""How well search finds what well-rated answers cite.

People's ratings tell which answers were good, and the papers cited there tell
which chunks a search for the question should have found. No one has to label
search results for this.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuskit.operators.citations import cited_chunks
from corpuskit.operators.search import DEFAULT_RERANK_COLUMNS

MODES = ("ann", "full_text", "hybrid")
GOOD_SCORE = 4
DEPTH = 50


def relevant_chunks(rated: DataFrame, chunks: DataFrame) -> DataFrame:
    """For every question whose best answer is good, the chunks (``id``) of the indexed papers cited there."""
    good = rated.where(F.col("score") >= GOOD_SCORE).select("question", F.col("best_answer").alias("answer"))
    return cited_chunks(good, chunks, "question").select("question", "id").distinct()


def quality_requests(relevant: DataFrame) -> DataFrame:
    """One search request per question and search mode. Store the result before use: its ids are new in each run."""
    modes = relevant.select("question").distinct().select("question", F.explode(F.array(*[F.lit(m) for m in MODES])).alias("query_type"))
    return modes.select(
        F.monotonically_increasing_id().alias("query_id"), F.col("question").alias("query_text"), "query_type",
        F.lit(None).cast("string").alias("filters"), F.lit(DEPTH).alias("k"),
        F.array(*[F.lit(c) for c in DEFAULT_RERANK_COLUMNS]).alias("rerank_columns"),
    )


def search_quality(requests: DataFrame, hits: DataFrame, relevant: DataFrame) -> DataFrame:
    """Per search mode: the share of questions with a relevant chunk among the first 5 and 50, and the mean reciprocal rank.

    A question without a relevant hit counts 0. Every mode has a row; without questions its measures are null.
    """
    asked = requests.select("query_id", "query_type", F.col("query_text").alias("question"))
    right = hits.select("query_id", "rank", "id").join(asked, "query_id").join(relevant, ["question", "id"])
    first = right.groupBy("query_id").agg(F.min("rank").alias("first"))
    rank = F.col("first")

    def share(most: int):
        return F.avg(F.when(rank <= most, 1.0).otherwise(0.0))

    measured = asked.join(first, "query_id", "left").groupBy("query_type").agg(
        F.count(F.lit(1)).alias("n_questions"), share(5).alias("found_5"), share(DEPTH).alias("found_50"),
        F.avg(F.coalesce(1.0 / rank, F.lit(0.0))).alias("mean_reciprocal_rank"),
    )
    modes = requests.sparkSession.createDataFrame([(m,) for m in MODES], "query_type string")
    return modes.join(measured, "query_type", "left").select(
        "query_type", F.coalesce("n_questions", F.lit(0)).alias("n_questions"), "found_5", "found_50", "mean_reciprocal_rank"
    )
