"""Jobs that hold served answers and the search behind them against the indexed papers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpuskit.operators import citations, search_quality, serving
from corpuskit.operators import index as ix
from corpuskit.plans import evaluating, searching
from corpuskit.session import checkpoint_root
from corpuskit.sources.tables import read_table


def answer_grounding(spark: SparkSession, root: str) -> DataFrame:
    """How much of each served answer the text of its cited papers backs, to catch made-up findings."""
    checkpoint_root(spark)
    chunks = searching.index_chunks(spark, root).select("id", "paper_id", "text", "title", "summary").checkpoint()
    answers = serving.with_answer(serving.distinct_requests(read_table(spark, root, "inference_log")))
    return citations.answer_grounding(answers.select("request_id", "answer"), chunks)


def search_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """How well each search mode finds the papers behind well-rated answers, to choose and tune the search."""
    checkpoint_root(spark)
    index = ix.build_vector_index(searching.index_chunks(spark, root)).checkpoint()
    relevant = search_quality.relevant_chunks(evaluating.rated_questions(spark, root), index).checkpoint()
    requests = search_quality.quality_requests(relevant).checkpoint()
    return search_quality.search_quality(requests, searching.search(spark, index, requests), relevant)
