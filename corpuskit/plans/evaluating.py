"""Evaluation jobs: questions, judge/human agreement and run metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuskit.operators import evaluation as ev
from corpuskit.operators import traces
from corpuskit.session import new_run_dir
from corpuskit.sources.tables import read_table


def _assessments(spark: SparkSession, root: str) -> DataFrame:
    return ev.distinct_assessments(read_table(spark, root, "assessments"))


def read_eval_questions(spark: SparkSession, root: str) -> DataFrame:
    """Evaluation questions, one stripped question per non-blank line."""
    return ev.read_eval_questions(read_table(spark, root, "eval_questions"))


def aggregate_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Run-level metric per scorer name."""
    return ev.aggregate_metrics(_assessments(spark, root))


def traces_with_both_feedback(spark: SparkSession, root: str) -> DataFrame:
    """Traces with both a judge and a human relevance assessment."""
    return ev.traces_with_both_feedback(read_table(spark, root, "traces"), _assessments(spark, root))


def judge_human_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts of judge against human relevance scores."""
    return ev.judge_human_agreement(ev.judge_human_pairs(_assessments(spark, root)))


def judge_kappa(spark: SparkSession, root: str) -> DataFrame:
    """Raw and chance-corrected agreement of judge and human relevance scores."""
    return ev.judge_kappa(ev.judge_human_pairs(_assessments(spark, root)))


def judge_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Mean human relevance score per judge score."""
    return ev.judge_calibration(ev.judge_human_pairs(_assessments(spark, root)))


def trace_rating_vs_judge(spark: SparkSession, root: str) -> DataFrame:
    """Rule-based trace rating against the judge's trace_quality verdict."""
    ratings = traces.rate_traces(traces.distinct_spans(read_table(spark, root, "spans")))
    return ev.trace_rating_vs_judge(ratings, ev.judge_trace_ratings(_assessments(spark, root)))


def rated_questions(spark: SparkSession, root: str) -> DataFrame:
    """Served questions that people have rated, each with its best-rated answer, to extend the evaluation set."""
    return ev.rated_questions(
        read_table(spark, root, "inference_log"), read_table(spark, root, "traces"), _assessments(spark, root),
        read_eval_questions(spark, root),
    )


def _served_answers(spark: SparkSession, root: str) -> DataFrame:
    from corpuskit.operators import serving

    return serving.with_answer(serving.distinct_requests(read_table(spark, root, "inference_log"))).where(
        F.col("answer").isNotNull()
    )


def judge_guidelines(spark: SparkSession, root: str) -> DataFrame:
    """Pass or fail of every served answer against the polite_tone, hook_in_post and escalation_handling rules."""
    return ev.judge_guidelines(_served_answers(spark, root))


RELEVANCE_TEMPLATE = (
    "Rate from 1 to 5 how well the answer serves the request.\n"
    "Request: {{ inputs }}\nAnswer: {{ outputs }}\nTrace: {{ trace }}\nScore:"
)


def judge_rubric(spark: SparkSession, root: str) -> DataFrame:
    """Fill the relevance template with each traced request, its answer and its trace, and score it 1 to 5."""
    from corpuskit.operators import serving

    answers = _served_answers(spark, root).select(
        "request_id", serving.jsonpaths.last_user_question("request").alias("question"), "answer"
    )
    span_names = traces.distinct_spans(read_table(spark, root, "spans")).groupBy("trace_id").agg(
        F.array_join(F.array_sort(F.collect_set("name")), ", ").alias("operations")
    )
    rows = read_table(spark, root, "traces").select("trace_id", "request_id").join(answers, "request_id").join(
        span_names, "trace_id", "left"
    ).withColumnRenamed("trace_id", "row_id")
    fields = {"inputs": F.col("question"), "outputs": F.col("answer"), "trace": F.col("operations")}
    return ev.judge_rubric(rows, RELEVANCE_TEMPLATE, fields)


def batch_predict(spark: SparkSession, root: str, predictor=ev.quote_passage) -> DataFrame:
    """One answer per evaluation question, predicted from the passage that hybrid search finds for it."""
    from corpuskit.plans import searching

    return ev.batch_predict(searching.question_passages(spark, root), predictor)


def evaluate_agent_run(spark: SparkSession, root: str, run_id: str = "eval-run", log: str | None = None) -> DataFrame:
    """Score every evaluation row, log the run's metrics and return them.

    Rows are the evaluation questions with generated answers, plus the
    answers already served (supplied outputs). The metrics are appended to the
    table at ``log``, by default a new one.
    """
    generated = batch_predict(spark, root).select(F.concat(F.lit("q-"), F.col("line_no").cast("string")).alias("row_id"), "answer")
    supplied = _served_answers(spark, root).select(F.col("request_id").alias("row_id"), "answer")
    metrics = ev.aggregate_metrics(ev.evaluation_assessments(generated.unionByName(supplied), run_id))
    log = log or new_run_dir(spark, "run-metrics")
    metrics.write.mode("append").parquet(log)
    return spark.read.schema(metrics.schema).parquet(log).where(F.col("run_id") == run_id)


def judge_alignment_optimizer(spark: SparkSession, root: str) -> DataFrame:
    """Re-map the relevance judge's scores so that its verdicts agree better with human scores."""
    return ev.align_judge(ev.judge_human_pairs(_assessments(spark, root)))
