"""Jobs over the agent's stored transcripts, traces and inference log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuskit.operators import conversations as conv
from corpuskit.operators import citations, evaluation, releases, serving, span_times, span_trees, traces, visits
from corpuskit.session import new_run_dir
from corpuskit.sources.tables import append_rows, read_table

ENDPOINT_TAG = "model_serving_endpoint_name"


def _items(spark: SparkSession, root: str) -> DataFrame:
    return conv.distinct_items(read_table(spark, root, "chat_items"))


def _spans(spark: SparkSession, root: str) -> DataFrame:
    return traces.distinct_spans(read_table(spark, root, "spans"))


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return serving.distinct_requests(read_table(spark, root, "inference_log"))


def assemble_messages(spark: SparkSession, root: str) -> DataFrame:
    """Ordered message history of each stored conversation, system prompt first."""
    return conv.assemble_messages(_items(spark, root))


def conversation_status(spark: SparkSession, root: str) -> DataFrame:
    """Next step of each stored conversation and whether it reached the step cap."""
    return conv.conversation_status(_items(spark, root))


def pair_tool_calls(spark: SparkSession, root: str) -> DataFrame:
    """Each tool call with its parsed arguments and its output."""
    return conv.pair_tool_calls(_items(spark, root))


def final_response(spark: SparkSession, root: str) -> DataFrame:
    """The final answer of each conversation."""
    return conv.final_response(_items(spark, root))


def tool_usage_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per tool: calls, conversations, calls without output and calls with unreadable arguments."""
    return conv.tool_usage_stats(conv.pair_tool_calls(_items(spark, root)))


def tag_traces(spark: SparkSession, root: str) -> DataFrame:
    """Trace tags and metadata for every served request."""
    return traces.tag_traces(_requests(spark, root), read_table(spark, root, "deployments"))


def search_traces(
    spark: SparkSession, root: str, endpoint: str = "paper-agent-prod", experiment_ids: tuple[str, ...] = ("1000000", "1000037")
) -> DataFrame:
    """Traces of one serving endpoint within the given experiments."""
    return traces.search_traces(read_table(spark, root, "traces"), {ENDPOINT_TAG: endpoint}, list(experiment_ids))


def slow_spans(spark: SparkSession, root: str) -> DataFrame:
    """Operations that took strictly longer than two seconds."""
    return traces.slow_spans(_spans(spark, root))


def redundant_calls(spark: SparkSession, root: str) -> DataFrame:
    """Operations repeated within a trace with the same name and inputs."""
    return traces.redundant_calls(_spans(spark, root))


def rate_traces(spark: SparkSession, root: str) -> DataFrame:
    """Rule-based rating of every trace from its slow and repeated operations."""
    return traces.rate_traces(_spans(spark, root))


def span_latency_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Latency profile per operation name."""
    return traces.span_latency_by_name(_spans(spark, root))


def inference_answers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Answers of successful requests; unreadable responses go to a quarantine table."""
    answers, quarantine = serving.inference_answers(_requests(spark, root))
    append_rows(quarantine, f"{out or new_run_dir(spark, 'inference-answers')}/inference_quarantine.parquet")
    return answers


def session_histories(spark: SparkSession, root: str) -> DataFrame:
    """Questions of each session in time order, with first and last request time."""
    return serving.session_histories(_requests(spark, root))


def endpoint_daily_health(spark: SparkSession, root: str) -> DataFrame:
    """Daily volume, errors, sessions and latency per endpoint."""
    return serving.endpoint_daily_health(_requests(spark, root))


def endpoint_latency_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate latency percentiles per endpoint, model version and day."""
    return serving.endpoint_latency_quantiles_approx(_requests(spark, root))


def session_distinct_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct sessions per day."""
    return serving.session_distinct_approx(read_table(spark, root, "inference_log"))


def _answers(spark: SparkSession, root: str) -> DataFrame:
    return serving.with_answer(_requests(spark, root)).where(F.col("answer").isNotNull())


def word_count_check(spark: SparkSession, root: str) -> DataFrame:
    """Code scorer: each served answer has fewer than 350 words."""
    return serving.word_count_check(_answers(spark, root))


def post_format_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether each served answer is a well-formed post."""
    return serving.post_format_check(_answers(spark, root))


def code_scorer_assessments(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the code scorers on every served answer and append them to an assessments table."""
    path = f"{out or new_run_dir(spark, 'code-scores')}/assessments.parquet"
    append_rows(serving.code_scorer_assessments(_answers(spark, root)), path)
    return spark.read.schema("request_id string, name string, source_type string, value boolean").parquet(path)


def session_visits(spark: SparkSession, root: str) -> DataFrame:
    """Visits of each serving session, cut at pauses of half an hour."""
    return visits.session_visits(visits.visit_requests(read_table(spark, root, "inference_log")))


def span_tree_depth(spark: SparkSession, root: str) -> DataFrame:
    """Depth and width of every trace's operation tree, those of nested agents included."""
    both = [read_table(spark, root, name).select("trace_id", "span_id", "parent_span_id") for name in ("spans", "nested_spans")]
    return span_trees.span_tree_depth(traces.distinct_spans(both[0].union(both[1])))


def trace_time_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Time that each kind of operation takes itself, without the operations it calls."""
    columns = ["trace_id", "span_id", "parent_span_id", "name", "start_ts", "end_ts"]
    both = [read_table(spark, root, name).select(*columns) for name in ("spans", "nested_spans")]
    return span_times.time_by_name(traces.distinct_spans(both[0].union(both[1])))


def answer_citations(spark: SparkSession, root: str) -> DataFrame:
    """Paper ids cited in served answers, checked against the papers stored at the time."""
    answers = serving.with_answer(_requests(spark, root)).select("request_id", "request_ts", "answer")
    return citations.answer_citations(answers, read_table(spark, root, "papers"))


def release_report(spark: SparkSession, root: str, history: str | None = None) -> DataFrame:
    """Metrics of every deployed version against the version before it.

    The metrics are appended to ``history``, each run's with its time and the version's git sha.
    """
    metrics = releases.version_metrics(
        read_table(spark, root, "deployments"), _requests(spark, root), read_table(spark, root, "traces"),
        evaluation.distinct_assessments(read_table(spark, root, "assessments")),
    )
    path = f"{history or new_run_dir(spark, 'release-report')}/version_metrics.parquet"
    run = spark.range(1).select(F.current_timestamp().alias("t")).first()["t"]
    append_rows(metrics.withColumn("measured_ts", F.lit(run)), path)
    return releases.release_report(spark.read.parquet(path).where(F.col("measured_ts") == F.lit(run)))
