"""Trace tables of the served agent: tags, search, slow and repeated operations, ratings.

Spans exported twice are equal in ``span_id`` and count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOW_MS = 2000


def distinct_spans(spans: DataFrame) -> DataFrame:
    return spans.dropDuplicates(["span_id"])


def duration_ms(start: str = "start_ts", end: str = "end_ts") -> Column:
    """Span duration in milliseconds, exact to the microsecond; null while unfinished."""
    return (F.unix_micros(F.col(end)) - F.unix_micros(F.col(start))) / 1000.0


def _non_empty_map(*pairs: tuple[str, Column]) -> Column:
    m = F.create_map(*[x for k, v in pairs for x in (F.lit(k), v)])
    return F.map_filter(m, lambda k, v: v.isNotNull() & (v != ""))


def tag_traces(requests: DataFrame, deployments: DataFrame) -> DataFrame:
    """Tags and metadata of each served request; null or empty values are left out.

    ``requests`` has one row per ``request_id``. The deployment record gives
    the git sha of the endpoint's model version.
    """
    deploy = deployments.dropDuplicates(["endpoint_name", "model_version"]).select(
        "endpoint_name", "model_version", "git_sha"
    )
    joined = requests.join(deploy, ["endpoint_name", "model_version"], "left")
    tags = _non_empty_map(
        ("model_serving_endpoint_name", F.col("endpoint_name")),
        ("model_version", F.col("model_version")),
        ("git_sha", F.col("git_sha")),
    )
    return joined.select("request_id", tags.alias("tags"), _non_empty_map(("session_id", F.col("session_id"))).alias("metadata"))


def search_traces(traces: DataFrame, tags: dict[str, str] | None = None, experiment_ids: list[str] | None = None) -> DataFrame:
    """Traces whose tags hold every given value exactly and whose experiment is one of those given."""
    cond = F.lit(True)
    for k, v in (tags or {}).items():
        cond = cond & F.coalesce(F.try_element_at("tags", F.lit(k)) == F.lit(v), F.lit(False))
    if experiment_ids is not None:
        cond = cond & F.col("experiment_id").isin(list(experiment_ids))
    return traces.where(cond).select("trace_id", "request_id")


def slow_spans(spans: DataFrame, threshold_ms: float = SLOW_MS) -> DataFrame:
    """Spans that took strictly longer than the threshold."""
    return spans.select("span_id", "trace_id", "name", duration_ms().alias("duration_ms")).where(
        F.col("duration_ms") > threshold_ms
    )


def redundant_calls(spans: DataFrame) -> DataFrame:
    """Groups of spans in one trace with the same name and the same inputs text."""
    return (
        spans.groupBy("trace_id", "name", "inputs")
        .agg(F.count(F.lit(1)).alias("n_calls"))
        .where(F.col("n_calls") > 1)
    )


def rate_traces(spans: DataFrame, threshold_ms: float = SLOW_MS) -> DataFrame:
    """``optimal`` (no slow, no repeated operation), ``acceptable`` (one kind) or ``needs_improvement`` (both)."""
    groups = spans.groupBy("trace_id", "name", "inputs").agg(
        F.count(F.lit(1)).alias("n"),
        F.bool_or(F.coalesce(duration_ms() > threshold_ms, F.lit(False))).alias("slow"),
    )
    per_trace = groups.groupBy("trace_id").agg(
        F.bool_or("slow").alias("has_slow"), F.bool_or(F.col("n") > 1).alias("has_redundant")
    )
    kinds = F.col("has_slow").cast("int") + F.col("has_redundant").cast("int")
    rating = F.when(kinds == 0, "optimal").when(kinds == 1, "acceptable").otherwise("needs_improvement")
    return per_trace.withColumn("rating", rating)


def span_latency_by_name(spans: DataFrame, threshold_ms: float = SLOW_MS) -> DataFrame:
    """Per operation name over finished spans: count, mean, maximum and slow count."""
    finished = spans.select("name", duration_ms().alias("d")).where(F.col("d").isNotNull())
    return finished.groupBy("name").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("d").alias("mean_ms"),
        F.max("d").alias("max_ms"),
        F.count_if(F.col("d") > threshold_ms).alias("n_slow"),
    )
