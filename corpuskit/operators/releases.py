"""Deployed agent versions: their serving metrics, compared with the version before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpuskit.operators import serving
from corpuskit.operators.evaluation import numeric_value

VERSION = ["endpoint_name", "model_version"]
METRICS = ["error_rate", "mean_ms", "format_rate", "mean_relevance"]


def judged_relevance(assessments: DataFrame, name: str = "relevance") -> DataFrame:
    """The latest numeric judge score of each trace, rounded to an integer."""
    judged = assessments.where((F.col("name") == name) & (F.col("source_type") == "LLM_JUDGE"))
    scored = judged.withColumn("x", numeric_value()).where("x IS NOT NULL")
    latest = F.max_by("x", F.struct("created_ts", "assessment_id"))
    return scored.groupBy("trace_id").agg(F.round(latest).cast("int").alias("relevance"))


def version_metrics(deployments: DataFrame, requests: DataFrame, traces: DataFrame, assessments: DataFrame) -> DataFrame:
    """One row per deployment with its requests, error rate, latency, post format and judged relevance.

    ``requests`` and ``assessments`` have each row once. A share or mean over nothing is null.
    """
    served = requests.groupBy(*VERSION).agg(
        F.count(F.lit(1)).alias("n_requests"), F.avg((F.col("status_code") != 200).cast("int")).alias("error_rate"),
        F.avg("execution_ms").alias("mean_ms"),
    )
    checked = serving.post_format_check(serving.with_answer(requests).where("answer IS NOT NULL").select("request_id", "answer"))
    scores = traces.select("trace_id", "request_id").join(judged_relevance(assessments), "trace_id")
    of = requests.select("request_id", *VERSION)
    posts = of.join(checked, "request_id").groupBy(*VERSION).agg(F.avg(F.col("format_ok").cast("int")).alias("format_rate"))
    relevance = of.join(scores, "request_id").groupBy(*VERSION).agg(F.avg("relevance").alias("mean_relevance"))
    metrics = served.join(posts, VERSION, "left").join(relevance, VERSION, "left")
    named = deployments.dropDuplicates(VERSION).select(*VERSION, "git_sha", "deployed_ts")
    return named.join(metrics, VERSION, "left").fillna(0, ["n_requests"])


def release_report(metrics: DataFrame) -> DataFrame:
    """Each version's metrics and their change from the endpoint's version deployed just before it."""
    order = Window.partitionBy("endpoint_name").orderBy("deployed_ts", "model_version")
    changes = [(F.col(m) - F.lag(m).over(order)).alias(f"{m}_change") for m in METRICS]
    previous = F.lag("model_version").over(order).alias("previous_version")
    return metrics.select(*VERSION, "git_sha", previous, "n_requests", *METRICS, *changes)
