"""Monitoring of the served agent from its inference log.

Re-delivered log rows are equal in ``request_id`` and count once. Answers
and questions are read from the logged JSON with built-in JSON functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuskit.functions import jsonpaths, stamps, text


def distinct_requests(log: DataFrame) -> DataFrame:
    return log.dropDuplicates(["request_id"])


def with_answer(requests: DataFrame) -> DataFrame:
    return requests.withColumn("answer", jsonpaths.answer_text("response"))


def inference_answers(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Answers of successful requests, and the successful requests whose response is unreadable."""
    ok = requests.where(F.col("status_code") == 200)
    answers = ok.select(
        "request_id", "endpoint_name",
        jsonpaths.answer_text("response").alias("answer"),
        jsonpaths.output_item_count("response").cast("int").alias("n_output_items"),
    ).where(F.col("answer").isNotNull())
    quarantine = ok.where(~jsonpaths.is_json_object("response"))
    return answers, quarantine


def monitoring_rows(requests: DataFrame) -> DataFrame:
    """The monitoring table layout: request fields with the question and the answer text."""
    return requests.select(
        "request_id", "session_id", "endpoint_name", "model_version", "request_ts", "status_code", "execution_ms",
        jsonpaths.last_user_question("request").alias("question"),
        jsonpaths.answer_text("response").alias("answer"),
    )


def _has_session() -> F.Column:
    return F.col("session_id").isNotNull() & (F.col("session_id") != "")


def session_histories(requests: DataFrame) -> DataFrame:
    """Per session: requests, first and last time, and its questions in time order (ties: request id).

    Questions are first gathered per session and day in parallel, then the
    ordered day lists are concatenated, so a session holding a large share of
    all requests is sorted by many tasks rather than one.
    """
    rows = requests.where(_has_session()).select(
        "session_id", "request_id", "request_ts",
        stamps.utc_date("request_ts").alias("day"),
        jsonpaths.last_user_question("request").alias("question"),
    )
    per_day = rows.groupBy("session_id", "day").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("request_ts").alias("first_ts"),
        F.max("request_ts").alias("last_ts"),
        F.array_sort(F.collect_list(F.struct("request_ts", "request_id", "question"))).alias("qs"),
    )
    per_session = per_day.groupBy("session_id").agg(
        F.sum("n").alias("n_requests"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.array_sort(F.collect_list(F.struct("day", "qs"))).alias("days"),
    )
    return per_session.select(
        "session_id", "n_requests", "first_ts", "last_ts",
        F.flatten(F.transform("days", lambda d: F.transform(d["qs"], lambda q: q["question"]))).alias("questions"),
    )


def endpoint_daily_health(requests: DataFrame) -> DataFrame:
    """Per endpoint and UTC day: volume, errors, error rate, sessions and latency."""
    sess = F.when(_has_session(), F.col("session_id"))
    return requests.groupBy("endpoint_name", stamps.utc_date("request_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(F.col("status_code") != 200).alias("n_errors"),
        F.countDistinct(sess).alias("n_sessions"),
        F.avg("execution_ms").alias("mean_ms"),
        F.max("execution_ms").alias("max_ms"),
    ).select(
        "endpoint_name", "day", "n_requests", "n_errors",
        (F.col("n_errors") / F.col("n_requests")).alias("error_rate"),
        "n_sessions", "mean_ms", "max_ms",
    )


def endpoint_latency_quantiles_approx(requests: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 95th and 99th percentile latency per endpoint, model version and UTC day."""
    q = F.percentile_approx("execution_ms", [0.5, 0.95, 0.99], accuracy)
    return requests.groupBy("endpoint_name", "model_version", stamps.utc_date("request_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    ).select(
        "endpoint_name", "model_version", "day", "n",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"),
    )


def session_distinct_approx(requests: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-empty sessions per UTC day."""
    sess = F.when(_has_session(), F.col("session_id"))
    return requests.groupBy(stamps.utc_date("request_ts").alias("day")).agg(
        F.approx_count_distinct(sess, rsd).alias("approx_sessions")
    )


def word_count_check(answers: DataFrame, limit: int = 350) -> DataFrame:
    """Code scorer: the answer has fewer than ``limit`` white-space separated words."""
    return answers.select("request_id", text.count_words("answer").alias("n_words")).withColumn(
        "passes", F.col("n_words") < limit
    )


def post_format_check(answers: DataFrame) -> DataFrame:
    """Whether the answer is a 150 to 250 word post with two or three hashtags and a paper id."""
    out = answers.select(
        "request_id",
        text.count_words("answer").alias("n_words"),
        text.count_hashtags("answer").alias("n_hashtags"),
        text.has_paper_id("answer").alias("has_paper_id"),
    )
    ok = F.col("n_words").between(150, 250) & F.col("n_hashtags").between(2, 3) & F.col("has_paper_id")
    return out.withColumn("format_ok", ok)


def code_scorer_assessments(answers: DataFrame) -> DataFrame:
    """Long-format CODE assessments: one row per answer and code scorer."""
    wc = word_count_check(answers).select("request_id", F.lit("word_count_check").alias("name"), F.col("passes").alias("value"))
    pf = post_format_check(answers).select("request_id", F.lit("post_format_check").alias("name"), F.col("format_ok").alias("value"))
    return wc.unionByName(pf).select("request_id", "name", F.lit("CODE").alias("source_type"), "value")
