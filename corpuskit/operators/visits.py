"""Visits within serving sessions: runs of requests without a long pause.

A session can hold a large share of all requests, so it is never sorted in one
task. Requests are first cut at pauses within each session and hour. That leaves
a few stretches an hour, and the pauses between stretches decide which of
them continue a visit that began in an earlier hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpuskit.functions import jsonpaths

PAUSE_MINUTES = 30


def visit_requests(log: DataFrame) -> DataFrame:
    """One narrow row per request of a named session: its time, and whether it holds a question."""
    asked = jsonpaths.last_user_question("request").isNotNull()
    named = log.where("session_id IS NOT NULL AND session_id <> '' AND request_ts IS NOT NULL")
    return named.select("request_id", "session_id", "request_ts", asked.alias("asked")).dropDuplicates(["request_id"])


def _after_pause(begin: Column, before: Column, pause_minutes: float) -> Column:
    """1 if a long pause lies between the end of the row before and the begin of this one, else 0."""
    paused = F.unix_micros(begin) - F.unix_micros(before) >= int(pause_minutes * 60_000_000)
    return F.when(paused, 1).otherwise(0)


def session_visits(requests: DataFrame, pause_minutes: float = PAUSE_MINUTES) -> DataFrame:
    """Each session's visits in time order: first and last request, requests and questions.

    A request that comes ``pause_minutes`` or more after the one before it begins a visit.
    """
    hour = requests.withColumn("hour", F.floor(F.unix_micros("request_ts") / 3_600_000_000))
    within = Window.partitionBy("session_id", "hour").orderBy("request_ts", "request_id")
    pause = _after_pause(F.col("request_ts"), F.lag("request_ts").over(within), pause_minutes)
    marked = hour.withColumn("pause", pause).withColumn("stretch", F.sum("pause").over(within))
    stretches = marked.groupBy("session_id", "hour", "stretch").agg(
        F.min("request_ts").alias("start_ts"), F.max("request_ts").alias("end_ts"),
        F.count(F.lit(1)).alias("n_requests"), F.count_if("asked").alias("n_questions"),
    )
    across = Window.partitionBy("session_id").orderBy("start_ts")
    pause = _after_pause(F.col("start_ts"), F.lag("end_ts").over(across), pause_minutes)
    numbered = stretches.withColumn("pause", pause).withColumn("visit", F.sum("pause").over(across) + 1)
    return numbered.groupBy("session_id", "visit").agg(
        F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"),
        F.sum("n_requests").alias("n_requests"), F.sum("n_questions").alias("n_questions"),
    )
