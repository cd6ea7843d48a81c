"""Time that operations take themselves, without the operations they call.

Children of one span may overlap, and one span may have a large share of all
rows as children. So the time they cover is added up second by second: each
second knows how far the children that began before it reach, and its own
children are then followed in order of their start. Equal starts are folded
first, so a group never holds more than a second's microseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpuskit.session import checkpoint_root

_SPAN = ["trace_id", "span_id", "name"]
_BEFORE = (Window.unboundedPreceding, -1)


def finished_runs(spans: DataFrame) -> DataFrame:
    """Spans with their start and end in microseconds; those without an end, or with one before the start, are left out."""
    runs = spans.select(*_SPAN, "parent_span_id", F.unix_micros("start_ts").alias("start"), F.unix_micros("end_ts").alias("end"))
    return runs.where(F.col("end") >= F.col("start"))


def time_in_children(runs: DataFrame) -> DataFrame:
    """Microseconds of each span's run in which a child runs, in parts (``busy``) that add up to the whole."""
    above = runs.select("trace_id", F.col("span_id").alias("parent_span_id"), F.col("name").alias("caller"),
                        F.col("start").alias("opens"), F.col("end").alias("closes"))
    called = runs.where(F.col("parent_span_id") != F.col("span_id")).join(above, ["trace_id", "parent_span_id"])
    inside = called.select("trace_id", F.col("parent_span_id").alias("span_id"), F.col("caller").alias("name"),
                           F.greatest("start", "opens").alias("start"), F.least("end", "closes").alias("end"))
    starts = inside.where(F.col("end") > F.col("start")).groupBy(*_SPAN, "start").agg(F.max("end").alias("end"))
    starts = starts.withColumn("second", F.floor(F.col("start") / 1_000_000))
    earlier = Window.partitionBy(*_SPAN).orderBy("second").rowsBetween(*_BEFORE)
    seconds = starts.groupBy(*_SPAN, "second").agg(F.max("end").alias("reach"))
    seconds = seconds.select(*_SPAN, "second", F.max("reach").over(earlier).alias("reached"))
    within = Window.partitionBy(*_SPAN, "second").orderBy("start").rowsBetween(*_BEFORE)
    free_from = F.greatest("start", "reached", F.max("end").over(within))
    return starts.join(seconds, [*_SPAN, "second"]).select(*_SPAN, F.greatest(F.col("end") - free_from, F.lit(0)).alias("busy"))


def time_by_name(spans: DataFrame) -> DataFrame:
    """Per operation name: finished spans, their time, their own time, and its share of all own time.

    ``spans`` has each span once. A child counts only while its parent runs.
    """
    checkpoint_root(spans.sparkSession)
    runs = finished_runs(spans)
    parts = runs.select("name", F.lit(1).alias("n"), (F.col("end") - F.col("start")).alias("run"), F.lit(0).alias("busy")).unionByName(
        time_in_children(runs).select("name", F.lit(0).alias("n"), F.lit(0).alias("run"), "busy")
    )
    names = parts.groupBy("name").agg(F.sum("n").alias("n_spans"), F.sum("run").alias("total"), F.sum(F.col("run") - F.col("busy")).alias("own"))
    names = names.checkpoint()
    everything = names.agg(F.sum("own")).first()[0]
    return names.select(
        "name", "n_spans", (F.col("total") / 1000).alias("total_ms"), (F.col("own") / 1000).alias("own_ms"),
        F.try_divide(F.col("own"), F.lit(everything)).cast("double").alias("own_share"),
    )
