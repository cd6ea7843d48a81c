"""Shape of the operation trees in traces: depth, width and broken links.

Most spans call nothing, so only spans that have children are followed to their
root. Each round doubles the distance of every link (pointer doubling), so the
number of rounds grows with the logarithm of the depth. A round in which no span
reaches its root leaves only spans in or below a loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuskit.session import checkpoint_root

KEY = ["trace_id", "span_id"]


def parents(spans: DataFrame) -> DataFrame:
    """Spans that have children in their own trace, with the number of those and their own parent's id."""
    named = spans.where("parent_span_id IS NOT NULL")
    children = named.groupBy("trace_id", F.col("parent_span_id").alias("span_id")).agg(F.count(F.lit(1)).alias("n_children"))
    return spans.select(*KEY, "parent_span_id").join(children, KEY)


def with_depth(inner: DataFrame) -> DataFrame:
    """Depth of each span of :func:`parents`; null in and below loops."""
    checkpoint_root(inner.sparkSession)
    known = inner.select("trace_id", F.col("span_id").alias("parent_span_id"), F.lit(True).alias("known"))
    links = inner.join(known, ["trace_id", "parent_span_id"], "left")
    links = links.select(*KEY, F.when(F.col("known"), F.col("parent_span_id")).alias("above"), "n_children")
    links = links.withColumn("steps", F.when(F.col("above").isNotNull(), 1).otherwise(0).cast("long")).checkpoint()
    open_ = None
    while (left := links.where("above IS NOT NULL").count()) and left != open_:
        open_ = left
        ahead = links.select("trace_id", F.col("span_id").alias("above"), F.col("above").alias("next"), F.col("steps").alias("more"))
        moved = links.where("above IS NOT NULL").join(ahead, ["trace_id", "above"])
        moved = moved.select(*KEY, F.col("next").alias("above"), "n_children", (F.col("steps") + F.col("more")).alias("steps"))
        links = links.where("above IS NULL").unionByName(moved).checkpoint()
    return links.select(*KEY, "n_children", F.when(F.col("above").isNull(), F.col("steps") + 1).alias("depth"))


def span_tree_depth(spans: DataFrame) -> DataFrame:
    """Per trace: spans, roots, the greatest depth, the most children of one span, and spans without a depth.

    ``spans`` has each span once. A span whose parent is not in its trace is a
    root. Every other span is the child of one of :func:`parents`, so counting
    children there counts all spans that are no roots.
    """
    inner = with_depth(parents(spans)).groupBy("trace_id").agg(
        F.sum("n_children").alias("n_below"), F.max("n_children").alias("max_children"), F.max("depth").alias("deepest"),
        F.sum(F.when(F.col("depth").isNull(), F.col("n_children")).otherwise(0)).alias("n_no_depth"),
    )
    joined = spans.groupBy("trace_id").agg(F.count(F.lit(1)).alias("n_spans")).join(inner, "trace_id", "left")
    n_roots = F.col("n_spans") - F.coalesce("n_below", F.lit(0))
    return joined.select(
        "trace_id", "n_spans", n_roots.alias("n_roots"),
        F.coalesce(F.col("deepest") + 1, F.when(n_roots > 0, 1).otherwise(0)).cast("long").alias("max_depth"),
        F.coalesce("max_children", F.lit(0)).alias("max_children"), F.coalesce("n_no_depth", F.lit(0)).alias("n_no_depth"),
    )
