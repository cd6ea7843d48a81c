"""Statistics of raw text-element lengths, per batch and over the whole corpus.

One pass over the documents reduces them to a frequency table
``(processed, len, cnt)``: a hash aggregate with map-side combining, holding
one row per batch and distinct length (lengths are bounded by the longest
element, so the table stays small however many documents there are). The
overall group has ``processed`` null. Every exact statistic, including
medians and quartiles, is then computed from that table, so no task ever
holds the raw values of a group. A batch without any text element has a row
too: its counts are 0 and its other values null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpuskit.functions import jsonpaths

# Half-open length buckets: label and lower edge, in order.
LENGTH_BUCKETS = [("0-100", 0), ("100-200", 100), ("200-300", 200), ("300-500", 300), ("500-1000", 500), ("1000+", 1000)]


def raw_text_lengths(parsed_docs: DataFrame) -> DataFrame:
    """``(processed, len)`` for each text element with non-null content of each distinct readable document.

    A document without any gives one row with a null length, so that its batch is not lost.
    Documents are reduced to a hash and their lengths before copies are removed, so no text is shuffled.
    """
    told = F.filter(jsonpaths.document_elements("parsed_content"), lambda e: (e["type"] == "text") & e["content"].isNotNull())
    docs = parsed_docs.select(
        "path", "processed", F.sha2("parsed_content", 256).alias("content"),
        F.transform(told, lambda e: F.length(e["content"]).cast("long")).alias("lengths"),
    )
    return docs.distinct().select("processed", F.explode_outer("lengths").alias("len"))


def length_counts(lengths: DataFrame) -> DataFrame:
    """Frequency table per batch and overall (``processed`` null): ``(processed, len, cnt)``; a null length counts 0."""
    return (
        lengths.groupingSets([["processed", "len"], ["len"]], "processed", "len")
        .agg(F.count("len").alias("cnt"))
    )


def _with_cumulative(counts: DataFrame) -> DataFrame:
    w = Window.partitionBy("processed").orderBy("len").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.withColumn("cum", F.sum("cnt").over(w)).withColumn("start", F.col("cum") - F.col("cnt"))


def _join_group(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join per-group values onto rows of the same group; the overall group (null) matches itself."""
    r = right.withColumnRenamed("processed", "_g")
    return left.join(r, left["processed"].eqNullSafe(r["_g"])).drop("_g")


def _group_totals(counts: DataFrame) -> DataFrame:
    return counts.groupBy("processed").agg(
        F.sum("cnt").alias("n"),
        F.min("len").alias("min_len"),
        F.max("len").alias("max_len"),
        F.sum(F.col("len") * F.col("cnt")).alias("total_len"),
    )


def length_summary(counts: DataFrame) -> DataFrame:
    """Count, minimum, maximum and exact mean per group."""
    return _group_totals(counts).select(
        "processed", "n", "min_len", "max_len", F.try_divide("total_len", "n").alias("mean_len")
    )


def _value_at(cum: DataFrame, index_col: str, alias: str) -> DataFrame:
    """The length at a 0-based sorted index held in ``index_col`` of each group; null in an empty group."""
    hit = (F.col("start") <= F.col(index_col)) & (F.col(index_col) < F.col("cum"))
    return cum.groupBy("processed").agg(F.max(F.when(hit, F.col("len"))).alias(alias))


def length_upper_median(counts: DataFrame) -> DataFrame:
    """The sorted value at 0-based index ``n // 2`` of each group: always an observed length."""
    totals = _group_totals(counts).select("processed", F.floor(F.col("n") / 2).alias("idx"))
    cum = _join_group(_with_cumulative(counts), totals)
    return _value_at(cum, "idx", "median_len")


def length_box_stats(counts: DataFrame) -> DataFrame:
    """Interpolated quartiles, Tukey whiskers at 1.5 IQR and the outlier count per group.

    The p-quantile sits at sorted position (n - 1) p, interpolating between its
    two neighbours. Whiskers are the most extreme lengths within the fences,
    so the outliers are exactly the lengths outside the fences.
    """
    totals = _group_totals(counts).select("processed", "n")
    positions = []
    for name, p in (("q1", 0.25), ("q2", 0.5), ("q3", 0.75)):
        pos = (F.col("n") - 1) * p
        positions += [F.floor(pos).alias(name + "_lo"), F.ceil(pos).alias(name + "_hi"), (pos - F.floor(pos)).alias(name + "_f")]
    idx = totals.select("processed", *positions)
    cum = _with_cumulative(counts)
    grouped = _join_group(cum, idx)
    picks = []
    for name in ("q1", "q2", "q3"):
        for side in ("lo", "hi"):
            i = F.col(f"{name}_{side}")
            picks.append(F.max(F.when((F.col("start") <= i) & (i < F.col("cum")), F.col("len"))).alias(f"{name}_{side}_v"))
        picks.append(F.first(f"{name}_f").alias(f"{name}_f"))
    q = grouped.groupBy("processed").agg(*picks)
    fences = q.select(
        "processed",
        *[
            (F.col(f"{n}_lo_v") + F.col(f"{n}_f") * (F.col(f"{n}_hi_v") - F.col(f"{n}_lo_v"))).cast("double").alias(n)
            for n in ("q1", "q2", "q3")
        ],
    ).withColumn("fence_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).withColumn(
        "fence_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    )
    joined = _join_group(counts, fences)
    outside = (F.col("len") < F.col("fence_lo")) | (F.col("len") > F.col("fence_hi"))
    return joined.groupBy("processed").agg(
        F.first("q1").alias("q1"),
        F.first("q2").alias("q2"),
        F.first("q3").alias("q3"),
        F.min(F.when(F.col("len") >= F.col("fence_lo"), F.col("len"))).alias("whisker_lo"),
        F.max(F.when(F.col("len") <= F.col("fence_hi"), F.col("len"))).alias("whisker_hi"),
        F.sum(F.when(outside, F.col("cnt")).otherwise(0)).cast("long").alias("n_outliers"),
    )


def length_histogram(counts: DataFrame, bins: int = 30) -> DataFrame:
    """Counts in ``bins`` equal-width bins from the overall minimum to maximum; the maximum is in the last bin.

    The two bounds come back to the driver as scalars. Equal bounds are
    widened by 0.5 on each side. Empty bins are listed with n = 0.
    """
    overall = counts.where(F.col("processed").isNull() & F.col("len").isNotNull())
    mn, mx = overall.agg(F.min("len"), F.max("len")).first()
    spark = counts.sparkSession
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if mn is None:
        return grid.select("bin", F.lit(None).cast("double").alias("bin_lo"), F.lit(None).cast("double").alias("bin_hi"), F.lit(0).cast("long").alias("n"))
    lo, hi = (mn - 0.5, mx + 0.5) if mn == mx else (float(mn), float(mx))
    width = (hi - lo) / bins
    binned = overall.select(
        F.least(F.floor((F.col("len") - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int").alias("bin"), "cnt"
    ).groupBy("bin").agg(F.sum("cnt").alias("n"))
    return grid.join(binned, "bin", "left").select(
        "bin",
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("bin_lo"),
        (F.lit(lo) + F.col("bin") * F.lit(width) + F.lit(width)).alias("bin_hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


def length_buckets(counts: DataFrame) -> DataFrame:
    """Count and percentage of lengths in the six half-open buckets, all listed per group."""
    label = F.lit(None).cast("string")
    for name, lower in LENGTH_BUCKETS:
        label = F.when(F.col("len") >= lower, F.lit(name)).otherwise(label)
    per = counts.groupBy("processed", label.alias("bucket")).agg(F.sum("cnt").alias("n"))
    names = F.array(*[F.struct(F.lit(n).alias("bucket"), F.lit(i).alias("ord")) for i, (n, _) in enumerate(LENGTH_BUCKETS)])
    grid = counts.select("processed").distinct().select("processed", F.explode(names).alias("b")).select("processed", "b.*")
    per = per.withColumnRenamed("processed", "_g").withColumnRenamed("bucket", "_b")
    full = grid.join(
        per, grid["processed"].eqNullSafe(per["_g"]) & (grid["bucket"] == per["_b"]), "left"
    ).select("processed", "bucket", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))
    total = F.sum("n").over(Window.partitionBy("processed"))
    return full.select("processed", "bucket", "n", F.try_divide(F.col("n") * 100.0, total).alias("pct"))


def length_quantiles_approx(lengths: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles per batch and overall from mergeable sketches.

    The rank error is at most n / ``accuracy``; the values are observed lengths.
    """
    q = F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy)
    return lengths.groupingSets([["processed"], []], "processed").agg(q.alias("q")).select(
        "processed", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )
