"""Exactly-once table writes from ``foreachBatch``.

Structured Streaming may run a micro-batch again after a failure, with the
same epoch id and the same input. Each epoch therefore writes its rows into
its own ``epoch=<id>`` folder with overwrite, so a replay replaces exactly
what the interrupted attempt may have left. Rows already stored by earlier
epochs are skipped by a left anti-join on the row key, reading only the
partitions the micro-batch touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def read_epochs(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """All rows written so far below ``path`` (with ``epoch``), or None before the first write."""
    try:
        reader = spark.read
        if schema:
            reader = reader.schema(schema)
        return reader.parquet(path)
    except AnalysisException:
        return None


def write_epoch(
    spark: SparkSession,
    rows: DataFrame,
    epoch: int,
    path: str,
    keys: list[str],
    partition_col: str,
    schema: str,
) -> None:
    """Write the rows of one micro-batch that no earlier epoch stored.

    ``schema`` is the stored layout including ``epoch`` and ``partition_col``.
    """
    parts = [r[0] for r in rows.select(partition_col).distinct().collect()]
    prior = read_epochs(spark, path, schema)
    fresh = rows
    if prior is not None and parts:
        seen = prior.where((F.col("epoch") < epoch) & F.col(partition_col).isin(parts)).select(*keys).distinct()
        fresh = rows.join(seen, keys, "left_anti")
    (
        fresh.write.mode("overwrite")
        .partitionBy(partition_col)
        .parquet(f"{path}/epoch={epoch}")
    )
