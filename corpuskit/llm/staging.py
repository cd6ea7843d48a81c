"""Written intermediate tables, and joins that broadcast only a side of checked size."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuskit.session import new_run_dir

#: A joined side is broadcast only if its rows take no more bytes than this.
BROADCAST_BYTES = 48 << 20
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table below the shared checkpoint folder and read it back.

    This cuts the lineage: losing an executor later costs at most a new read.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def batches_of(spark: SparkSession, size: int) -> Iterator[None]:
    """Hand rows to Python in batches of about ``size`` bytes at most.

    A batch is held several times, by Spark and by Python, in every task that runs at once.
    """
    before = spark.conf.get(_BATCH_BYTES)
    spark.conf.set(_BATCH_BYTES, str(size))
    try:
        yield
    finally:
        spark.conf.set(_BATCH_BYTES, before)


def row_bytes(table: DataFrame) -> int:
    """Bytes of a written table's rows in memory, counted over all of them."""
    fixed = 24 + 8 * len(table.columns)
    longs = [c for c, kind in table.dtypes if kind in ("string", "binary")]
    arrays = [c for c, kind in table.dtypes if kind.startswith("array")]
    sums = [F.sum(F.octet_length(c)) for c in longs] + [F.sum(F.size(c) * 24) for c in arrays]
    counted = table.agg(F.count(F.lit(1)), *sums).first()
    return counted[0] * fixed + sum(x or 0 for x in counted[1:])


def join_sized(left: DataFrame, table: DataFrame, on, how: str, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Join a written table: broadcast while it is small by count, shuffled on the key beyond that."""
    return left.join(F.broadcast(table) if row_bytes(table) <= limit else table, on, how)


def row_key() -> Column:
    """Tells apart the rows of a documents table; only rows equal in id and text share it."""
    return F.xxhash64("doc_id", "text")
