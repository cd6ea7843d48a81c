"""Reading and writing the corpus tables.

A table lives at ``<root>/<name>.parquet``: a single file or a folder of
part files, partitioned by ``processed`` for the tables that runs append to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one corpus table below ``root``."""
    return spark.read.parquet(table_path(root, name))


def write_batch_partitions(df: DataFrame, path: str, partition_col: str = "processed") -> None:
    """Write rows into their ``partition_col`` partitions, replacing only those partitions.

    Rerunning a batch rewrites its own partition and leaves every other one
    as it was, so a retried run never doubles rows.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def append_rows(df: DataFrame, path: str, partition_col: str | None = None) -> None:
    """Append rows to a table, optionally partitioned."""
    writer = df.write.mode("append")
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.parquet(path)


def write_table(df: DataFrame, path: str) -> None:
    """Write a whole table to a fresh path."""
    df.write.mode("errorifexists").parquet(path)


def read_partitioned(spark: SparkSession, path: str, partition_col: str = "processed") -> DataFrame:
    """Read a table written by :func:`write_batch_partitions`, partition column last."""
    df = spark.read.parquet(path)
    cols = [c for c in df.columns if c != partition_col] + [partition_col]
    return df.select(*cols)
