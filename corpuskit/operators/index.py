"""The search index over current chunks: hashed embeddings, keyword postings and sync.

Embedding rule (signed feature hashing, 64 slots): the text's tokens are the
maximal runs of Unicode letters and digits in its lower-cased form; each
token occurrence adds +1 or -1 to one slot chosen by the first 8 hex digits
``h`` of its MD5 (slot ``h mod 64``, negative when ``floor(h / 64)`` is odd);
the vector is then divided by its Euclidean norm, and a zero vector stays
zero. Spark's expressions cut and hash the tokens, and numpy sums them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuskit.functions import text

DIM = 64
EMBEDDER_NAME = "hashed-tokens-64"
#: Slots of the vectors of each embedder.
EMBEDDERS = {EMBEDDER_NAME: DIM, "hashed-tokens-256": 256}
INDEX_COLUMNS = [
    "id", "paper_id", "chunk_id", "text", "title", "summary", "authors", "year", "month", "day", "embedding",
]


def hashed_embedding(col: Column | str, dim: int = DIM) -> Column:
    """The normalised signed-hash vector of a text column, as ``array<float>``.

    A token's code is ``h mod 2 dim``: its remainder by ``dim`` is the slot, its quotient the sign bit.
    The codes of a whole batch of texts are summed at once, so the cost grows with the tokens, not with tokens times slots.
    """

    @F.arrow_udf("array<float>")
    def summed(codes: pa.Array) -> pa.Array:
        n, code = len(codes), np.asarray(codes.flatten(), np.int64)
        row = np.repeat(np.arange(n), np.asarray(pc.list_value_length(codes), np.int64))
        sums = np.bincount(row * dim + code % dim, 1.0 - code // dim * 2, n * dim).reshape(n, dim)
        norms = np.sqrt((sums * sums).sum(1, keepdims=True))
        unit = np.divide(sums, norms, out=np.zeros(sums.shape), where=norms > 0).astype(np.float32)
        return pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * dim, unit.ravel())

    return summed(F.transform(
        text.tokens(col),
        lambda t: F.pmod(F.conv(F.substring(F.md5(t), 1, 8), 16, 10).cast("long"), F.lit(2 * dim)).cast("int"),
    ))


def embed(chunks: DataFrame, column: str = "text") -> DataFrame:
    """``(id, embedding)`` for every chunk."""
    return chunks.select("id", hashed_embedding(column).alias("embedding"))


def build_vector_index(index_chunks: DataFrame, dim: int = DIM) -> DataFrame:
    """One index entry per chunk id: its columns and its embedding."""
    return index_chunks.withColumn("embedding", hashed_embedding("text", dim)).select(*INDEX_COLUMNS)


def keyword_postings(index_chunks: DataFrame) -> DataFrame:
    """``(term, id, tf, dl)`` for every term of every chunk; chunks without tokens have no rows."""
    toks = index_chunks.select("id", text.tokens("text").alias("toks"))
    return (
        toks.select("id", F.size("toks").cast("int").alias("dl"), F.explode("toks").alias("term"))
        .groupBy("term", "id", "dl")
        .agg(F.count(F.lit(1)).cast("int").alias("tf"))
        .select("term", "id", "tf", "dl")
    )


def apply_changes(index: DataFrame, changes: DataFrame) -> DataFrame:
    """New index state: drop every changed id, then add embedded inserts and updates.

    ``changes`` has ``id``, ``change`` and the new row in ``after``; only those
    rows are embedded, the rest of the index is carried over untouched.
    """
    kept = index.join(changes.select("id"), "id", "left_anti")
    fresh = changes.where(F.col("change").isin("insert", "update")).select("after.*")
    return kept.unionByName(build_vector_index(fresh.select(*[c for c in INDEX_COLUMNS if c != "embedding"])))


def check_embedder(index_embedder: str, query_embedder: str) -> None:
    """Refuse to search an index with queries encoded by a different embedder."""
    if index_embedder != query_embedder:
        raise ValueError(f"index was built with {index_embedder!r}, queries use {query_embedder!r}")
