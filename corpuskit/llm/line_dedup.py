"""Line deduplication: drop the lines that many documents share.

Line hashes are dealt out by range of (key, document), sorted within each
partition, and streamed once. A stream holds back at most the first few
documents of a key until the key proves common, so one key may fill any number
of partitions and no task ever gathers it. The result is one compressed bitmap
per changed document that says which lines stay; texts are never shuffled.

A null or empty text is one empty line, which is never dropped. Rows with the
same document id count as one document for a key; each row keeps its own lines.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuskit.llm.blocks import blocks, hashes, lines, stripped
from corpuskit.llm.staging import join_sized, row_key, written

#: A key found in this many documents loses all of its lines.
COMMON_DOCUMENTS = 10

_LINE = pa.schema([("key", pa.int64()), ("doc", pa.int64()), ("row", pa.int64()), ("line", pa.int32())])
_FOUND = "key long, row long, line int, n_docs int, open boolean"
_FOUND_ARROW = pa.schema(
    [("key", pa.int64()), ("row", pa.int64()), ("line", pa.int32()), ("n_docs", pa.int32()), ("open", pa.bool_())]
)


def _line_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc, row = np.asarray(batch.column("doc")), np.asarray(batch.column("row"))
        for block in blocks(batch.column("text")):
            cut = lines(block)
            bare = stripped(block, cut)
            keys = hashes(block, bare, fold_case=True).view(np.int64)
            full = bare.ends > bare.starts
            at = cut.rows
            number = np.arange(len(at)) - cut.bounds[at]
            at = at[full] + block.first
            yield pa.record_batch([keys[full], doc[at], row[at], number[full].astype(np.int32)], schema=_LINE)


def _found(rows: dict[str, np.ndarray], open_: bool) -> pa.RecordBatch:
    n = len(rows["key"])
    columns = [pa.array(rows["key"]), pa.array(rows["row"]), pa.array(rows["line"]), pa.array(np.zeros(n, np.int32))]
    return pa.record_batch([*columns, pa.array(np.full(n, open_))], schema=_FOUND_ARROW)


def _at_border(rows: dict[str, np.ndarray], docs: int, least: int) -> Iterator[pa.RecordBatch]:
    """Report a key that other partitions may hold too: its documents here, and its lines if still undecided."""
    yield pa.record_batch([[rows["key"][0]], [None], [None], [min(docs, least)], [True]], schema=_FOUND_ARROW)
    if docs < least:
        yield _found(rows, True)


def _common_lines(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Stream lines sorted by (key, doc) and emit those whose key ``least`` documents hold.

    Between batches it holds the lines of the last key while these are
    undecided, and only the last of them once the key proved common.
    """
    held, held_docs, in_first_key = None, 0, True
    for batch in batches:
        if not batch.num_rows:
            continue
        now = {c: np.asarray(batch.column(c)) for c in ("key", "doc", "row", "line")}
        emitted = 0
        if held is not None:
            now = {c: np.concatenate((held[c], now[c])) for c in now}
            emitted = int(held_docs >= least)
        new_key = np.concatenate(([True], now["key"][1:] != now["key"][:-1]))
        new_doc = new_key | np.concatenate(([True], now["doc"][1:] != now["doc"][:-1]))
        run, starts = np.cumsum(new_key) - 1, np.flatnonzero(new_key)
        docs = np.bincount(run, weights=new_doc).astype(np.int64)
        docs[0] += emitted * (held_docs - 1)
        common = docs[run] >= least
        common[:emitted] = False
        if common.any():
            yield _found({c: v[common] for c, v in now.items()}, False)
        if in_first_key and len(starts) > 1:
            yield from _at_border({c: v[: starts[1]] for c, v in now.items()}, int(docs[0]), least)
            in_first_key = False
        held_docs = int(docs[-1])
        from_ = -1 if held_docs >= least else starts[-1]
        held = {c: v[from_:].copy() for c, v in now.items()}
    if held is not None:
        yield from _at_border(held, held_docs, least)


def common_lines(documents: DataFrame, least: int = COMMON_DOCUMENTS) -> DataFrame:
    """Rows (``row``, ``line``) of the lines whose key at least ``least`` documents hold."""
    source = documents.select(F.xxhash64("doc_id").alias("doc"), row_key().alias("row"), "text")
    found = written(source.mapInArrow(_line_keys, "key long, doc long, row long, line int"), "line-keys")
    spread = found.repartitionByRange("key", "doc").sortWithinPartitions("key", "doc", "row", "line")
    marked = written(spread.mapInArrow(lambda b: _common_lines(b, least), _FOUND), "common-lines")
    crossing = (
        marked.where("open AND row IS NULL").groupBy("key").agg(F.sum("n_docs").alias("n"))
        .where(F.col("n") >= least).select("key")
    )
    late = marked.where("open AND row IS NOT NULL").join(crossing, "key", "left_semi")
    return marked.where("NOT open").unionByName(late).select("row", "line")


def _pack(numbers: np.ndarray) -> bytes:
    dropped = np.zeros(int(numbers.max()) + 1, bool)
    dropped[numbers] = True
    return zlib.compress((~np.packbits(dropped)).tobytes(), 1)


def keep_bitmaps(documents: DataFrame, least: int = COMMON_DOCUMENTS) -> DataFrame:
    """A compressed bitmap (``keep``) for every document that loses lines: bit i is set if line i stays.

    Lines past the end of a bitmap stay.
    """
    lost = common_lines(documents, least).groupBy("row").agg(F.collect_set("line").alias("lines"))

    @F.arrow_udf("binary")
    def packed(numbers: pa.Array) -> pa.Array:
        return pa.array([_pack(np.asarray(x.values)) for x in numbers], pa.binary())

    return lost.select("row", packed("lines").alias("keep"))


def kept_lines(text: Column, keep: Column) -> Column:
    """Struct of the lines before dropping, the lines dropped, and the text that stays."""

    @F.arrow_udf("struct<n_lines:bigint,n_dropped:bigint,text:string>")
    def of(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
        counts, dropped, left = [], [], []
        for t, b in zip(texts, bitmaps, strict=True):
            t, b = t.as_py(), b.as_py()
            n = (t or "").count("\n") + 1
            gone = 0
            if b is not None:
                bits = np.unpackbits(np.frombuffer(zlib.decompress(b), np.uint8))[:n]
                stay = np.ones(n, bool)
                stay[: len(bits)] = bits
                gone = int(n - stay.sum())
                parts = t.split("\n")
                t = "\n".join([parts[i] for i in np.flatnonzero(stay)])
            counts.append(n)
            dropped.append(gone)
            left.append(t)
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(dropped, pa.int64()), pa.array(left, texts.type)],
            names=["n_lines", "n_dropped", "text"],
        )

    return of.asNondeterministic()(text, keep)


def _with_bitmaps(documents: DataFrame, least: int) -> DataFrame:
    """Each document's columns as ``document``, beside the ``keep`` bitmap of its lines."""
    bitmaps = written(keep_bitmaps(documents, least), "keep-bitmaps")
    return join_sized(documents.select(row_key().alias("row"), F.struct("*").alias("document")), bitmaps, "row", "left")


def drop_common_lines(documents: DataFrame, least: int = COMMON_DOCUMENTS) -> DataFrame:
    """Every document with ``kept``: its line count, dropped lines and remaining text (null stays null)."""
    kept = kept_lines(F.col("document.text"), F.col("keep")).alias("kept")
    return _with_bitmaps(documents, least).select(*[f"document.{c}" for c in documents.columns if c != "kept"], kept)


def without_common_lines(documents: DataFrame, least: int = COMMON_DOCUMENTS) -> DataFrame:
    """Every document with the remaining lines as its text, and its other columns as they were."""
    text = kept_lines(F.col("document.text"), F.col("keep"))["text"].alias("text")
    return _with_bitmaps(documents, least).select(*[text if c == "text" else f"document.{c}" for c in documents.columns])
