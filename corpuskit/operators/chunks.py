"""Cut parsed documents into cleaned text chunks enriched with paper metadata.

A chunk is one parser element of type exactly ``text``. Its key is
``<paper_id>_<element id>``; its text is the element content after
:func:`corpuskit.functions.text.clean_chunk_text`. Metadata comes from the
newest stored row of the paper.

Plan shape: the parsed documents are de-duplicated once (a hash aggregate
whose map-side pass already folds copies of a row together), parsed with a
minimal JSON schema, exploded, cleaned, and joined to one metadata row per
paper. The metadata side is itself an aggregate with partial aggregation, so a
paper stored many times never lands in one task. Adaptive execution picks a
broadcast only when the metadata really is small, and splits a hot paper on
the chunk side of the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuskit.functions import jsonpaths, stamps, text
from corpuskit.session import checkpoint_root

CHUNK_COLUMNS = [
    "paper_id", "chunk_id", "position", "id", "text", "title", "summary",
    "authors", "year", "month", "day", "processed",
]

CHUNK_SCHEMA = (
    "paper_id string, chunk_id string, position int, id string, text string, title string, "
    "summary string, authors string, year int, month int, day int, processed bigint"
)

META_COLUMNS = ["title", "summary", "authors", "year", "month", "day"]


def distinct_documents(parsed_docs: DataFrame) -> DataFrame:
    """Parsed document rows once each, with the paper id and a JSON-object flag."""
    return (
        parsed_docs.select("path", "parsed_content", "processed")
        .dropDuplicates(["path", "parsed_content", "processed"])
        .withColumn("paper_id", text.paper_id_from_path("path"))
        .withColumn("readable", jsonpaths.is_json_object("parsed_content"))
    )


def unreadable_documents(docs: DataFrame) -> DataFrame:
    """Rows whose content is not a JSON object: the quarantine of the chunker."""
    return docs.where(~F.col("readable")).select("path", "parsed_content", "processed")


def latest_batch(df: DataFrame) -> int | None:
    """Largest ``processed`` of a table; a single scalar comes back to the driver."""
    row = df.agg(F.max("processed").alias("b")).first()
    return None if row is None else row["b"]


def text_elements(docs: DataFrame, *keys: str) -> DataFrame:
    """One row per ``text`` element of each readable document, with its 0-based position.

    Missing or null ids and contents become ''; documents without text
    elements produce no rows. ``keys`` are further columns to carry along.
    """
    parsed = docs.where("readable").select(
        *keys, "paper_id", "processed", jsonpaths.document_elements("parsed_content").alias("els")
    )
    exploded = parsed.select(*keys, "paper_id", "processed", F.posexplode("els").alias("position", "el"))
    return exploded.where(F.col("el.type") == "text").select(
        *keys,
        "paper_id",
        "processed",
        F.col("position").cast("int").alias("position"),
        F.coalesce(F.col("el.id"), F.lit("")).alias("chunk_id"),
        F.coalesce(F.col("el.content"), F.lit("")).alias("raw"),
    )


def papers_current(papers: DataFrame) -> DataFrame:
    """One row per paper id: its stored row with the largest ``processed`` (ties: latest ``ingest_ts``)."""
    cols = papers.columns
    order = F.struct(F.col("processed"), F.col("ingest_ts"))
    return (
        papers.groupBy("paper_id")
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("row"))
        .select("row.*")
    )


def flatten_authors(col: Column | str) -> Column:
    """Author names joined by ', ', skipping null names; a null array gives ''."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.concat_ws(", ", c), F.lit(""))


def paper_metadata(papers: DataFrame) -> DataFrame:
    """The chunk metadata of each paper, from its current stored row."""
    order = F.struct(F.col("processed"), F.col("ingest_ts"))
    meta = F.struct(
        F.col("title"),
        F.col("summary"),
        flatten_authors("authors").alias("authors"),
        stamps.year_of("published").alias("year"),
        stamps.month_of("published").alias("month"),
        stamps.day_of("published").alias("day"),
    )
    return papers.groupBy("paper_id").agg(F.max_by(meta, order).alias("m")).select("paper_id", "m.*")


def chunk_rows(elements: DataFrame, *keys: str) -> DataFrame:
    """Key, clean and order the columns of text elements (metadata not yet attached)."""
    return elements.select(
        *keys,
        "paper_id",
        "chunk_id",
        "position",
        F.concat_ws("_", "paper_id", "chunk_id").alias("id"),
        text.clean_chunk_text("raw").alias("text"),
        "processed",
    )


def enrich(chunks: DataFrame, meta: DataFrame) -> DataFrame:
    """Left join of chunks to paper metadata; chunks without a stored paper keep nulls."""
    return chunks.join(meta, "paper_id", "left").select(*CHUNK_COLUMNS)


def build_chunks(docs: DataFrame, papers: DataFrame) -> DataFrame:
    """Chunks of every readable document in ``docs`` (already de-duplicated)."""
    return enrich(chunk_rows(text_elements(docs)), paper_metadata(papers))


def current_documents(docs: DataFrame, upto: int | None = None) -> DataFrame:
    """Each paper's newest readable parse, optionally among batches up to ``upto``."""
    readable = docs.where("readable")
    if upto is not None:
        readable = readable.where(F.col("processed") <= upto)
    newest = readable.groupBy("paper_id").agg(F.max("processed").alias("processed"))
    return readable.join(newest, ["paper_id", "processed"], "left_semi")


def build_chunks_current(docs: DataFrame, papers: DataFrame, upto: int | None = None) -> DataFrame:
    """The chunk state the search index holds: only each paper's newest readable parse."""
    return build_chunks(current_documents(docs, upto), papers)


def one_per_id(chunks: DataFrame, order: list[str]) -> DataFrame:
    """Keep one chunk per id: the smallest by ``order``."""
    cols = chunks.columns
    return (
        chunks.groupBy("id")
        .agg(F.min_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order])).alias("r"))
        .select(*[F.col("r." + c).alias(c) for c in cols])
    )


def index_chunks(chunks_current: DataFrame) -> DataFrame:
    """Index entries: one chunk per id, the lowest (paper_id, position)."""
    return one_per_id(chunks_current, ["paper_id", "position"])


def last_two_batches(docs: DataFrame) -> tuple[int | None, int | None]:
    """The newest batch stamp and the one before it (two scalar aggregates)."""
    b2 = latest_batch(docs)
    if b2 is None:
        return None, None
    return latest_batch(docs.where(F.col("processed") < b2)), b2


def changed_papers(docs: DataFrame, b1: int | None, b2: int) -> DataFrame:
    """Papers with a readable parse after batch ``b1`` and up to ``b2``: the only ones whose chunks can change."""
    later = F.col("processed") > b1 if b1 is not None else F.lit(True)
    return docs.where(F.col("readable") & later & (F.col("processed") <= b2)).select("paper_id").distinct()


def papers_holding(ids: DataFrame) -> DataFrame:
    """Papers that can have a chunk with one of the ids: an id is the paper id, an underscore and the chunk id."""
    parts = F.split("id", "_")
    cuts = F.when(F.size(parts) > 1, F.sequence(F.lit(1), F.size(parts) - 1))
    return ids.select(
        F.explode(F.transform(cuts, lambda n: F.array_join(F.slice(parts, 1, n), "_"))).alias("paper_id")
    ).distinct()


def chunks_of_two_states(docs: DataFrame, b1: int | None, b2: int) -> DataFrame:
    """Chunks of the documents that are current as of batch ``b1``, as of ``b2`` or both (``was``, ``now``), each cut once."""
    readable = docs.where(F.col("readable") & (F.col("processed") <= b2))
    run = F.col("processed")
    old = F.max(F.when(run <= b1, run)) if b1 is not None else F.lit(None).cast("long")
    newest = readable.groupBy("paper_id").agg(old.alias("old"), F.max(run).alias("new"))
    states = readable.join(newest, "paper_id").withColumns({"was": F.coalesce(run == F.col("old"), F.lit(False)), "now": run == F.col("new")})
    return chunk_rows(text_elements(states.where("was OR now"), "was", "now"), "was", "now")


def chunk_changes_rows(docs: DataFrame, papers: DataFrame, b1: int | None, b2: int) -> DataFrame:
    """Full rows of the chunks that differ between State(b1) and State(b2).

    Only ids that a paper with a readable parse since ``b1`` has or had can
    differ. The chunks of these papers are stored, and those of every other paper
    that shares an id join them: an id stands for its chunk with the lowest
    (paper_id, position), as in the index. Returns ``id``, ``change`` and the
    before and after rows as structs (``before``/``after``).
    """
    checkpoint_root(docs.sparkSession)
    changed = changed_papers(docs, b1, b2).checkpoint()
    own = chunks_of_two_states(docs.join(changed, "paper_id", "left_semi"), b1, b2).checkpoint()
    ids = own.select("id").distinct()
    sharing = papers_holding(ids).join(changed, "paper_id", "left_anti")
    others = chunks_of_two_states(docs.join(sharing, "paper_id", "left_semi"), b1, b2).join(ids, "id", "left_semi")
    chunks = own.unionByName(others).join(paper_metadata(papers), "paper_id", "left")
    row, first = F.struct(*CHUNK_COLUMNS), F.struct("paper_id", "position")
    states = chunks.groupBy("id").agg(
        *[F.min_by(row, F.when(F.col(flag), first)).alias(name) for flag, name in (("was", "before"), ("now", "after"))]
    )
    compared = ["paper_id", "chunk_id", "text", "title", "summary", "authors", "year", "month", "day", "processed"]
    same = F.lit(True)
    for c in compared:
        same = same & F.col("before." + c).eqNullSafe(F.col("after." + c))
    change = (
        F.when(F.col("before").isNull(), F.lit("insert"))
        .when(F.col("after").isNull(), F.lit("delete"))
        .when(~same, F.lit("update"))
    )
    return states.withColumn("change", change).where(F.col("change").isNotNull())


def chunk_changes(changes_rows: DataFrame) -> DataFrame:
    """Project change rows to (id, change, text_before, text_after)."""
    return changes_rows.select(
        "id", "change", F.col("before.text").alias("text_before"), F.col("after.text").alias("text_after")
    )
