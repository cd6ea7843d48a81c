"""Paper ids cited in served answers: whether the papers are stored, and how far their text backs the answer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuskit.functions import text

#: A paper id, with the version where one follows.
CITATION = r"(?<![0-9])[0-9]{4}\.[0-9]{4,7}(?![0-9])(?:v[0-9]+)?"


def _plain(paper_id: str) -> Column:
    """A paper id without its version."""
    return F.regexp_replace(paper_id, "v[0-9]+$", "")


def _citable(rows: DataFrame, *columns: str) -> DataFrame:
    """Rows of papers once for each id that a paper can be cited by: with its version and without."""
    named = F.explode(F.array_distinct(F.array("paper_id", _plain("paper_id")))).alias("citation")
    return rows.where(F.col("paper_id").rlike(f"^{CITATION}$")).select(named, *columns)


def citable_papers(papers: DataFrame) -> DataFrame:
    """When a paper was first stored under each id it can be cited by."""
    return _citable(papers, "ingest_ts").groupBy("citation").agg(F.min("ingest_ts").alias("first_stored"))


def citations_in(answer: Column | str) -> Column:
    """The distinct citations of an answer; null has none."""
    return F.array_distinct(F.regexp_extract_all(answer, F.lit(CITATION), 0))


def cited_chunks(answers: DataFrame, chunks: DataFrame, key: str) -> DataFrame:
    """Every chunk (``id``) of the papers that an answer cites, with the answer's ``key`` and the ``citation``."""
    cited = answers.select(key, F.explode(citations_in("answer")).alias("citation"))
    return cited.join(_citable(chunks, "id"), "citation").select(key, "citation", "id")


def answer_grounding(answers: DataFrame, chunks: DataFrame) -> DataFrame:
    """How much of each answer the papers it cites hold, one row per ``request_id`` and citation of an indexed paper.

    Words are weighted by their rarity among all ``chunks``, as in keyword search. ``support`` is the weight of the
    answer's distinct words that occur in the text, title or summary of any chunk of the cited paper, as a share of
    the weight of all of them; it is null for an answer of nothing but citations. ``best_id`` is the chunk that backs
    most (the smallest id of equals), null if none backs a word. ``chunks`` is read several times: pass a stored table.

    The words of a paper's chunks are brought together once, and meet each answer that cites it in one row.
    """
    spoken = F.array_distinct(text.tokens(F.regexp_replace("answer", CITATION, " ")))
    said = answers.where(F.size(citations_in("answer")) > 0).select("request_id", spoken.alias("words"))
    n_chunks = chunks.count()
    holders = chunks.select(F.explode(F.array_distinct(text.tokens("text"))).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    words = said.select(F.explode("words").alias("word")).distinct().join(holders, "word", "left")
    df = F.coalesce("df", F.lit(0))
    weights = words.select("word", F.log(1 + (n_chunks - df + 0.5) / (df + 0.5)).alias("weight"))

    weighted = said.select("request_id", F.explode("words").alias("word")).join(weights, "word").groupBy("request_id").agg(
        F.map_from_entries(F.collect_set(F.struct("word", "weight"))).alias("weights")
    )
    cited = answers.select("request_id", F.explode(citations_in("answer")).alias("citation")).withColumn("plain", _plain("citation"))
    whole = F.array_distinct(F.concat(*[text.tokens(c) for c in ("text", "title", "summary")]))
    papers = chunks.where(F.col("paper_id").rlike(f"^{CITATION}$")).withColumn("plain", _plain("paper_id"))
    papers = papers.join(cited.select("plain").distinct(), "plain", "left_semi").groupBy("plain").agg(
        F.collect_list(F.struct("id", "paper_id", whole.alias("held"))).alias("chunks")
    )

    def weight_of(words: Column) -> Column:
        return F.aggregate(words, F.lit(0.0), lambda total, word: total + F.col("weights")[word])

    matching = F.filter("chunks", lambda c: F.col("citation").isin(F.col("plain"), c["paper_id"]))
    none = F.create_map().cast("map<string,double>")
    met = cited.join(weighted, "request_id", "left").join(papers, "plain").select(
        "request_id", "citation", F.coalesce("weights", none).alias("weights"), matching.alias("chunks")
    ).where(F.size("chunks") > 0).withColumn("words", F.map_keys("weights"))
    backing = F.transform("chunks", lambda c: F.struct(c["id"].alias("id"), F.array_intersect("words", c["held"]).alias("words")))
    found = met.select("request_id", "citation", "weights", "words", F.filter(backing, lambda c: F.size(c["words"]) > 0).alias("backing"))
    found = found.withColumn("backed", F.array_distinct(F.flatten("backing.words")))
    best = F.array_min(F.transform("backing", lambda c: F.struct((-F.round(weight_of(c["words"]), 6)).alias("less"), c["id"].alias("id"))))
    return found.select(
        "request_id", "citation", F.size("words").cast("long").alias("n_tokens"), F.size("backed").cast("long").alias("n_backed"),
        F.when(F.size("words") > 0, weight_of(F.col("backed")) / weight_of(F.col("words"))).alias("support"), best["id"].alias("best_id"),
    )


def answer_citations(answers: DataFrame, papers: DataFrame) -> DataFrame:
    """Each distinct citation of an answer, its mentions, and whether the paper was ``known``, came ``later`` or is ``unknown``.

    ``answers`` has ``request_id``, ``request_ts`` and ``answer``.
    """
    cited = answers.select("request_id", "request_ts", F.explode(F.regexp_extract_all("answer", F.lit(CITATION), 0)).alias("citation"))
    counted = cited.groupBy("request_id", "request_ts", "citation").agg(F.count(F.lit(1)).alias("n_mentions"))
    status = F.when(F.col("first_stored").isNull(), "unknown").when(F.col("first_stored") <= F.col("request_ts"), "known").otherwise("later")
    return counted.join(citable_papers(papers), "citation", "left").select("request_id", "citation", "n_mentions", status.alias("status"))
