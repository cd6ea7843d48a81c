"""Secret scanning with a ledger of scanned contents.

Every version of every file is addressed by the hash of its text. The ledger, a
Parquet table that only grows, says which rules have read which contents, so a
run scans each new content once and each old content only with new or changed
rules. Findings are then joined back to every path that holds the content.

Positions count code points. A null text is read as empty.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from corpuskit.llm.staging import join_sized, row_key, written


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int
    least: int
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule(
        "assign",
        r"""((?i)password|passwd|secret|token|api_?key)(?-i)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2, 6,
    ),
    Rule("access", "AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", "[0-9a-f]{24,}", 0, 24),
)

_SPAN = "struct<kind:string,start:bigint,end:bigint>"


def rule_spans(text: Column, rule: Rule) -> Column:
    """Spans of a rule's matches, named by the rule's key: the lengths of matches and of the gaps between them give the positions."""
    pattern = F.lit(rule.pattern)
    hits = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.char_length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.char_length).alias("size"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.char_length).alias("value"),
    )
    none = F.lit(None).cast(f"array<{_SPAN}>")

    def step(state: Column, hit: Column) -> Column:
        start = state["at"] + hit["gap"]
        end = start + F.coalesce(hit["size"], F.lit(0))
        span = F.struct(F.lit(rule.key).alias("kind"), start.alias("start"), end.alias("end"))
        found = F.when(hit["value"] >= rule.least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), found.alias("spans"))

    begin = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans"))
    found = F.aggregate(hits, begin, step, lambda state: state["spans"])
    return F.coalesce(F.when(text.rlike(rule.pattern), found).otherwise(none), F.array().cast(f"array<{_SPAN}>"))


def content_address(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


def _ledger(files: DataFrame, path: str) -> DataFrame:
    spark = files.sparkSession
    schema = f"blob binary, rules array<string>, spans array<{_SPAN}>"
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def scan_into_ledger(files: DataFrame, ledger_path: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what the ledger at ``ledger_path`` has not seen of ``files`` (doc_id, text) and append it.

    Returns the addresses of all files (``doc_id``, ``row``, ``blob``).
    """
    addressed = written(files.select("doc_id", row_key().alias("row"), content_address(F.col("text")).alias("blob")),
                        "content-addresses")
    seen = _ledger(files, ledger_path).groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("seen"))
    wanted = F.array(*[F.lit(r.key) for r in rules])
    due = (
        addressed.groupBy("blob").agg(F.min("row").alias("row")).join(seen, "blob", "left")
        .withColumn("due", F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>"))))
        .where(F.size("due") > 0).select("row", "due")
    )
    texts = files.select(row_key().alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    unseen = join_sized(texts, written(due, "unseen-contents"), "row", "inner")
    spans = F.concat(*[
        F.when(F.array_contains("due", r.key), rule_spans(F.col("text"), r)).otherwise(F.array().cast(f"array<{_SPAN}>"))
        for r in rules
    ])
    unseen.select(content_address(F.col("text")).alias("blob"), F.col("due").alias("rules"), spans.alias("spans")).write.mode("append").parquet(ledger_path)
    return addressed


def find_secrets(files: DataFrame, ledger_path: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every file with its secrets (``spans``, by start, then by the order of ``rules``), scanning only what is new.

    Findings of earlier versions of a rule stay in the ledger and are not returned.
    """
    addressed = scan_into_ledger(files, ledger_path, rules)
    current, names = (F.array(*[F.lit(x) for x in own]) for own in ([r.key for r in rules], [r.kind for r in rules]))
    kinds = (
        _ledger(files, ledger_path).where(F.size("spans") > 0)
        .groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("spans"))).alias("spans"))
    )
    ranked = F.transform(
        F.col("spans"), lambda s: F.struct(s["start"].alias("start"), F.array_position(current, s["kind"]).alias("rank"),
                                           s["end"].alias("end"), F.get(names, F.array_position(current, s["kind"]) - 1).alias("kind"))
    )
    sorted_spans = F.array_sort(F.filter(ranked, lambda s: s["rank"] > 0))
    found = written(kinds.select("blob", sorted_spans.alias("spans")), "secret-findings")
    size = "array<struct<start:bigint,rank:bigint,end:bigint,kind:string>>"
    return join_sized(addressed, found, "blob", "left").select(
        "doc_id", "blob", F.coalesce("spans", F.array().cast(size)).alias("spans")
    )
