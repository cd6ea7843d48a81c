"""Evaluation of the agent: questions, scorers, judges, run metrics and judge/human agreement.

Assessments stored twice are equal in ``assessment_id`` and count once.
Scores are read into numbers by one rule (:func:`numeric_value`) so that
code, judge and human scores compare on the same scale.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuskit.functions import jsonpaths, text
from corpuskit.operators import serving

WORD = re.compile(r"\w+")
SENTENCE_END = re.compile(r"(?<=[.!?])\s+")
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def distinct_assessments(assessments: DataFrame) -> DataFrame:
    return assessments.dropDuplicates(["assessment_id"])


def numeric_value(value: str = "value", error: str = "error") -> Column:
    """1 for true/yes/pass, 0 for false/no/fail, a decimal number as itself; null otherwise or on error."""
    v = F.lower(F.trim(F.col(value)))
    num = (
        F.when(v.isin("true", "yes", "pass"), F.lit(1.0))
        .when(v.isin("false", "no", "fail"), F.lit(0.0))
        .when(v.rlike(DECIMAL), v.cast("double"))
    )
    return F.when(F.col(error).isNull(), num)


def read_eval_questions(lines: DataFrame) -> DataFrame:
    """One question per non-blank line, stripped of outer Unicode white space; repeats stay."""
    return lines.select("line_no", "source_file", text.strip_ws("line").alias("question")).where(F.col("question") != "")


def aggregate_metrics(assessments: DataFrame) -> DataFrame:
    """Per evaluation run and scorer: rows, failed rows, numeric rows and the mean numeric value."""
    scored = assessments.where(F.col("run_id").isNotNull()).withColumn("x", numeric_value())
    return scored.groupBy("run_id", "name").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("error").isNotNull() | F.col("value").isNull()).alias("n_error"),
        F.count("x").alias("n_numeric"),
        F.avg("x").alias("mean_value"),
    )


def traces_with_both_feedback(traces: DataFrame, assessments: DataFrame, name: str = "relevance") -> DataFrame:
    """Traces with at least one judge and one human assessment under ``name``."""
    both = (
        assessments.where(F.col("name") == name)
        .groupBy("trace_id")
        .agg(
            F.bool_or(F.col("source_type") == "LLM_JUDGE").alias("j"),
            F.bool_or(F.col("source_type") == "HUMAN").alias("h"),
        )
        .where("j AND h")
    )
    return traces.select("trace_id").join(both, "trace_id", "left_semi")


def judge_human_pairs(assessments: DataFrame, name: str = "relevance") -> DataFrame:
    """Per trace scored by both: the latest numeric judge score and human score, rounded to integers."""
    scored = assessments.where(F.col("name") == name).withColumn("x", numeric_value()).where(F.col("x").isNotNull())
    per = scored.groupBy("trace_id").agg(
        F.max_by(F.when(F.col("source_type") == "LLM_JUDGE", F.col("x")),
                 F.when(F.col("source_type") == "LLM_JUDGE", F.struct("created_ts", "assessment_id"))).alias("judge"),
        F.max_by(F.when(F.col("source_type") == "HUMAN", F.col("x")),
                 F.when(F.col("source_type") == "HUMAN", F.struct("created_ts", "assessment_id"))).alias("human"),
    )
    return per.where(F.col("judge").isNotNull() & F.col("human").isNotNull()).select(
        "trace_id", F.round("judge").cast("int").alias("judge_score"), F.round("human").cast("int").alias("human_score")
    )


def rated_questions(
    log: DataFrame, traces: DataFrame, assessments: DataFrame, known: DataFrame, name: str = "relevance"
) -> DataFrame:
    """Each question with an answer that a person has scored: its best answer and the number of scored ones.

    A trace's score is its latest numeric human one. Equal scores go to the latest
    request, then to the smallest request id. Questions are compared without outer
    white space; ``in_eval_set`` tells whether ``known`` holds the question already.
    """
    human = assessments.where((F.col("name") == name) & (F.col("source_type") == "HUMAN")).withColumn("x", numeric_value())
    scores = human.where(F.col("x").isNotNull()).groupBy("trace_id").agg(
        F.round(F.max_by("x", F.struct("created_ts", "assessment_id"))).cast("int").alias("score")
    )
    rated = traces.select("trace_id", "request_id").distinct().join(scores, "trace_id").select("request_id", "score")
    # Only rated requests go on to the removal of copies and the reading of their JSON.
    requests = serving.distinct_requests(
        log.select("request_id", "request_ts", "request", "response").join(rated, "request_id", "left_semi")
    )
    answers = requests.select(
        "request_id", "request_ts", text.strip_ws(jsonpaths.last_user_question("request")).alias("question"),
        jsonpaths.answer_text("response").alias("answer"),
    ).where((F.col("question") != "") & F.col("answer").isNotNull())
    best_first = F.struct(-F.col("score"), -F.unix_micros("request_ts"), F.col("request_id"))
    best = answers.join(rated, "request_id").groupBy("question").agg(
        F.min_by(F.struct("answer", "score", "request_id"), best_first).alias("best"), F.count(F.lit(1)).alias("n_rated")
    )
    known = known.select("question", F.lit(True).alias("known")).distinct()
    return best.join(known, "question", "left").select(
        "question", F.col("best.answer").alias("best_answer"), "best.score", "best.request_id", "n_rated",
        F.coalesce("known", F.lit(False)).alias("in_eval_set"),
    )


def judge_human_agreement(pairs: DataFrame) -> DataFrame:
    """Confusion counts of judge score against human score."""
    return pairs.groupBy("judge_score", "human_score").agg(F.count(F.lit(1)).alias("n"))


def judge_kappa(pairs: DataFrame) -> DataFrame:
    """Observed agreement, chance agreement and Cohen's kappa of judge against human scores.

    A per-score table (judge count, human count, agreements) is reduced by
    one global aggregate; no pair table is ever brought together in one task.
    """
    sides = F.array(
        F.struct(F.col("judge_score").alias("s"), F.lit(1).alias("j"), F.lit(0).alias("h"),
                 (F.col("judge_score") == F.col("human_score")).cast("int").alias("a")),
        F.struct(F.col("human_score").alias("s"), F.lit(0).alias("j"), F.lit(1).alias("h"), F.lit(0).alias("a")),
    )
    per_score = pairs.select(F.inline(sides)).groupBy("s").agg(
        F.sum("j").alias("nj"), F.sum("h").alias("nh"), F.sum("a").alias("na")
    )
    totals = per_score.agg(
        F.coalesce(F.sum("nj"), F.lit(0)).cast("long").alias("n_traces"),
        F.sum("na").alias("agree"),
        F.sum(F.col("nj") * F.col("nh")).alias("pp"),
    )
    p_obs = F.when(F.col("n_traces") > 0, F.col("agree") / F.col("n_traces"))
    p_exp = F.when(F.col("n_traces") > 0, F.col("pp") / (F.col("n_traces") * F.col("n_traces")))
    return totals.select("n_traces", p_obs.alias("p_observed"), p_exp.alias("p_expected")).select(
        "n_traces", "p_observed", "p_expected",
        F.when(F.col("p_expected") != 1, (F.col("p_observed") - F.col("p_expected")) / (1 - F.col("p_expected"))).alias("kappa"),
    )


def judge_calibration(pairs: DataFrame) -> DataFrame:
    """Mean human score of the traces given each judge score."""
    return pairs.groupBy("judge_score").agg(F.count(F.lit(1)).alias("n"), F.avg("human_score").alias("mean_human"))


def judge_trace_ratings(assessments: DataFrame, name: str = "trace_quality") -> DataFrame:
    """The latest successful judge verdict per trace, trimmed and lower-cased."""
    ok = assessments.where(
        (F.col("name") == name) & (F.col("source_type") == "LLM_JUDGE") & F.col("value").isNotNull() & F.col("error").isNull()
    )
    return ok.groupBy("trace_id").agg(
        F.lower(F.trim(F.max_by("value", F.struct("created_ts", "assessment_id")))).alias("judge_rating")
    )


def trace_rating_vs_judge(ratings: DataFrame, judge: DataFrame) -> DataFrame:
    """Counts per (rule rating, judge rating) over traces that have both."""
    return (
        ratings.select("trace_id", F.col("rating").alias("rule_rating"))
        .join(judge, "trace_id")
        .groupBy("rule_rating", "judge_rating")
        .agg(F.count(F.lit(1)).alias("n"))
    )


# Rule guideline sets: patterns an answer must contain and must not contain (case-insensitive).
GUIDELINES = {
    "polite_tone": {
        "required": [],
        "forbidden": [r"\bstupid\b", r"\bidiot\b", r"\bshut up\b", r"\bdumb\b", r"\bwhatever\b"],
    },
    "hook_in_post": {
        "required": [r"^\W*\S[^.!?\n]*[?!]|^\W*(did you know|imagine|what if|new paper|ever wondered)"],
        "forbidden": [],
    },
    "escalation_handling": {
        "required": [],
        "forbidden": [r"\bi cannot help\b", r"\bnot my problem\b"],
    },
}


def rule_guideline(col: Column, rules: dict[str, list[str]]) -> Column:
    """True when every required pattern matches and no forbidden pattern does."""
    ok = F.lit(True)
    for p in rules.get("required", []):
        ok = ok & col.rlike("(?i)" + p)
    for p in rules.get("forbidden", []):
        ok = ok & ~col.rlike("(?i)" + p)
    return ok


def judge_guidelines(answers: DataFrame, guidelines: dict | None = None, judge: Callable | None = None) -> DataFrame:
    """Pass or fail per answer and guideline set, as long-format LLM_JUDGE-shaped assessments.

    Without ``judge`` the rule sets decide, as column predicates. A ``judge``
    is a function from a pandas frame ``(request_id, name, answer)`` to the
    same frame with ``value`` (bool) and ``error`` (str) columns; it runs in
    ``mapInPandas`` so the calls spread over the cluster.
    """
    guidelines = guidelines or GUIDELINES
    if judge is None:
        pairs = F.array(*[F.struct(F.lit(n).alias("name"), rule_guideline(F.col("answer"), r).alias("value")) for n, r in guidelines.items()])
        return answers.select("request_id", F.inline(pairs)).select(
            "request_id", "name", "value", F.lit(None).cast("string").alias("error")
        )
    names = F.array(*[F.lit(n) for n in guidelines])
    rows = answers.select("request_id", F.explode(names).alias("name"), "answer")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield judge(b)[["request_id", "name", "value", "error"]]

    return rows.mapInPandas(run, "request_id string, name string, value boolean, error string")


# Rule rubric: ordered (pattern, score) pairs; the first matching pattern gives the score.
RELEVANCE_RUBRIC = [
    (r"\b[0-9]{4}\.[0-9]{4,7}(v[0-9]+)?\b.*#\w", 5),
    (r"\b[0-9]{4}\.[0-9]{4,7}(v[0-9]+)?\b", 4),
    (r"#\w", 3),
    (r"\S", 2),
]


def fill_template(template: str, fields: dict[str, Column]) -> Column:
    """Fill ``{{ name }}`` slots of a prompt template with column values."""
    parts: list[Column] = []
    rest = template
    while "{{" in rest:
        head, tail = rest.split("{{", 1)
        key, rest = tail.split("}}", 1)
        parts.append(F.lit(head))
        parts.append(F.coalesce(fields[key.strip()].cast("string"), F.lit("")))
    parts.append(F.lit(rest))
    return F.concat(*parts)


def judge_rubric(
    rows: DataFrame,
    template: str,
    fields: dict[str, Column],
    rubric: list[tuple[str, int]] | None = None,
    judge: Callable | None = None,
    low: int = 1,
    high: int = 5,
    scored: str = "outputs",
) -> DataFrame:
    """Fill the template per row and score it; out-of-range or unreadable scores give null with an error.

    Without ``judge`` the ordered rubric patterns score the field named
    ``scored``, by default the answer; with one, ``judge`` maps a pandas frame ``(row_id, prompt)`` to
    ``(row_id, raw)`` text scores in ``mapInPandas``.
    """
    prompts = rows.select(F.col("row_id"), fill_template(template, fields).alias("prompt"), fields[scored].alias("scored"))
    if judge is None:
        score = F.lit(None).cast("string")
        for pattern, value in reversed(rubric or RELEVANCE_RUBRIC):
            score = F.when(F.col("scored").rlike("(?is)" + pattern), F.lit(str(value))).otherwise(score)
        raw = prompts.select("row_id", "prompt", score.alias("raw"))
    else:
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for b in batches:
                out = judge(b[["row_id", "prompt"]])
                yield b.merge(out, on="row_id")[["row_id", "prompt", "raw"]]

        raw = prompts.drop("scored").mapInPandas(run, "row_id string, prompt string, raw string")
    value = F.expr("try_cast(raw AS double)")
    ok = value.isNotNull() & (value >= low) & (value <= high) & (value == F.floor(value))
    return raw.select(
        "row_id", "prompt",
        F.when(ok, value.cast("int")).alias("score"),
        F.when(~ok | value.isNull(), F.concat(F.lit("unreadable score: "), F.coalesce(F.col("raw"), F.lit("null")))).alias("error"),
    )


class RateLimited(Exception):
    """Raised by a predictor when the model endpoint refuses a call for now (HTTP 429)."""


def predict_with_retry(predictor: Callable[[str, str | None], str | None], question: str, passage: str | None,
                       attempts: int = 5, base_delay: float = 1.0) -> str | None:
    """Call ``predictor``; calls refused for now are repeated, each after twice the wait of the one before."""
    for attempt in range(attempts - 1):
        try:
            return predictor(question, passage)
        except RateLimited:
            time.sleep(base_delay * 2**attempt)
    return predictor(question, passage)


def quote_passage(question: str, passage: str | None) -> str | None:
    """The sentence of the passage that shares most words with the question; the first of equals."""
    asked = set(WORD.findall(question.lower()))
    sentences = SENTENCE_END.split(passage or "")
    return max(sentences, key=lambda s: len(asked & set(WORD.findall(s.lower())))) or None


def batch_predict(questions: DataFrame, predictor: Callable[[str, str | None], str | None] = quote_passage,
                  attempts: int = 5, base_delay: float = 1.0) -> DataFrame:
    """One answer per ``question`` and the ``passage`` found for it, predicted on the executors.

    A call that is still refused after the last attempt gives a null answer and an
    ``error``, so that it costs no other answer.
    """

    def answer(question: str, passage: str | None) -> tuple[str | None, str | None]:
        try:
            return predict_with_retry(predictor, question, passage, attempts, base_delay), None
        except RateLimited as refused:
            return None, f"rate limited: {refused}"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            made = [answer(q, p) for q, p in zip(b["question"], b["passage"], strict=True)]
            yield b[["line_no", "question"]].assign(answer=[a for a, _ in made], error=[e for _, e in made])

    rows = questions.select("line_no", "question", "passage")
    return rows.mapInPandas(run, "line_no bigint, question string, answer string, error string")


def align_judge(pairs: DataFrame) -> DataFrame:
    """Re-map each judge score to the human score it most often meets, and report agreement before and after.

    This tunes the judge's scale against human feedback: the confusion counts
    are aggregated once, the best human score per judge score is picked with
    ``max_by`` (ties: the smaller score), and the gain is measured on the same pairs.
    """
    conf = pairs.groupBy("judge_score", "human_score").agg(F.count(F.lit(1)).alias("n"))
    best = conf.groupBy("judge_score").agg(
        F.max_by("human_score", F.struct(F.col("n"), -F.col("human_score"))).alias("aligned_score"),
        F.sum("n").alias("n"),
        F.sum(F.when(F.col("judge_score") == F.col("human_score"), F.col("n")).otherwise(0)).alias("agree_before"),
        F.max("n").alias("agree_after"),
    )
    return best.select(
        "judge_score", "aligned_score", "n",
        (F.col("agree_before") / F.col("n")).alias("agreement_before"),
        (F.col("agree_after") / F.col("n")).alias("agreement_after"),
    )


def evaluation_assessments(rows: DataFrame, run_id: str) -> DataFrame:
    """Every code scorer and rule judge on every ``(row_id, answer)`` row, as long-format assessments.

    A row without an answer gets an error from each scorer, not a score.
    """
    answers = rows.withColumnRenamed("row_id", "request_id")
    code = serving.code_scorer_assessments(answers).withColumn("value", F.col("value").cast("string"))
    judged = judge_guidelines(answers).select(
        "request_id", "name", F.lit("LLM_JUDGE").alias("source_type"),
        F.when(F.col("value"), "yes").when(~F.col("value"), "no").alias("value"),
    )
    return code.unionByName(judged).select(
        F.lit(run_id).alias("run_id"), F.col("request_id").alias("row_id"), "name", "source_type", "value",
        F.when(F.col("value").isNull(), "no answer").alias("error"),
    )
