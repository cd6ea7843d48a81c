"""Predictions and scores on small made-up questions and answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from corpuskit.operators import evaluation as ev


def test_refused_calls_are_repeated(spark):
    """One question is answered at the third try, the other is refused each time."""
    calls = {}

    def predictor(question, passage):
        calls[question] = calls.get(question, 0) + 1
        if question == "never" or calls[question] < 3:
            raise ev.RateLimited("try later")
        return f"{passage} after {calls[question]}"

    rows = spark.createDataFrame([(1, "soon", "answer"), (2, "never", None)], "line_no long, question string, passage string")
    got = {r.question: (r.answer, r.error) for r in ev.batch_predict(rows.coalesce(1), predictor, 3, 0.0).collect()}
    assert got == {"soon": ("answer after 3", None), "never": (None, "rate limited: try later")}


def test_quoted_sentence():
    assert ev.quote_passage("How do chunks overlap?", "Papers are long. Chunks overlap by a line. End.") == "Chunks overlap by a line."
    assert ev.quote_passage("?", None) is None


def test_rubric_scores_the_answer_not_the_question(spark):
    rows = spark.createDataFrame(
        [("bad", "Post on 2601.00001 with #tags", "no idea"), ("good", "Post", "See 2601.00001 #papers"), ("none", "Post", None)],
        "row_id string, question string, answer string",
    )
    fields = {"inputs": F.col("question"), "outputs": F.col("answer")}
    got = {r.row_id: r.score for r in ev.judge_rubric(rows, "{{ inputs }}: {{ outputs }}", fields).collect()}
    assert got == {"bad": 2, "good": 5, "none": None}


def test_every_scorer_rates_every_row(spark):
    rows = spark.createDataFrame([("a", "Did you know? Short."), ("b", None)], "row_id string, answer string")
    got = {(r.row_id, r.name): (r.value, r.error) for r in ev.evaluation_assessments(rows, "run").collect()}
    names = {"word_count_check", "post_format_check", *ev.GUIDELINES}
    assert {n for i, n in got if i == "a"} == names == {n for i, n in got if i == "b"}
    assert got["a", "word_count_check"] == ("true", None) and got["a", "post_format_check"] == ("false", None)
    assert all(got["b", n] == (None, "no answer") for n in names)
