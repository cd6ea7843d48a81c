"""Grounding of answers and search quality against plain Python statements of their rules."""

from __future__ import annotations

import math
import re

import pytest

from corpuskit.operators import citations, search_quality

CITED = re.compile(r"(?<![0-9])[0-9]{4}\.[0-9]{4,7}(?![0-9])(?:v[0-9]+)?")


def _matches(citation: str, paper_id: str | None) -> bool:
    return paper_id == citation or ("v" not in citation and re.fullmatch(re.escape(citation) + "v[0-9]+", paper_id or "") is not None)


def _rows(table) -> dict:
    rows = table.collect()
    found = {(r.request_id, r.citation): (r.n_tokens, r.n_backed, r.support, r.best_id) for r in rows}
    assert len(found) == len(rows)
    return found


def _same(got: dict, want: dict) -> None:
    assert got.keys() == want.keys()
    for key, (n, backed, support, best) in want.items():
        assert got[key][:2] == (n, backed) and got[key][3] == best
        assert support == got[key][2] if support is None else abs(support - got[key][2]) < 1e-9


def test_grounding_does_not_send_the_words_of_a_chunk_with_each_answer(spark, capsys):
    # An invented paper and answer.
    chunks = spark.createDataFrame([("a", "2601.00001v1", "nets", "", "")], "id string, paper_id string, text string, title string, summary string")
    answers = spark.createDataFrame([("r", "nets 2601.00001")], "request_id string, answer string")
    names = "spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"
    for name in names:
        spark.conf.set(name, "-1")
    try:
        citations.answer_grounding(answers, chunks).explain()
    finally:
        for name in names:
            spark.conf.unset(name)
    plan = capsys.readouterr().out
    assert "hashpartitioning(plain#" in plan and "hashpartitioning(id#" not in plan


def test_search_quality_counts_the_first_relevant_hit(spark):
    # Invented questions and hits.
    relevant = spark.createDataFrame([("q1", "a"), ("q1", "b"), ("q2", "c")], "question string, id string")
    requests = search_quality.quality_requests(relevant).checkpoint()
    number = {(r.query_text, r.query_type): r.query_id for r in requests.collect()}
    assert len(set(number.values())) == 6
    hits = [("q1", "ann", 2, "b"), ("q1", "ann", 4, "a"), ("q1", "ann", 1, "c"), ("q2", "ann", 20, "c"), ("q2", "hybrid", 1, "c")]
    table = spark.createDataFrame([(number[q, m], rank, i) for q, m, rank, i in hits], "query_id long, rank int, id string")
    got = {r.query_type: tuple(r)[1:] for r in search_quality.search_quality(requests, table, relevant).collect()}
    assert got == {"ann": (2, 0.5, 1.0, (1 / 2 + 1 / 20) / 2), "full_text": (2, 0.0, 0.0, 0.0), "hybrid": (2, 0.5, 0.5, 0.5)}
    none = search_quality.search_quality(requests.where("false"), table, relevant)
    assert {tuple(r) for r in none.collect()} == {(m, 0, None, None, None) for m in search_quality.MODES}
