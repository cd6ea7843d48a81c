"""Visits, operation trees, citations and release metrics on small made-up logs."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta

from corpuskit.operators import citations, releases, span_times, span_trees, visits
from corpuskit.plans import agent_logs

from .conftest import data_dir

START = datetime(2026, 3, 1, 23, 10)


def test_visits_of_a_busy_session(spark):
    """One session asks all day and night; exact half hours end a visit, a second less does not."""
    rng = random.Random(1)
    times, at = [], START
    for _ in range(3000):
        at += timedelta(minutes=rng.choice([0, 1, 5, 30, 45]), seconds=rng.choice([0, 0, -1]) if at > START else 0)
        times.append(at)
    times.sort()
    want, last = [], None
    for t in times:
        if last is None or t - last >= timedelta(minutes=30):
            want.append([t, t, 0])
        want[-1][1:] = t, want[-1][2] + 1
        last = t
    rows = [(f"r{i}", "busy", t, i % 2 == 0) for i, t in enumerate(times)] + [("x", "quiet", START, False)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "request_id string, session_id string, request_ts timestamp, asked boolean").repartition(5)
    got = visits.session_visits(table).orderBy("visit").collect()
    assert [[r.start_ts, r.end_ts, r.n_requests] for r in got if r.session_id == "busy"] == want
    assert [r.visit for r in got if r.session_id == "busy"] == list(range(1, len(want) + 1))
    assert sum(r.n_questions for r in got) == 1500
    assert visits.session_visits(table.where("false")).isEmpty()


def test_tree_shapes(spark):
    deep = [("deep", f"d{i}", f"d{i - 1}" if i else None) for i in range(150)]
    wide = [("wide", "w", None), *(("wide", f"w{i}", "w") for i in range(500))]
    loop = [("loop", "a", "b"), ("loop", "b", "a"), ("loop", "c", "b"), ("loop", "d", "c"), ("loop", "e", None), ("self", "s", "s")]
    lost = [("lost", "x", "never exported"), ("lost", "y", "x"), ("lost", "z", "d3")]
    table = spark.createDataFrame([*deep, *wide, *loop, *lost], "trace_id string, span_id string, parent_span_id string")
    got = {r.trace_id: tuple(r)[1:] for r in span_trees.span_tree_depth(table).collect()}
    assert got == {"deep": (150, 1, 150, 1, 0), "wide": (501, 1, 2, 500, 0), "loop": (5, 1, 1, 2, 4), "self": (1, 0, 0, 1, 1),
                   "lost": (3, 2, 2, 1, 0)}


def test_own_time_of_operations(spark):
    """Children that overlap, outlast or precede their parent, span many seconds, never end, or name themselves."""
    rng = random.Random(2)
    runs = {"root": (None, "root", 1000, 61_000), "self": ("self", "self", 0, 50), "a": ("b", "a", 0, 100), "b": ("a", "b", 50, 200),
            "open": ("root", "open", 1000, None), "back": ("root", "back", 60_000, 2000), "instant": ("root", "instant", 5000, 5000)}
    for i in range(400):
        begin = rng.randrange(0, 70_000, 50)
        runs[f"c{i}"] = ("root", "call", begin, begin + rng.choice([1, 10, 30, 2500 if i % 40 == 0 else 5]))
    rows = [("t", i, parent, name, *(None if ms is None else START + timedelta(milliseconds=ms) for ms in (a, b))) for i, (parent, name, a, b) in runs.items()]
    rows.append(("other", "x", "root", "other", START, START + timedelta(seconds=90)))
    table = spark.createDataFrame(rows, "trace_id string, span_id string, parent_span_id string, name string, start_ts timestamp, end_ts timestamp")
    own, total = Counter(), Counter()
    for i, (_, name, a, b) in runs.items():
        if b is not None and b >= a:
            inside = {ms for j, (parent, _, c, d) in runs.items() if parent == i != j and d is not None for ms in range(c, d)}
            own[name] += len(set(range(a, b)) - inside)
            total[name] += b - a
    own["other"] = total["other"] = 90_000
    got = {r.name: r for r in span_times.time_by_name(table.repartition(4)).collect()}
    assert {n: r.own_ms for n, r in got.items()} == {n: own[n] for n in total}
    assert {n: r.total_ms for n, r in got.items()} == dict(total)
    assert abs(sum(r.own_share for r in got.values()) - 1) < 1e-9 and got["call"].n_spans == 400
    assert span_times.time_by_name(table.where("false")).isEmpty()
    assert span_times.time_by_name(table.where("span_id = 'instant'")).first().own_share is None


def test_citations_with_and_without_version(spark):
    # Invented answers and paper ids.
    papers = spark.createDataFrame(
        [("2601.00001v1", START + timedelta(days=2)), ("2601.00001v2", START - timedelta(days=1)), ("2601.00002", START + timedelta(days=1))],
        "paper_id string, ingest_ts timestamp")
    text = "2601.00001 and 2601.00001v1, 2601.00001v2. 2601.00001! 2601.00002 2601.00002v1 12601.00001 2601.12345678 2601.00003v"
    answers = spark.createDataFrame([("r", START, text), ("none", START, None)], "request_id string, request_ts timestamp, answer string")
    got = {r.citation: (r.n_mentions, r.status) for r in citations.answer_citations(answers, papers).collect()}
    assert got == {"2601.00001": (2, "known"), "2601.00001v1": (1, "later"), "2601.00001v2": (1, "known"), "2601.00002": (1, "later"),
                   "2601.00002v1": (1, "unknown"), "2601.00003": (1, "unknown")}


def test_versions_are_compared_in_order(spark):
    columns = ", ".join(f"{m} double" for m in releases.METRICS)
    rows = [("e", "2", "b", START, 4, 0.5, 10.0, None, 3.0), ("e", "10", "a", START - timedelta(days=1), 2, 0.25, 30.0, 0.5, 4.0),
            ("e", "3", "c", START + timedelta(days=1), 0, None, None, None, None), ("f", "1", None, START, 1, 0.0, 1.0, 1.0, None)]
    table = spark.createDataFrame(rows, f"endpoint_name string, model_version string, git_sha string, deployed_ts timestamp, n_requests long, {columns}")
    got = {(r.endpoint_name, r.model_version): r for r in releases.release_report(table).collect()}
    assert {k: r.previous_version for k, r in got.items()} == {("e", "10"): None, ("e", "2"): "10", ("e", "3"): "2", ("f", "1"): None}
    second = got["e", "2"]
    assert (second.error_rate_change, second.mean_ms_change, second.format_rate_change, second.mean_relevance_change) == (0.25, -20.0, None, -1.0)
    assert got["e", "3"].error_rate_change is None and got["e", "10"].error_rate_change is None


def test_release_history_keeps_every_run(spark, tmp_path):
    root = data_dir("sf0.01")
    log = {r.request_id: r for r in spark.read.parquet(f"{root}/inference_log.parquet").select(
        "request_id", "endpoint_name", "model_version", "status_code", "execution_ms").collect()}
    count = Counter((r.endpoint_name, r.model_version) for r in log.values())
    errors = Counter((r.endpoint_name, r.model_version) for r in log.values() if r.status_code != 200)
    for _ in range(2):
        report = agent_logs.release_report(spark, root, str(tmp_path)).collect()
    deployed = spark.read.parquet(f"{root}/deployments.parquet").count()
    assert len(report) == deployed
    for r in report:
        n = count[r.endpoint_name, r.model_version]
        assert r.n_requests == n and (r.error_rate is None if not n else abs(r.error_rate - errors[r.endpoint_name, r.model_version] / n) < 1e-12)
    assert spark.read.parquet(f"{tmp_path}/version_metrics.parquet").count() == 2 * deployed
