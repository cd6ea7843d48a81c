"""Exact searches and phrase mining against plain statements of their rules, on small made-up tables with odd rows."""

from __future__ import annotations

import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpuskit.llm import collocations, lexical_search, vector_search


def _documents(rng, n):
    """Made-up texts over few words, so that pairs repeat and scores tie."""
    vocabulary = [f"w{i}" for i in range(60)] + ["Été", "日本", "a1"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    texts = ["".join(w + rng.choice([" "] * 8 + [", ", "\n", ". ", "\t", "-"]) for w in rng.choices(vocabulary, weights, k=rng.randrange(1, 120)))
             for _ in range(n)]
    return [*texts, None, "", " ,. ", texts[0], "W0 w1 " * 900]


def test_ranks_equal_scores_of_all_documents(spark):
    rng = random.Random(1)
    documents = list(enumerate(_documents(rng, 300)))
    items = [(i, t) for i, t in enumerate(_documents(rng, 12))] + [(None, "w5 w5 日本")]

    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    held = {i: Counter(terms(t)) for i, t in documents}
    size = {i: sum(c.values()) for i, c in held.items()}
    n, total = sum(s > 0 for s in size.values()), sum(size.values())
    df = Counter(t for c in held.values() for t in c)
    want = set()
    for item, text in items:
        scores = {}
        for i, c in held.items():
            m = 75 + 25 * size[i] * n // total
            scores[i] = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if c[t])
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:20]
        want |= {(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    table = spark.createDataFrame([*documents, (None, "w1 w2")][:-1], "doc_id long, text string").repartition(5)
    wanted = spark.createDataFrame([*items, items[3]], "item_id long, text string")
    assert {tuple(r) for r in lexical_search.rank_documents(table, wanted).collect()} == want
    nothing = table.where("false")
    assert lexical_search.rank_documents(nothing, wanted).isEmpty() and lexical_search.rank_documents(table, wanted.where("false")).isEmpty()


def test_pair_bounds_hold_and_are_tighter():
    # Two terms that never meet in a document.
    apart = lexical_search._sum_bounds([1, 2], [1, 1], {1: 50, 2: 40}, {(1 << 32) | 2: 0})
    assert apart == [0, 50, 50]
    assert lexical_search._sum_bounds([1, 2], [1, 1], {1: 50, 2: 40}, {(1 << 32) | 2: 70}) == [0, 50, 70]
    assert lexical_search._sum_bounds([1, 2], [3, 1], {1: 50, 2: 40}, {}) == [0, 150, 190]


@pytest.mark.parametrize("spread", [0.02, 1.0])
def test_products_equal_all_pairs(spark, spread):
    """Close groups of vectors are pruned by coordinates, scattered ones by length."""
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16))
    vectors = centres[rng.integers(0, 12, 900)] + spread * rng.normal(size=(900, 16))
    vectors *= rng.choice([0.1, 1.0, 3.0], 900)[:, None]
    vectors[700:] = vectors[700]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2050, [1.0, None] * 8), (2100, [float("nan")] * 16), (2150, []), (None, [1.0] * 16), (2200, [1.0, 2.0]), (2201, [3.0, 1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(4)
    whole = np.floor(256 * vectors).astype(np.int64)
    want = {(2200, 1, 2201, 3 * 65536 + 2 * 65536)}
    for q in range(0, 900, 50):
        best = sorted((-int(s), i) for i, s in enumerate(whole @ whole[q]) if i != q)[:5]
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    queries = table.where("vec_id % 50 = 0")
    assert {tuple(r) for r in vector_search.top_products(table, queries).collect()} == want
    assert vector_search.top_products(table.where("false"), queries).isEmpty()
    assert vector_search.top_products(table, queries.where("false")).isEmpty()


def test_collocations_equal_plain_counts(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["aa", "bb", None]), t) for t in _documents(rng, 400)] + [("cc", "few words")]
    counts, total = Counter(), Counter()
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            w = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(w)
            counts.update((lang or "und", *w[i : i + n]) for n in (1, 2, 3) for i in range(len(w) - n + 1))
    want = set()
    for lang in total:
        found = []
        for (own, *w), a in counts.items():
            if own != lang or len(w) < 2 or a < 10:
                continue
            longer = [c for (o, *x), c in counts.items() if o == lang and c >= 10 and len(x) > len(w) and w in (x[:2], x[1:])]
            if any(100 * c >= 50 * a for c in longer):
                continue
            cuts = [(10**6 * a * a // (counts[lang, *w[:k]] * counts[lang, *w[k:]]), k) for k in range(1, len(w))]
            score, k = min(cuts)
            found.append((-score, -a, " ".join(w).encode(), counts[lang, *w[:k]], counts[lang, *w[k:]]))
        want |= {(lang, rank, p.decode(), -a, left, right, total[lang], -s) for rank, (s, a, p, left, right) in enumerate(sorted(found)[:40], 1)}
    table = spark.createDataFrame(rows, "lang string, text string").repartition(4)
    assert {tuple(r) for r in collocations.mine_collocations(table, top=40).collect()} == want
    assert collocations.mine_collocations(table.where("false")).isEmpty()


def test_automata_return_their_paths():
    rng = np.random.default_rng(4)
    paths = rng.integers(1, 12, (3000, 3))
    paths[:1000, 1:] = 0
    paths[1000:2000, 2] = 0
    paths[2000:, 2] = paths[2000:, 1]  # the same continuation after every first word
    paths, counts = collocations._summed(paths, np.ones(3000, np.int64))
    counts = np.minimum(counts, 2)
    states, arcs = collocations.build_automaton(paths, counts)
    again = collocations._summed(*collocations.read_automaton(states, arcs, 3))
    assert (again[0] == paths).all() and (again[1] == counts).all()
    assert len(arcs) < len(paths)


def test_united_automata_take_little_memory(monkeypatch):
    monkeypatch.setattr(collocations, "_UNITE", 1 << 14)
    names = pa.array([f"w{i}" for i in range(500)])
    random = np.random.default_rng(5)
    drawn = [random.integers(1, 501, (8000, 3)).astype(np.int32) for _ in range(50)]
    for paths in drawn:
        paths[:2000] = random.integers(1, 9, (2000, 3))
    stored = [collocations._stored("en", 0, names, *collocations._summed(p, np.ones(len(p), np.int64))) for p in drawn]
    tracemalloc.start()
    found = pa.Table.from_batches(list(collocations._unite(10)(iter(stored))))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    paths, counts = np.unique(np.concatenate(drawn), axis=0, return_counts=True)
    want = {" ".join(f"w{i - 1}" for i in p): n for p, n in zip(paths[counts >= 10].tolist(), counts[counts >= 10].tolist())}
    got = dict(zip(found["phrase"].to_pylist(), found["f"].to_pylist()))
    assert got.pop(None) == 0 and got == want
    assert peak < 60 * len(paths)


def test_automata_reach_a_task_in_small_batches(spark, monkeypatch):
    def sizes(least):
        def of(batches):
            for batch in batches:
                yield pa.record_batch([pa.array(["en"]), pa.array([""]), pa.array([batch.num_rows], pa.int32()), pa.array([batch.nbytes])],
                                      names=["lang", "phrase", "size", "f"])

        return of

    monkeypatch.setattr(collocations, "_unite", sizes)
    monkeypatch.setattr(collocations, "BATCH_BYTES", 1 << 16)
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    texts = spark.range(0, 40, numPartitions=40).selectExpr("'en' AS lang", "array_join(transform(sequence(1, 900), i -> hex(i * (id + 7))), ' ') AS text")
    found = collocations.count_phrases(texts).collect()
    assert sum(r.size for r in found) >= 40
    assert max(r.f for r in found) < 3 << 16
    assert spark.conf.get(setting) == before


def test_scores_beyond_64_bits_are_exact(spark):
    a, left, right = 9_000_000_000_001, 9_500_000_000_007, 9_700_000_000_003
    row = spark.range(1).select(collocations._ratio(F.lit(a), F.lit(left), F.lit(right)).alias("s")).first()
    assert row.s == 10**6 * a * a // (left * right)
