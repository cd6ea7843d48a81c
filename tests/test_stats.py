"""Chunk-length statistics against SQL over the same tables, plus hand-made edge cases."""

from __future__ import annotations

from pathlib import Path

import pytest

from corpuskit.operators import stats
from corpuskit.plans import statistics

from .conftest import assert_same, data_dir, duck

SQL_DIR = Path(statistics.__file__).parent

CASES = [
    (statistics.chunk_length_summary, "text_length_summary.sql"),
    (statistics.chunk_length_box_stats, "text_length_box_stats.sql"),
    (statistics.chunk_length_buckets, "text_length_buckets.sql"),
    (statistics.chunk_length_histogram, "text_length_histogram.sql"),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=[c[1] for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    assert_same(job(spark, data_dir(scale)), duck(scale), (SQL_DIR / sql).read_text(), digits=9)


def _counts(spark, values):
    lengths = spark.createDataFrame([(1, v) for v in values], "processed bigint, len bigint")
    return stats.length_counts(lengths)


def test_upper_median_small(spark):
    got = {r.processed: r.median_len for r in stats.length_upper_median(_counts(spark, [1, 2, 3, 4])).collect()}
    assert got == {1: 3, None: 3}


def test_buckets_edges(spark):
    got = {(r.processed, r.bucket): r.n for r in stats.length_buckets(_counts(spark, [99, 100, 1000])).collect()}
    assert got[(1, "0-100")] == 1 and got[(1, "100-200")] == 1 and got[(1, "1000+")] == 1
    assert got[(1, "200-300")] == 0 and len(got) == 12


def test_histogram_single_value(spark):
    rows = stats.length_histogram(_counts(spark, [5, 5])).orderBy("bin").collect()
    assert len(rows) == 30 and rows[0].bin_lo == 4.5 and rows[-1].bin_hi == pytest.approx(5.5)
    assert sum(r.n for r in rows) == 2


def test_quantiles_approx_within_rank_tolerance(spark):
    values = list(range(1, 5001)) + [7] * 3000
    lengths = spark.createDataFrame([(1, v) for v in values], "processed bigint, len bigint")
    row = [r for r in stats.length_quantiles_approx(lengths).collect() if r.processed == 1][0]
    ordered = sorted(values)
    n = len(values)
    for p, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        exact_rank = -(-int(p * n * 1000) // 1000)
        ranks = [i + 1 for i, v in enumerate(ordered) if v == got]
        assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n


def test_a_batch_without_text_has_empty_statistics(spark):
    text = '{"document": {"elements": [{"type": "text", "content": "%s"}, {"type": "text"}, {"type": "figure", "content": "x"}]}}'
    rows = [("a", text % "abc", 1), ("a", text % "abc", 1), ("b", text % "abc", 1), ("b", "{}", 2), ("c", '{"docu', 3), ("c", None, 3)]
    lengths = stats.raw_text_lengths(spark.createDataFrame(rows, "path string, parsed_content string, processed bigint"))
    counts = stats.length_counts(lengths)

    def by_batch(table):
        return {r.processed: tuple(r)[1:] for r in table.collect()}

    full, none = (2, 3, 3, 3.0), (0, None, None, None)
    assert by_batch(stats.length_summary(counts)) == {None: full, 1: full, 2: none, 3: none}
    assert by_batch(stats.length_upper_median(counts)) == {None: (3,), 1: (3,), 2: (None,), 3: (None,)}
    assert by_batch(stats.length_box_stats(counts))[2] == (None, None, None, None, None, 0)
    assert by_batch(stats.length_quantiles_approx(lengths))[3] == (None, None, None)
    assert [(r.n, r.pct) for r in stats.length_buckets(counts).where("processed = 2").collect()] == [(0, None)] * 6
    assert sum(r.n for r in stats.length_histogram(counts).collect()) == 2
