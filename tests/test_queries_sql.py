"""Every job with a SQL statement of its result is compared with DuckDB over the same tables."""

from __future__ import annotations

from pathlib import Path

import pytest

from corpuskit.plans import agent_logs, evaluating, papers_catalog

from .conftest import assert_same, data_dir, duck

SQL_DIR = Path(papers_catalog.__file__).parent

CASES = [
    (papers_catalog.papers_current, "current_papers.sql"),
    (papers_catalog.latest_papers, "newest_ten_papers.sql"),
    (papers_catalog.latest_paper_authors, "newest_ten_paper_authors.sql"),
    (papers_catalog.column_examples, "papers_column_examples.sql"),
    (papers_catalog.value_dictionary, "papers_value_dictionary.sql"),
    (papers_catalog.latest_batch_per_table, "newest_batch_per_table.sql"),
    (agent_logs.assemble_messages, "conversation_histories.sql"),
    (agent_logs.conversation_status, "conversation_next_steps.sql"),
    (agent_logs.pair_tool_calls, "tool_call_pairs.sql"),
    (agent_logs.final_response, "conversation_answers.sql"),
    (agent_logs.tag_traces, "request_trace_tags.sql"),
    (agent_logs.search_traces, "production_traces.sql"),
    (agent_logs.slow_spans, "slow_operations.sql"),
    (agent_logs.redundant_calls, "repeated_operations.sql"),
    (agent_logs.rate_traces, "trace_ratings.sql"),
    (agent_logs.span_latency_by_name, "operation_latency.sql"),
    (agent_logs.post_format_check, "answer_post_format.sql"),
    (agent_logs.session_histories, "session_question_lists.sql"),
    (agent_logs.endpoint_daily_health, "endpoint_day_health.sql"),
    (agent_logs.session_visits, "session_visits.sql"),
    (agent_logs.span_tree_depth, "span_tree_depths.sql"),
    (agent_logs.trace_time_breakdown, "operation_own_time.sql"),
    (agent_logs.answer_citations, "cited_papers.sql"),
    (evaluating.read_eval_questions, "eval_question_lines.sql"),
    (evaluating.rated_questions, "rated_questions.sql"),
    (evaluating.aggregate_metrics, "run_metrics.sql"),
    (evaluating.traces_with_both_feedback, "traces_judged_and_labelled.sql"),
    (evaluating.judge_human_agreement, "judge_human_confusion.sql"),
    (evaluating.trace_rating_vs_judge, "rule_rating_against_judge.sql"),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=[c[1] for c in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    assert_same(job(spark, data_dir(scale)), duck(scale), (SQL_DIR / sql).read_text(), digits=9)
