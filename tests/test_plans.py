"""Shape of the physical plans: what a large run depends on."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from linetally.operators import top_k
from linetally.operators.parse import well_formed_fields
from linetally.plans import access_logs as A
from linetally.plans import notes as N
from linetally.plans.tables import LOG_PLACE, log_lines, note_lines


def nodes(plan: str, name: str) -> int:
    """Number of plan nodes called ``name`` (from the numbered detail headers)."""
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.M))


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_uri_counts_combine_before_the_shuffle(spark, tables):
    plan = plan_of(A.uri_hit_counts(log_lines(spark, tables)))
    assert "SortAggregate" not in plan
    assert "Python" not in plan
    assert nodes(plan, "Exchange") == 2
    assert "partial_count" in plan
    scan = plan[plan.index("Scan parquet") :]
    read_schema = scan[scan.index("ReadSchema") :].splitlines()[0]
    assert "ingested_at" not in read_schema


def test_log_parse_runs_once_per_row(spark, tables):
    logs = log_lines(spark, tables).select(*LOG_PLACE, "line")
    plan = plan_of(well_formed_fields(logs, keep=LOG_PLACE, fields=("user_id",)).distinct())
    assert plan.count("RLIKE") == 1
    assert plan.count("try_make_timestamp_ntz") == 1


def test_file_date_selection_reaches_the_scan(spark, tables):
    plan = plan_of(A.files_dated(log_lines(spark, tables), "2026-03-02", "2026-03-02"))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert pushed and "GreaterThanOrEqual(log_file" in pushed[0] and "LessThan(log_file" in pushed[0]


def test_top_k_keeps_k_rows_per_partition(spark, tables):
    plan = plan_of(top_k(A.uri_hit_counts(log_lines(spark, tables)), 10))
    assert "TakeOrderedAndProject" in plan


def test_word_counts_stay_in_the_jvm(spark, tables):
    notes = note_lines(spark, tables).select("doc_name", "line_no", "line")
    plan = plan_of(N.word_counts(notes))
    assert "Python" not in plan and "SortAggregate" not in plan
    assert "partial_count" in plan


def test_sessions_window_runs_on_bucket_aggregates(spark, tables):
    plan = plan_of(A.user_sessions(spark, tables))
    assert nodes(plan, "Window") >= 1
    assert "partial_min" in plan and "partial_max" in plan
    assert "Python" not in plan
    # The window's input is the per-(user, bucket) aggregate, not the lines.
    inputs = re.findall(r"^\(\d+\) Window\nInput \[\d+\]: \[(.*)\]$", plan, re.M)
    assert inputs and all("_first" in cols and "event_time" not in cols for cols in inputs)


def test_distinct_users_avoid_row_expansion(spark, tables):
    plan = plan_of(A.distinct_users_per_uri(spark, tables))
    assert nodes(plan, "Expand") == 0
    assert "SortAggregate" not in plan


def test_top_tokens_stay_in_the_jvm(spark, tables):
    plan = plan_of(N.approx_top_tokens(spark, tables))
    assert "Python" not in plan and "Pandas" not in plan
    assert "BroadcastHashJoin" in plan
