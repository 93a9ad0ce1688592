"""Approximate jobs against exact answers: error bounds, exact key sets,
and sampling rates."""

from __future__ import annotations

import collections
import os

import pytest
from pyspark.sql import functions as F

from linetally.operators import hash_sample, heavy_hitters
from linetally.plans import access_logs as A
from linetally.plans import notes as N
from linetally.plans.workspace import new_scratch
from tests.conftest import duck_for


@pytest.fixture(scope="module")
def tables(data_root):
    path = os.path.join(data_root, "sf0.01")
    return path, duck_for(path)


def test_approx_distinct_tokens_within_three_percent(spark, tables):
    path, con = tables
    exact = con.sql(f"SELECT count(*) FROM ({N.DISTINCT_TOKENS_SQL})").fetchall()[0][0]
    rows = N.approx_distinct_tokens(spark, path).collect()
    assert len(rows) == 1
    assert abs(rows[0]["n_tokens"] - exact) <= 0.03 * exact


def test_approx_distinct_users_per_uri(spark, tables):
    path, con = tables
    exact = dict(
        con.sql(f"SELECT key, users FROM ({A.DISTINCT_USERS_PER_URI_SQL})").fetchall()
    )
    got = {r["key"]: r["users"] for r in A.approx_distinct_users_per_uri(spark, path).collect()}
    assert set(got) == set(exact)
    for key, users in exact.items():
        if users < 100:
            assert got[key] == users, key
        else:
            assert abs(got[key] - users) <= 0.05 * users, key


def test_approx_top_tokens_bounds(spark, tables):
    path, con = tables
    counts = dict(con.sql(N.WORD_COUNTS_SQL).fetchall())
    total = sum(counts.values())
    got = {r["key"]: r["cnt"] for r in N.approx_top_tokens(spark, path).collect()}
    for token, c in counts.items():
        if c >= 0.001 * total:
            assert token in got, token
    for token, est in got.items():
        assert counts[token] >= 0.0005 * total, token
        assert abs(est - counts[token]) <= 0.0005 * total, token


def test_heavy_hitters_on_skewed_stream(spark):
    # Made-up token stream: one token holds a third of all occurrences, then a long tail.
    items = ["hot"] * 30000 + [f"w{i % 50}" for i in range(20000)] + [f"t{i}" for i in range(40000)]
    df = spark.createDataFrame([(x,) for x in items], "token string").repartition(8)
    exact = collections.Counter(items)
    n = len(items)
    heavy = {k: c for k, c in exact.items() if c >= 0.01 * n}
    estimated = heavy_hitters(
        df, "token", support=0.01, error=0.002, scratch=new_scratch(spark, "hh"), verify=False
    )
    got = {r["item"]: r["cnt"] for r in estimated.collect()}
    assert set(heavy) <= set(got)
    for k, est in got.items():
        assert exact[k] - 0.002 * n <= est <= exact[k]
        assert exact[k] >= 0.008 * n
    verified = heavy_hitters(df, "token", support=0.01, error=0.002, scratch=new_scratch(spark, "hh"))
    assert {r["item"]: r["cnt"] for r in verified.collect()} == heavy


def test_heavy_hitters_of_no_items(spark):
    none = spark.createDataFrame([(None,)], "token string")
    for table in (none, none.limit(0)):
        assert heavy_hitters(table, "token", 0.01, 0.002, new_scratch(spark, "hh")).isEmpty()


def test_hash_sample_keeps_copies_together(spark):
    rows = [(f"f{i % 3}", i) for i in range(20000)]
    df = spark.createDataFrame(rows + rows[:5000], "log_file string, byte_offset bigint")
    kept = hash_sample(df, 0.1, ["log_file", "byte_offset"], seed=7)
    per_place = kept.groupBy("log_file", "byte_offset").count()
    copies = per_place.where(
        (F.col("byte_offset") < 5000) & (F.col("count") != 2)
    ).count()
    assert copies == 0
    distinct_kept = per_place.count()
    assert 1600 <= distinct_kept <= 2400


def test_approx_uri_report_scales_the_sample(spark, tables):
    path, con = tables
    exact = dict(con.sql(A.URI_HIT_COUNTS_SQL).fetchall())
    got = {r["key"]: r["cnt"] for r in A.approx_uri_hit_report(spark, path).collect()}
    assert set(got) <= set(exact)
    assert all(c % 100 == 0 for c in got.values())
    total, est = sum(exact.values()), sum(got.values())
    assert 0.8 * total <= est <= 1.2 * total


def test_latency_percentiles_are_observed_values_near_their_rank(spark, tables):
    path, con = tables
    durations = {}
    for key, status, ms in con.sql(
        f"""SELECT regexp_extract(uri, '^((?s:.*)) ([0-9]{{3}}) ([0-9]{{1,18}})ms$', 1),
                   regexp_extract(uri, '^((?s:.*)) ([0-9]{{3}}) ([0-9]{{1,18}})ms$', 2),
                   CAST(regexp_extract(uri, '^((?s:.*)) ([0-9]{{3}}) ([0-9]{{1,18}})ms$', 3) AS BIGINT)
            FROM ({A.WELL_FORMED_LOG_LINES_SQL})
            WHERE regexp_matches(uri, '^((?s:.*)) ([0-9]{{3}}) ([0-9]{{1,18}})ms$')"""
    ).fetchall():
        durations.setdefault((key, status), []).append(ms)
    rows = A.uri_latency_percentiles(spark, path).collect()
    assert {(r["key"], r["status"]) for r in rows} == set(durations)
    for r in rows:
        values = sorted(durations[(r["key"], r["status"])])
        assert r["requests"] == len(values)
        for p, got in zip(A.LATENCY_PERCENTILES, (r["p50_ms"], r["p95_ms"], r["p99_ms"])):
            assert got in values
            target = p * len(values)
            ranks = [i for i, v in enumerate(values, 1) if v == got]
            slack = len(values) / A.PERCENTILE_ACCURACY + 1
            assert min(abs(rank - target) for rank in ranks) <= slack


def test_hash_sample_fraction_bounds(spark):
    df = spark.range(2000).selectExpr("CAST(id AS STRING) AS f", "id AS o")
    assert hash_sample(df, 1.0, ["f", "o"]).count() == 2000
    assert 0 < hash_sample(df, 1e-3, ["f", "o"]).count() < 20
    with pytest.raises(ValueError):
        hash_sample(df, 0.0, ["f", "o"])
