"""Operators against brute-force Python versions on rows the tests build."""

from __future__ import annotations

import datetime
import random

from pyspark.sql import functions as F

from linetally.operators import (
    count_by_key,
    distinct_keys,
    merge_counts,
    number_by_key,
    physical_lines,
    sessionize,
    tokenize,
)
from linetally.plans.workspace import new_scratch

T0 = datetime.datetime(2026, 3, 8, 0, 0, 0)


def brute_sessions(events, gap=datetime.timedelta(minutes=30)):
    out = []
    by_user = {}
    for user, t in events:
        by_user.setdefault(user, []).append(t)
    for user, times in by_user.items():
        times.sort()
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if t - prev > gap:
                out.append((user, start, prev, n))
                start, n = t, 0
            n += 1
            prev = t
        out.append((user, start, prev, n))
    return sorted(out)


def test_sessions_match_brute_force(spark):
    rng = random.Random(11)
    events = []
    # Made-up request times: exact 30-minute gaps, gaps just over, bucket edges,
    # a very busy user and many light ones.
    edge = T0 + datetime.timedelta(minutes=30)
    events += [("u1", T0), ("u1", edge), ("u1", edge + datetime.timedelta(minutes=30))]
    events += [("u2", T0), ("u2", T0 + datetime.timedelta(minutes=30, milliseconds=1))]
    events += [("u3", edge - datetime.timedelta(milliseconds=1)), ("u3", edge)]
    events += [("u4", T0), ("u4", T0)]
    for _ in range(20000):
        events.append(("hot", T0 + datetime.timedelta(seconds=rng.randrange(0, 6 * 86400))))
    for i in range(3000):
        user = f"light{i % 400}"
        events.append((user, T0 + datetime.timedelta(minutes=rng.randrange(0, 5000))))
    df = spark.createDataFrame(events, "user_id string, event_time timestamp_ntz").repartition(8)
    got = sorted(map(tuple, sessionize(df, "user_id", "event_time").select(
        "user_id", "session_start", "session_end", "hits").collect()))
    assert got == brute_sessions(events)


def test_number_by_key_is_dense_and_ordered(spark):
    keys = [f"k{i:05d}" for i in range(5000)] + ["", "Z", "a", "\u00e9", "\u00a0", "\U0001f600"]
    random.Random(3).shuffle(keys)
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "key string, v int").repartition(16)
    numbered = number_by_key(df, "key", "pos", f"{new_scratch(spark, 'number-test')}/ranged")
    rows = sorted(numbered.collect(), key=lambda r: r["pos"])
    assert [r["pos"] for r in rows] == list(range(len(keys)))
    assert [r["key"] for r in rows] == sorted(keys, key=lambda k: k.encode("utf-8"))


def test_merging_any_split_equals_counting_the_whole(spark):
    rng = random.Random(5)
    words = [rng.choice(["a", "b", "B", "c", "", "d d"]) for _ in range(3000)]
    df = spark.createDataFrame([(w, i % 7) for i, w in enumerate(words)], "key string, part int")
    whole = sorted(map(tuple, count_by_key(df, "key").collect()))
    parts = [count_by_key(df.where(F.col("part") == p), "key") for p in range(7)]
    assert sorted(map(tuple, merge_counts(*parts).collect())) == whole


def test_copies_count_once(spark):
    rows = [("f", 0, "x"), ("f", 0, "x"), ("f", 1, "x"), ("g", 0, "x")]
    df = spark.createDataFrame(rows * 3, "log_file string, byte_offset bigint, line string")
    assert physical_lines(df, ("log_file", "byte_offset")).count() == 3


def test_distinct_keys_and_token_counts(spark):
    # Made-up text: repeated tokens, tabs, vertical tab and no-break space.
    lines = [("a  a A,",), ("b\x0bc\tz",), (None,), ("x\u00a0y a",)]
    df = spark.createDataFrame(lines, "line string")
    toks = tokenize(df, "line")
    assert sorted(map(tuple, distinct_keys(toks, "token").collect())) == [
        ("A,", 1), ("a", 1), ("b\x0bc", 1), ("x\u00a0y", 1), ("z", 1)
    ]
    assert dict(map(tuple, count_by_key(toks, "token").collect()))["a"] == 3
    with_pos = tokenize(df, "line", position="pos").where(F.col("token") == "A,").first()
    assert with_pos["pos"] == 3


def test_token_keys_agree_and_partitioning_changes_nothing(spark, data_root):
    import os

    from linetally.plans import access_logs, line_jobs
    from linetally.plans.tables import log_lines, note_lines

    tables = os.path.join(data_root, "sf0.01")
    notes = note_lines(spark, tables).select("line")
    words = {r["key"] for r in line_jobs.word_count(notes).collect()}
    distinct = {r["key"] for r in line_jobs.distinct_tokens(notes).collect()}
    assert words == distinct
    logs = log_lines(spark, tables)
    baseline = sorted(map(tuple, access_logs.uri_hit_counts(logs).collect()))
    for n in (1, 13):
        again = sorted(map(tuple, access_logs.uri_hit_counts(logs.repartition(n)).collect()))
        assert again == baseline
