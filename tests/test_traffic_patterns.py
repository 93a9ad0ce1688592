"""Traffic patterns on small made-up logs, with the results written out, and by brute force."""

from __future__ import annotations

import datetime
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from linetally.plans.access_logs import uri_hit_report, well_formed_lines
from linetally.plans.tables import log_lines
from linetally.plans.traffic_patterns import (
    SUMMARY_LG_K,
    requests_before_timeouts,
    returning_users,
    traffic_changes,
    uri_tree_hot_spots,
    users_on_both_days,
)
from linetally.plans.uri_paths import frequent_uri_paths, session_calls

D = datetime.date


def call(time: str, user: object, uri: str) -> str:
    return f"[DEFINED][{time}][API_ACCESS:]UserID:{user},API_Access:/{uri}"


@pytest.fixture
def store(spark, tmp_path):
    """Writes log lines, each given as a text or as (log_file, text), and report lines as tables."""

    def write(lines, reports=()):
        rows = [(*(x if isinstance(x, tuple) else ("f.node1.log", x)), 100 * k) for k, x in enumerate(lines)]
        spark.createDataFrame(
            [(file, offset, line, None) for file, line, offset in rows + rows[:1]],
            "log_file string, byte_offset bigint, line string, ingested_at timestamp_ntz",
        ).write.mode("overwrite").parquet(str(tmp_path / "api_log_lines.parquet"))
        spark.createDataFrame(list(reports), "report_file string, line_no bigint, line string").write.mode(
            "overwrite"
        ).parquet(str(tmp_path / "report_lines.parquet"))
        return str(tmp_path)

    return write


def test_users_of_two_days(spark, store):
    seen = {2: ["1", "01", "-1", "7"], 3: ["1", "7", "8"], 5: ["9"], 6: [""]}
    lines = [call(f"2026-03-0{day} 10:00:00,000", user, "a") for day, users in seen.items() for user in users * 2]
    found = returning_users(spark, store([*lines, None, "", "oops"]))
    assert sorted(map(tuple, found.collect())) == [
        (D(2026, 3, 2), D(2026, 3, 3), 2), (D(2026, 3, 2), D(2026, 3, 5), 0), (D(2026, 3, 3), D(2026, 3, 5), 0)
    ]
    assert returning_users(spark, store([None])).isEmpty()


def test_users_of_two_days_within_two_percent(spark):
    first = spark.range(300_000).selectExpr("date'2026-03-02' AS day", "string(id) AS user")
    second = spark.range(150_000, 400_000).selectExpr("date'2026-03-03' AS day", "string(id) AS user")
    summary = F.theta_sketch_agg("user", SUMMARY_LG_K).alias("users")
    [row] = users_on_both_days(first.union(second).groupBy("day").agg(summary)).collect()
    assert abs(row["users"] - 150_000) <= 0.02 * 400_000


def test_returning_users_of_the_tables(spark, data_root):
    tables = f"{data_root}/sf0.01"
    users = {}
    for row in well_formed_lines(log_lines(spark, tables), ("event_time", "user_id")).collect():
        if row["user_id"]:
            users.setdefault(row["event_time"].date(), set()).add(row["user_id"])
    expected = [(a, b, len(users[a] & users[b])) for a, b in combinations(sorted(users), 2)]
    assert sorted(map(tuple, returning_users(spark, tables).collect())) == expected


def test_calls_before_a_timeout(spark, store):
    timeout = "[ERROR][2026-03-03 00:00:30,500][GATEWAY:]upstream timeout after 900 ms"
    lines = [
        ("day2.node1.log", call("2026-03-02 23:59:30,499", 1, "too/early")),
        ("day2.node1.log", call("2026-03-02 23:59:30,500", 1, "a")),
        ("day3.node1.log", call("2026-03-03 00:00:01,000", 1, "a")),
        ("day3.node1.log", call("2026-03-03 00:00:30,499", 2, "b")),
        ("day3.node1.log", call("2026-03-03 00:00:30,500", 2, "same/time")),
        ("day3.node2.log", call("2026-03-03 00:00:10,000", 2, "other/node")),
        ("day3.node1.log", f" {timeout}\t"),
        ("day3.node3.log", timeout),
        ("day3.node1.log", timeout.replace("03-03", "13-03")),
    ]
    at = datetime.datetime(2026, 3, 3, 0, 0, 30, 500_000)
    found = requests_before_timeouts(spark, store(lines))
    assert sorted(map(tuple, found.collect())) == [
        ("day3.node1.log", 600, at, "a", 2), ("day3.node1.log", 600, at, "b", 1)
    ]


def plain_hot_spots(counts):
    prefixes = {uri[:k] for uri in counts for k in [*(i for i, c in enumerate(uri) if c == "/"), len(uri)]}
    inside = lambda uri, prefix: uri == prefix or uri.startswith(prefix + "/")
    total, spots = sum(counts.values()), {}
    for prefix in sorted(prefixes, key=len, reverse=True):
        under = [spot for spot in spots if spot.startswith(prefix + "/")]
        hits = sum(n for uri, n in counts.items() if inside(uri, prefix))
        own = sum(n for uri, n in counts.items() if inside(uri, prefix) and not any(inside(uri, s) for s in under))
        if own * 100 >= total:
            spots[prefix] = (hits, own)
    return sorted((prefix, *numbers) for prefix, numbers in spots.items())


def test_busy_areas(spark, store, data_root):
    uris = ["app/a"] * 50 + ["app/a/x"] * 30 + [f"app/media/{k}" for k in range(60)] + ["app/", "/", "", "App/a/x"]
    found = uri_tree_hot_spots(spark, store([call("2026-03-02 10:00:00,000", 1, uri) for uri in uris] + [" "]), 10)
    assert sorted(map(tuple, found.collect())) == [("app/a", 80, 50), ("app/a/x", 30, 30), ("app/media", 60, 60)]
    tables = f"{data_root}/sf0.001"
    counts = {row["key"]: row["cnt"] for row in uri_hit_report(spark, tables).collect()}
    assert sorted(map(tuple, uri_tree_hot_spots(spark, tables).collect())) == plain_hot_spots(counts)
    assert uri_tree_hot_spots(spark, store([None])).isEmpty()


def test_shifts_in_traffic(spark, store):
    reports = [
        ("uri-hits.2026-02-27.txt", 1, "up\t1"),
        ("uri-hits.2026-02-27.txt", 1, "up\t1"),
        ("uri-hits.2026-02-27.txt", 2, "even\t2"),
        ("uri-hits.2026-02-28.txt", 1, "gone\t6"),
        ("uri-hits.2026-02-28.txt", 2, "even\t2"),
        ("uri-hits.2026-02-30.txt", 1, "no/such/day\t9"),
        ("uri-hits.2026-03-01.txt", 1, "even\t2"),
    ]
    logs = [call("2026-03-02 10:00:00,000", 1, uri) for uri in ["up"] * 4 + ["even"] * 2]
    found = {r["key"]: tuple(r)[1:] for r in traffic_changes(spark, store(logs, reports)).collect()}
    assert set(found) == {"up", "gone"}
    # up: 1, 0, 0, 4 hits; gone: 0, 6, 0, 0 hits
    assert found["up"] == (D(2026, 3, 2), pytest.approx(1 / 3), 4.0, pytest.approx(1 - (2 / 3) / 10.75))
    assert found["gone"] == (D(2026, 3, 1), 3.0, 0.0, pytest.approx(1 / 3))


def test_shared_call_sequences(spark, store):
    def session(user, hour, uris):
        return [call(f"2026-03-02 {hour:02}:{k:02}:59,000", user, uri) for k, uri in enumerate(uris)]

    lines = session(1, 8, "abc") + session(1, 9, "xabcab") + session(2, 8, "ab") + session(3, 8, "a") + session("", 8, "ab")
    found = frequent_uri_paths(spark, store(lines), min_share=0.0)
    assert {"".join(r["path"]): r["sessions"] for r in found.collect()} == {"ab": 3, "bc": 2, "abc": 2}
    most = frequent_uri_paths(spark, store(lines), min_share=0.9)
    assert {"".join(r["path"]): r["sessions"] for r in most.collect()} == {"ab": 3}
    assert frequent_uri_paths(spark, store([None])).isEmpty()


def test_long_runs_across_half_hours_are_one_session(spark, store):
    rng, lines, sessions = random.Random(3), [], []
    for user in range(12):
        minute, calls = rng.randrange(30), []
        for _ in range(25):
            minute += rng.randrange(0, 29)
            calls.append(rng.choice("ab"))
            lines.append(call(f"2026-03-0{2 + minute // 1440} {minute // 60 % 24:02}:{minute % 60:02}:00,000", user, calls[-1]))
        sessions.append("".join(calls))
    expected = Counter(path for s in sessions for path in {s[i:j] for i in range(25) for j in range(i + 2, 26)})
    found = {"".join(r["path"]): r["sessions"] for r in frequent_uri_paths(spark, store(lines), min_share=0.3).collect()}
    assert found == {path: n for path, n in expected.items() if n >= 3.6}


def test_sessions_read_and_shuffle_the_lines_once(spark, store):
    lines = well_formed_lines(log_lines(spark, store([call("2026-03-02 08:00:00,000", 1, "a"), None]))).where("user_id <> ''")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        plan = session_calls(lines).where("size > 1")._jdf.queryExecution().executedPlan().toString()
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert plan.count("FileScan") == 1
    assert plan.count("ReusedExchange") == 1
