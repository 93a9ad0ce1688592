"""Access-log line parsing and report line parsing on lines the tests build."""

from __future__ import annotations

import datetime
import random
import re

from linetally.functions import parse_access_line, parse_report_line, user_id_kind
from linetally.operators.parse import well_formed_fields, with_access_fields

# A made-up access-log line; user ids and URIs below are invented for the tests.
GOOD = "[DEFINED][2026-03-08 02:30:15,123][API_ACCESS:]UserID:{u},API_Access:/{uri}"


def _parse(spark, lines):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    return df.select("i", parse_access_line("line").alias("p")).orderBy("i").collect()


def test_well_formed_fields(spark):
    rows = _parse(
        spark,
        [
            GOOD.format(u="7300000000000001", uri="app/order/Detail"),
            "\t" + GOOD.format(u="", uri="") + "  ",
            GOOD.format(u="-1", uri="app/x 200 12ms"),
        ],
    )
    p = rows[0]["p"]
    assert p["well_formed"]
    # 02:30 on 2026-03-08 lies in a US daylight-saving gap; as a zone-less time it is valid.
    assert p["event_time"] == datetime.datetime(2026, 3, 8, 2, 30, 15, 123000)
    assert p["user_id"] == "7300000000000001"
    assert p["uri"] == "app/order/Detail"
    assert rows[1]["p"]["well_formed"] and rows[1]["p"]["user_id"] == "" and rows[1]["p"]["uri"] == ""
    assert rows[2]["p"]["uri"] == "app/x 200 12ms"


def test_malformed_lines(spark):
    # Made-up damaged lines.
    bad = [
        None,
        "",
        "[defined][2026-03-02 03:06:36,439][API_ACCESS:]UserID:1,API_Access:/app/a",
        "[DEFINED][2026-02-30 03:06:36,439][API_ACCESS:]UserID:1,API_Access:/app/a",
        "[DEFINED][2026-03-02 24:00:00,000][API_ACCESS:]UserID:1,API_Access:/app/a",
        "[DEFINED][2026-03-02 03:06:60,000][API_ACCESS:]UserID:1,API_Access:/app/a",
        "[DEFINED][2026-03-02 03:06:36,439][API_ACCESS:]UserID:1,API_Access:app/a",
        "[DEFINED][2026-03-02 03:06:36,439][API_ACCESS:]UserID:1,API_Access:\\app/a",
        "[DEFINED][2026-03-02 03:06:36,439][API_ACCESS:]UserID:-,API_Access:/app/a",
        "[DEFINED][2026-03-02 03:06:36,439][API_ACCESS:]Referer:http://h/p?id=7&UserID:1,API_Access:/a",
        "[ERROR][2026-03-02 00:04:54,723][GATEWAY:]upstream timeout after 7952 ms",
        "[DEFINED][2026-03-02 03:06",
    ]
    for row in _parse(spark, bad):
        assert row["p"]["well_formed"] is False
        assert row["p"]["uri"] is None


def test_user_id_kinds(spark):
    ids = ["", "-1", "-2", "1234567890123456", "437", "12345678901234567"]
    df = spark.createDataFrame([(u,) for u in ids], "u string")
    kinds = [r[0] for r in df.select(user_id_kind("u")).collect()]
    assert kinds == ["empty", "negative", "negative", "full", "short", "long"]


def test_report_lines(spark):
    # Made-up report lines, valid and damaged.
    cases = [
        ("app/a\t12", True, "app/a", 12),
        ("\t5", True, "", 5),
        ("a\tb\t7", True, "a\tb", 7),
        ('"q" x\t0000000000000000009', True, '"q" x', 9),
        ("k\t9223372036854775807", True, "k", 9223372036854775807),
        ("k\t9223372036854775808", False, None, None),
        ("k\t12345678901234567890", False, None, None),
        ("k 12", False, None, None),
        ("k\t-3", False, None, None),
        ("k\t+3", False, None, None),
        ("k\t 3", False, None, None),
        ("k\t3\r", False, None, None),
        ("k\t3a", False, None, None),
        ("k\t", False, None, None),
        ("", False, None, None),
        (None, False, None, None),
    ]
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "i int, line string")
    got = df.select("i", parse_report_line("line").alias("p")).orderBy("i").collect()
    for row, (_, valid, key, cnt) in zip(got, cases):
        assert (row["p"]["valid"], row["p"]["key"], row["p"]["cnt"]) == (valid, key, cnt)


def python_access_fields(line):
    """(well_formed, event_time, user_id, uri) by plain Python."""
    if line is None:
        return (False, None, None, None)
    t = line.strip("".join(chr(c) for c in range(0x21)))
    m = re.match(
        r"\[DEFINED\]\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}),(\d{3})\]"
        r"\[API_ACCESS:\]UserID:((?:-?[0-9]+)?),API_Access:/(.*)\Z",
        t,
        re.S | re.A,
    )
    if not m:
        return (False, None, None, None)
    try:
        ts = datetime.datetime.strptime(m.group(1), "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return (False, None, None, None)
    ts = ts.replace(microsecond=int(m.group(2)) * 1000)
    return (True, ts, m.group(3), m.group(4))


def random_access_lines(seed: int, n: int) -> list:
    rng = random.Random(seed)
    # Made-up line parts: valid and damaged dates, times, tags, ids and URIs.
    dates = ["2026-03-02", "2026-02-29", "2024-02-29", "2026-13-01", "2026-04-31", "2026-3-02"]
    times = ["00:00:00,000", "23:59:59,999", "24:00:00,000", "12:60:00,000", "12:00:60,000", "1:00:00,000"]
    heads = ["[DEFINED]", "[defined]", "[ERROR]", "\t[DEFINED]", "\x00[DEFINED]"]
    tags = ["[API_ACCESS:]", "[API_ACCESS]", "[GATEWAY:]"]
    ids = ["", "7300000000000001", "-1", "-", "12a", "0042"]
    uris = ["app/a", "", "app/x 200 12ms", "app/\u65e5\u00a0", "a:/b", "x\r"]
    tails = ["", "  ", "\x1f", "\r"]
    lines = [None]
    for _ in range(n):
        lines.append(
            f"{rng.choice(heads)}[{rng.choice(dates)} {rng.choice(times)}]{rng.choice(tags)}"
            f"UserID:{rng.choice(ids)},API_Access:{rng.choice(['/', '', chr(92)])}"
            f"{rng.choice(uris)}{rng.choice(tails)}"
        )
    return lines


def test_access_parsing_matches_python_on_random_lines(spark):
    lines = random_access_lines(7, 1500)
    for row in _parse(spark, lines):
        p = row["p"]
        assert (p["well_formed"], p["event_time"], p["user_id"], p["uri"]) == python_access_fields(
            lines[row["i"]]
        ), repr(lines[row["i"]])


def test_staged_parsing_matches_python_on_random_lines(spark):
    lines = random_access_lines(8, 1500)
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    for row in with_access_fields(df).collect():
        got = (row["well_formed"], row["event_time"], row["user_id"], row["uri"])
        assert got == python_access_fields(lines[row["i"]]), repr(lines[row["i"]])
    kept = {r["i"]: r for r in well_formed_fields(df, keep=("i",)).collect()}
    for i, line in enumerate(lines):
        ok, ts, user, uri = python_access_fields(line)
        assert (i in kept) == ok
        if ok:
            assert (kept[i]["event_time"], kept[i]["user_id"], kept[i]["uri"]) == (ts, user, uri)


def test_report_parsing_matches_python_on_random_lines(spark):
    rng = random.Random(9)
    # Made-up report lines with damaged counts and keys.
    keys = ["app/a", "", "a\tb", " padded ", "APP/A", '"q"']
    counts = ["12", "0", "-3", "+3", " 3", "3\r", "3a", "", "9223372036854775807",
              "9223372036854775808", "00000000000000000001", "0000000000000000001"]
    seps = ["\t", " ", "\t\t"]
    lines = [None] + [f"{rng.choice(keys)}{rng.choice(seps)}{rng.choice(counts)}" for _ in range(1500)]

    def python_report(line):
        if line is None or "\t" not in line:
            return (False, None, None)
        key, _, value = line.rpartition("\t")
        if not (1 <= len(value) <= 19 and all("0" <= ch <= "9" for ch in value)):
            return (False, None, None)
        if int(value) > 9223372036854775807:
            return (False, None, None)
        return (True, key, int(value))

    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    got = df.select("i", parse_report_line("line").alias("p")).collect()
    for row in got:
        p = row["p"]
        assert (p["valid"], p["key"], p["cnt"]) == python_report(lines[row["i"]]), repr(lines[row["i"]])
