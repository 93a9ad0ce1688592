"""The typed log table, byte coverage, call flow and peak rates on small made-up lines."""

from __future__ import annotations

import datetime

import pytest

from linetally.plans.log_table import access_log_table, log_coverage_gaps
from linetally.plans.user_traffic import uri_call_flow, user_peak_rates
from linetally.sources.guard import OverlappingOutputError


def log_line(time: str, user: str, uri: str) -> str:
    return f"[DEFINED][2026-03-{time}][API_ACCESS:]UserID:{user},API_Access:/{uri}"


@pytest.fixture
def store(spark, tmp_path):
    """Writes made-up lines ``(log_file, byte_offset, line)`` as the log table."""

    def write(rows):
        schema = "log_file string, byte_offset bigint, line string, ingested_at timestamp_ntz"
        frame = spark.createDataFrame([(*row, None) for row in rows], schema)
        frame.write.mode("overwrite").parquet(str(tmp_path / "api_log_lines.parquet"))
        return str(tmp_path)

    return write


def test_access_log_table_is_typed_and_replaced(spark, store, tmp_path):
    output = str(tmp_path / "typed")
    early, late = log_line("02 23:59:59,999", "007", "a b"), log_line("03 00:00:00,000", "", "")
    tables = store([("f", 0, early), ("f", 0, early), ("f", 90, f"\t{late}\r"), ("f", 200, None)])
    want = [
        (datetime.date(2026, 3, 2), "f", 0, datetime.datetime(2026, 3, 2, 23, 59, 59, 999000), "007", "a b"),
        (datetime.date(2026, 3, 3), "f", 90, datetime.datetime(2026, 3, 3), "", ""),
    ]
    assert sorted(map(tuple, access_log_table(spark, tables, output).collect())) == want
    assert (tmp_path / "typed" / "log_date=2026-03-03").is_dir()
    tables = store([("f", 0, early)])
    assert sorted(map(tuple, access_log_table(spark, tables, output).collect())) == want[:1]
    with pytest.raises(OverlappingOutputError):
        access_log_table(spark, tables, f"{tables}/api_log_lines.parquet")
    assert access_log_table(spark, store([]), output).count() == 0


@pytest.mark.parametrize("block", [4, 10, 1 << 20])
def test_coverage_gaps(spark, store, block):
    rows = [
        ("a", 3, "xx"),  # bytes 3 to 5
        ("a", 3, "xx"),
        ("a", 6, "é"),  # 6 to 8
        ("a", 12, "y" * 30),  # 12 to 42, over several blocks
        ("a", 20, ""),
        ("a", 41, "z"),
        ("a", 43, None),
        ("a", 50, "end"),
        ("a", 90, None),
        ("b", 0, ""),
        ("c", 5, None),
    ]
    gaps = log_coverage_gaps(spark, store(rows), block).collect()
    assert sorted(map(tuple, gaps)) == [("a", 0, 3), ("a", 9, 12), ("a", 43, 50)]


def test_call_flow_crosses_hours_and_stops_at_long_gaps(spark, store):
    rows = [
        ("f", 0, log_line("02 10:50:00,000", "1", "a")),
        ("f", 1, log_line("02 11:20:00,000", "1", "b")),  # exactly 30 minutes later
        ("e", 9, log_line("02 11:20:00,000", "1", "c")),  # same time, earlier file
        ("f", 2, log_line("02 11:50:00,001", "1", "a")),  # a millisecond too late
        ("f", 3, log_line("02 13:00:00,000", "1", "a")),
        ("f", 4, log_line("02 10:50:00,000", "", "a")),
        ("f", 5, log_line("02 10:50:01,000", "", "b")),
        ("f", 6, log_line("02 23:59:00,000", "-1", "a")),
        ("f", 7, log_line("03 00:01:00,000", "-1", "c")),
        ("f", 7, log_line("03 00:01:00,000", "-1", "c")),
    ]
    steps = uri_call_flow(spark, store(rows)).collect()
    assert sorted(map(tuple, steps)) == [("a", "c", 2), ("c", "b", 1)]
    with pytest.raises(ValueError):
        uri_call_flow(spark, store(rows), gap_minutes=61)


def test_peak_rates_cross_hours(spark, store):
    times = {
        "1": ["02 10:00:00,000", "02 10:59:30,000", "02 10:59:30,000", "02 11:00:29,999", "02 11:00:30,000"],
        "2": ["02 10:00:00,000", "02 10:01:00,000"],
        "": ["02 10:00:00,000"],
    }
    rows = [
        (f"f{user}", place, log_line(time, user, "a"))
        for user, of_user in times.items()
        for place, time in enumerate(of_user)
    ]
    peaks = user_peak_rates(spark, store(rows + rows[:1])).collect()
    assert sorted(map(tuple, peaks)) == [
        ("1", 3, datetime.datetime(2026, 3, 2, 10, 59, 30)),
        ("2", 1, datetime.datetime(2026, 3, 2, 10, 0)),
    ]
