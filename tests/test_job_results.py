"""Log and note jobs on small made-up lines, with their results written out."""

from __future__ import annotations

import datetime
import math

import pytest

from linetally.plans import access_logs, notes

DAY = datetime.date(2026, 3, 2)


def at(hour: int, minute: int = 0, second: int = 0, day: int = 2) -> datetime.datetime:
    return datetime.datetime(2026, 3, day, hour, minute, second)


def call(when: datetime.datetime, user: str, uri: str) -> str:
    return f"[DEFINED][{when:%Y-%m-%d %H:%M:%S},000][API_ACCESS:]UserID:{user},API_Access:/{uri}"


OLD, NEW, NEWER = (f"api-access.2026-03-0{day}.node1.log" for day in (2, 4, 6))


def timeout(time: str, ms: int) -> str:
    return f"[ERROR][2026-03-06 {time},500][GATEWAY:]upstream timeout after {ms} ms"


LOG_ROWS = [
    (OLD, 0, call(at(9, 0, 1), "7", "a 200 10ms"), at(9, 1)),
    (OLD, 0, call(at(9, 0, 1), "7", "a 200 10ms"), at(9, 1)),  # delivered twice
    (OLD, 90, call(at(9, 0, 59), "007", "a 200 15ms"), at(10, 0, 59)),  # exactly an hour later
    (OLD, 180, call(at(9, 1), "7", "a 500 7ms"), at(10, 1, 1)),  # a second more
    (OLD, 270, "  " + call(at(9, 1), "", "b") + "\r", None),
    (NEW, 0, call(at(23, 59, 59, day=4), "7", "b"), at(0, day=5)),
    (NEW, 90, call(at(23, 59, 59, day=4), "7", "b"), at(0, day=5)),  # the same text elsewhere
    (NEW, 180, "", at(0, day=5)),
    (NEW, 181, None, at(0, day=5)),
    (NEWER, 0, timeout("10:00:00", 30), None),
    (NEWER, 0, timeout("10:00:00", 30), None),  # delivered twice
    (NEWER, 80, timeout("10:59:59", 61), None),
    (NEWER, 160, timeout("11:00:00", 5), None),
    (NEWER, 240, timeout("25:00:00", 5), None),  # no such time
]
NOTE_ROWS = [
    ("x", 1, "b a\tb"),
    ("x", 1, "b a\tb"),  # delivered twice
    ("x", 2, "é b"),
    ("y", 1, "a  B"),
    ("y", 2, None),
    ("z", 1, " "),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    logs = "log_file string, byte_offset bigint, line string, ingested_at timestamp_ntz"
    spark.createDataFrame(LOG_ROWS, logs).write.parquet(f"{folder}/api_log_lines.parquet")
    lines = "doc_name string, line_no bigint, line string"
    spark.createDataFrame(NOTE_ROWS, lines).write.parquet(f"{folder}/note_lines.parquet")
    return folder


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def test_requests_per_user_keep_ids_as_written(spark, tables):
    assert rows(access_logs.hits_per_user(spark, tables)) == [("", 1), ("007", 1), ("7", 4)]


def test_requests_per_minute(spark, tables):
    assert rows(access_logs.requests_per_minute(spark, tables)) == [
        (at(9, 0), 2), (at(9, 1), 2), (at(23, 59, day=4), 2),
    ]


def test_duplicate_lines_are_at_two_places(spark, tables):
    assert rows(access_logs.duplicate_log_lines(spark, tables)) == [(LOG_ROWS[5][2], 2)]


def test_late_lines_landed_over_an_hour_later(spark, tables):
    assert rows(access_logs.late_log_lines(spark, tables)) == [(OLD, 180, at(9, 1), at(10, 1, 1))]


def test_union_repeats_the_files_of_both_selections(spark, tables):
    found = rows(access_logs.union_log_inputs(spark, tables))
    old = [(OLD, LOG_ROWS[k][2]) for k in (0, 2, 3, 4)]
    new = [(NEW, LOG_ROWS[k][2]) for k in (5, 6, 7, 8)]
    newer = [(NEWER, LOG_ROWS[k][2]) for k in (9, 11, 12, 13)]
    assert found == sorted(old + 2 * new + newer, key=repr)


def test_gateway_timeouts_per_hour(spark, tables):
    assert rows(access_logs.gateway_timeouts_per_hour(spark, tables)) == [
        (at(10, day=6), 2, 30, 61, 45.5), (at(11, day=6), 1, 5, 5, 5.0),
    ]


def test_busiest_keys_of_each_day(spark, tables):
    assert rows(access_logs.hot_key_share(spark, tables)) == [
        (DAY, 4, "a 200 10ms", 1, "7", 2),  # four URIs with one call each: the first by bytes
        (datetime.date(2026, 3, 4), 2, "b", 2, "7", 2),
    ]


def test_latency_per_uri_and_status(spark, tables):
    assert rows(access_logs.uri_latency_profile(spark, tables)) == [
        ("a", "200", 2, 10, 15, 12.5), ("a", "500", 1, 7, 7, 7.0),
    ]


def test_word_counts_per_document(spark, tables):
    assert rows(notes.word_count_per_doc(spark, tables)) == [
        ("x", "a", 1), ("x", "b", 3), ("x", "é", 1), ("y", "B", 1), ("y", "a", 1),
    ]


def test_vocabulary_is_numbered_by_bytes(spark, tables):
    found = [tuple(r) for r in notes.token_vocabulary(spark, tables).orderBy("token_id").collect()]
    first = found[0][0]
    assert found == [(first, "B", 1, 1), (first + 1, "a", 2, 2), (first + 2, "b", 3, 2), (first + 3, "é", 1, 1)]


def test_key_terms_are_rare_elsewhere(spark, tables):
    found = notes.doc_key_terms(spark, tables, k=2).orderBy("doc_name", "rank").collect()
    assert [tuple(r)[:4] for r in found] == [("x", 1, "b", 3), ("x", 2, "é", 1), ("y", 1, "B", 1), ("y", 2, "a", 1)]
    ln2 = math.log(2)  # two documents hold words
    assert [r["score"] for r in found] == pytest.approx([3 * ln2, ln2, ln2, 0])
