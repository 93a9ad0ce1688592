"""Streaming jobs on small made-up arrivals: restarts, re-deliveries and
late lines must not change the final results."""

from __future__ import annotations

import datetime
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from linetally.streaming import jobs, log_streams
from linetally.streaming.commits import SUMS_EVERY, apply_once, newest_commit
from linetally.streaming.ledger import Ledger, apply_new, hash_part

LOG_SCHEMA = "log_file string, byte_offset bigint, line string, ingested_at timestamp_ntz"
NOTE_SCHEMA = "doc_name string, line_no bigint, line string"
REPORT_SCHEMA = "report_file string, line_no bigint, line string"

T0 = datetime.datetime(2026, 3, 8, 1, 0, 0)


def _line(minute: int, user: str, uri: str) -> str:
    t = T0 + datetime.timedelta(minutes=minute)
    return f"[DEFINED][{t:%Y-%m-%d %H:%M:%S},000][API_ACCESS:]UserID:{user},API_Access:/{uri}"


# Made-up log rows in three arrivals; the third re-delivers two earlier rows
# and brings one line more than an hour late.
ARRIVALS = [
    [
        ("f1", 0, _line(0, "1", "app/a"), T0 + datetime.timedelta(seconds=3)),
        ("f1", 80, _line(0, "2", "app/a"), T0 + datetime.timedelta(seconds=4)),
        ("f1", 160, "   ", T0 + datetime.timedelta(seconds=5)),
        ("f1", 170, None, T0 + datetime.timedelta(seconds=5)),
    ],
    [
        ("f1", 200, _line(70, "1", "app/b"), T0 + datetime.timedelta(minutes=70, seconds=1)),
        ("f2", 0, "[ERROR] no uri here", T0 + datetime.timedelta(minutes=71)),
    ],
    [
        ("f1", 0, _line(0, "1", "app/a"), T0 + datetime.timedelta(seconds=3)),
        ("f1", 200, _line(70, "1", "app/b"), T0 + datetime.timedelta(minutes=70, seconds=1)),
        ("f2", 90, _line(5, "3", "app/a"), T0 + datetime.timedelta(minutes=140)),
        ("f2", 180, _line(140, "3", "app/c"), T0 + datetime.timedelta(minutes=140, seconds=2)),
    ],
]


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _arrive(spark, rows, schema, folder, n):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/in/arrival-{n:03d}")
    time.sleep(0.05)


def _run_phases(spark, arrivals, schema, folder, start):
    """Each arrival lands, then the job runs (and stops) from its checkpoint."""
    for n, rows in enumerate(arrivals):
        _arrive(spark, rows, schema, folder, n)
        for query in start(jobs.read_table_stream(spark, f"{folder}/in", schema, 1)):
            query.awaitTermination()


def test_uri_hit_count_survives_restarts_and_redelivery(spark, folder):
    _run_phases(
        spark,
        ARRIVALS,
        LOG_SCHEMA,
        folder,
        lambda s: [log_streams.stream_uri_hit_count(s, f"{folder}/out", f"{folder}/ck")],
    )
    got = sorted(map(tuple, log_streams.uri_hit_totals(spark, f"{folder}/out").collect()))
    assert got == sorted([("app/a", 3), ("app/b", 1), ("app/c", 1), ("ERROR] no uri here", 1)])


def test_new_checkpoint_goes_on_from_old_totals(spark, folder):
    first, later = ARRIVALS[0], [*ARRIVALS[0], ("f3", 0, _line(9, "4", "app/a"), T0)]
    for n, rows in enumerate([first, later]):
        spark.createDataFrame(rows, LOG_SCHEMA).write.parquet(f"{folder}/in-{n}")
        logs = jobs.read_table_stream(spark, f"{folder}/in-{n}", LOG_SCHEMA)
        log_streams.stream_uri_hit_count(
            logs, f"{folder}/state", f"{folder}/ck-{n}"
        ).awaitTermination()
    got = [tuple(r) for r in log_streams.uri_hit_totals(spark, f"{folder}/state").collect()]
    assert got == [("app/a", 3)]


def test_replayed_batch_changes_nothing(spark, folder):
    state = f"{folder}/state"
    for batch_id, rows in enumerate([ARRIVALS[0], ARRIVALS[2]]):
        batch = spark.createDataFrame(rows, LOG_SCHEMA)
        for _ in range(2):
            log_streams.apply_lines(batch, batch_id, state, log_streams.store_uri_hits)
    got = sorted(map(tuple, log_streams.uri_hit_totals(spark, state).collect()))
    assert got == [("app/a", 3), ("app/b", 1), ("app/c", 1)]


def test_batch_that_failed_before_its_commit_is_done_again(spark, folder):
    state = f"{folder}/state"
    batch = spark.createDataFrame(ARRIVALS[0], LOG_SCHEMA)

    def store_and_fail(lines, state, seq):
        log_streams.store_uri_hits(lines, state, seq)
        raise RuntimeError("lost")

    with pytest.raises(RuntimeError, match="lost"):
        log_streams.apply_lines(batch, 0, state, store_and_fail)
    assert log_streams.uri_hit_totals(spark, state).count() == 0
    log_streams.apply_lines(batch, 0, state, log_streams.store_uri_hits)
    assert [tuple(r) for r in log_streams.uri_hit_totals(spark, state).collect()] == [("app/a", 2)]


def test_log_ingest_keeps_first_arrival_once(spark, folder):
    _run_phases(
        spark,
        ARRIVALS,
        LOG_SCHEMA,
        folder,
        lambda s: [log_streams.stream_log_ingest(s, f"{folder}/state", f"{folder}/ck")],
    )
    got = log_streams.ingested_lines(spark, f"{folder}/state")
    assert got.count() == 8
    assert got.select("log_file", "byte_offset").distinct().count() == 8


def test_delayed_files_and_wrong_clocks_lose_no_line(spark, folder):
    # A line dated ten hours ahead comes first, and a file of the day before comes last.
    day = datetime.timedelta(days=1)
    arrivals = [
        [("f1", 0, _line(600, "1", "app/ahead"), T0)],
        [("f1", 90, _line(1, "1", "app/a"), T0 + datetime.timedelta(minutes=2))],
        [("f0", 0, _line(-1500, "1", "app/old"), T0 - datetime.timedelta(minutes=1499))],
    ]
    for n, rows in enumerate(arrivals):
        batch = spark.createDataFrame(rows, LOG_SCHEMA)
        log_streams.apply_lines(batch, n, f"{folder}/m", log_streams.store_minute_hits)
        log_streams.apply_lines(batch, n, f"{folder}/l", log_streams.store_lines)
    hits = log_streams.minute_hits(spark, f"{folder}/m").collect()
    assert {r["key"]: r["cnt"] for r in hits} == {"app/ahead": 1, "app/a": 1, "app/old": 1}
    assert min(r["window_start"] for r in hits) == T0 - day - datetime.timedelta(hours=1)
    assert log_streams.ingested_lines(spark, f"{folder}/l").count() == 3


def test_minute_windows_leave_out_late_lines(spark, folder):
    _run_phases(
        spark,
        ARRIVALS,
        LOG_SCHEMA,
        folder,
        lambda s: [log_streams.stream_uri_hits_per_minute(s, f"{folder}/state", f"{folder}/ck")],
    )
    got = sorted(map(tuple, log_streams.minute_hits(spark, f"{folder}/state").collect()))
    assert got == [
        (T0, "app/a", 2),
        (T0 + datetime.timedelta(minutes=70), "app/b", 1),
        (T0 + datetime.timedelta(minutes=140), "app/c", 1),
    ]
    late = log_streams.late_lines(spark, f"{folder}/state")
    assert [tuple(r) for r in late.select("log_file", "byte_offset").collect()] == [("f2", 90)]
    hourly = log_streams.late_line_counts(spark, f"{folder}/state").collect()
    hour = datetime.timedelta(hours=1)
    assert sorted(map(tuple, hourly)) == [(T0, 0), (T0 + hour, 0), (T0 + 2 * hour, 1)]
    # The newest arrival is at minute 140: windows that ended by minute 80 are final.
    final = log_streams.final_minute_hits(spark, f"{folder}/state")
    assert sorted(map(tuple, final.collect())) == got[:2]


def test_minute_hits_parse_each_line_once(spark, folder, monkeypatch):
    """Every table of a batch is written from the same parsed lines, which are released after it."""
    parsed = spark.sparkContext.accumulator(0)

    def counted(day):
        parsed.add(1)
        return day

    count = F.udf(counted, "timestamp_ntz").asNondeterministic()
    parse = log_streams.well_formed_fields
    monkeypatch.setattr(
        log_streams,
        "well_formed_fields",
        lambda *args, **kwargs: parse(*args, **kwargs).withColumn("event_time", count("event_time")),
    )
    # Made-up rows: null, blank and odd lines, no arrival time, no place, a copy, and a late line.
    rows = [
        *ARRIVALS[0],
        *ARRIVALS[2],
        ("f3", 0, _line(0, "1", ""), None),
        (None, None, _line(1, "1", "app/a"), T0),
    ]
    batch = spark.createDataFrame(rows, LOG_SCHEMA)
    kept = len(spark.sparkContext._jsc.getPersistentRDDs())
    log_streams.apply_lines(batch, 0, folder, log_streams.store_minute_hits)
    assert parsed.value == 7
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) == kept
    got = {(r["window_start"], r["key"]): r["cnt"] for r in log_streams.minute_hits(spark, folder).collect()}
    minutes = {k: T0 + datetime.timedelta(minutes=k) for k in (1, 70, 140)}
    assert got == {
        (T0, "app/a"): 2, (T0, ""): 1, (minutes[1], "app/a"): 1, (minutes[70], "app/b"): 1, (minutes[140], "app/c"): 1
    }
    hourly = sorted(map(tuple, log_streams.late_line_counts(spark, folder).collect()))
    hour = datetime.timedelta(hours=1)
    assert hourly == [(T0, 0), (T0 + hour, 0), (T0 + 2 * hour, 1)]


def test_sums_and_later_additions_are_read_together(spark, folder):
    batch = spark.createDataFrame([("a", 1)], "key string, cnt bigint")
    for n in range(SUMS_EVERY + 2):
        apply_once(
            batch, n, folder, lambda rows, seq: log_streams.URI_HITS.add(rows, folder, seq)
        )
    got = log_streams.uri_hit_totals(spark, folder).collect()
    assert [tuple(r) for r in got] == [("a", SUMS_EVERY + 2)]
    assert os.path.isdir(f"{folder}/uri_hits_sums/seq={SUMS_EVERY - 1}")


# Made-up note lines; the second arrival repeats line 1 of doc a.
NOTES = [
    [("a", 1, "x y x"), ("a", 2, None), ("b", 1, "Y\x0bz  x")],
    [("a", 1, "x y x"), ("b", 2, "new x")],
]


def test_word_count_and_first_seen_tokens(spark, folder):
    _run_phases(
        spark,
        NOTES,
        NOTE_SCHEMA,
        folder,
        lambda s: [
            jobs.stream_word_count(s, f"{folder}/wc", f"{folder}/ck-wc"),
            jobs.stream_distinct_tokens(s, f"{folder}/dt", f"{folder}/ck-dt"),
        ],
    )
    words = sorted(map(tuple, jobs.word_totals(spark, f"{folder}/wc").collect()))
    assert words == [("Y\x0bz", 1), ("new", 1), ("x", 4), ("y", 1)]
    first = jobs.first_seen_tokens(spark, f"{folder}/dt")
    assert sorted(map(tuple, first.collect())) == [("Y\x0bz", 1), ("new", 1), ("x", 1), ("y", 1)]


# Made-up report lines; the second arrival repeats one line and adds a bad one.
REPORTS = [
    [("r1", 1, "app/a\t5"), ("r1", 2, "app/b\t-2"), ("r1", 3, "app/a\t1")],
    [("r1", 1, "app/a\t5"), ("r2", 1, "app/b\t7"), ("r2", 2, "oops")],
]


def test_report_merge_and_quarantine(spark, folder):
    _run_phases(
        spark,
        REPORTS,
        REPORT_SCHEMA,
        folder,
        lambda s: [jobs.stream_report_merge(s, f"{folder}/tot", f"{folder}/ck")],
    )
    got = sorted(map(tuple, jobs.report_totals(spark, f"{folder}/tot").collect()))
    assert got == [("app/a", 6), ("app/b", 7)]
    bad = jobs.rejected_report_lines(spark, f"{folder}/tot").orderBy("report_file").collect()
    assert [(r["report_file"], r["line_no"]) for r in bad] == [("r1", 2), ("r2", 2)]


def test_landed_file_ingest_reads_each_file_once(spark, folder):
    import gzip

    root = f"{folder}/landing"
    os.makedirs(f"{root}/dt=1/_temporary/0")
    with open(f"{root}/dt=1/a.log", "wb") as fh:
        fh.write(b"\xef\xbb\xbfa1\r\na2")
    with open(f"{root}/dt=1/.a.log.crc", "wb") as fh:
        fh.write(b"xx")
    with open(f"{root}/dt=1/_temporary/0/p.log", "wb") as fh:
        fh.write(b"partial\n")

    def run():
        files = jobs.read_landing_stream(spark, f"{folder}//landing")
        jobs.stream_landed_file_ingest(files, f"{folder}/t", f"{folder}/ck").awaitTermination()

    run()
    with open(f"{root}/dt=1/b.log.gz", "wb") as fh:
        fh.write(gzip.compress(b"b1\nb\xff\n"))
    run()
    got = spark.read.parquet(f"{folder}/t").select("path", "line")
    assert sorted(map(tuple, got.collect())) == [
        ("dt=1/a.log", "a1"),
        ("dt=1/a.log", "a2"),
        ("dt=1/b.log.gz", "b1"),
        ("dt=1/b.log.gz", "b\ufffd"),
    ]
    assert got.where(F.col("path").contains("_temporary")).count() == 0


def test_readers_of_an_empty_stream_give_no_rows(spark, folder):
    assert log_streams.uri_hit_totals(spark, f"{folder}/never-written").count() == 0
    assert jobs.word_totals(spark, f"{folder}/never-written").count() == 0


def test_ledger_stays_in_few_folders(spark, folder):
    ledger = Ledger("places", "doc string, line bigint", hash_part("doc"), merge_every=3)
    new = []
    # Made-up places: each batch brings a new line and all earlier ones again, and is replayed.
    for n in range(11):
        places = [(f"d{k % 4}", k) for k in range(n + 1)]
        batch = spark.createDataFrame(places * 2, "doc string, line bigint")
        for _ in range(2):
            apply_new(batch, n, ledger, folder, lambda rows, state, seq: new.extend(rows.collect()))
    assert [tuple(row) for row in new] == places
    assert sorted(map(tuple, ledger.read(spark, folder).collect())) == sorted(places)
    folders = [path.split("/places/")[1] for path in ledger.folders(folder, 11)]
    assert folders == ["commits=1/upto=11", "commits=1/upto=10", "commits=9/upto=9"]


@pytest.mark.parametrize(("extra", "shuffles"), [([], 2), ([(None, 1), (None, None), ("d9", None)], 3)])
def test_ledger_lookup_shuffles_a_batch_once(spark, folder, extra, shuffles):
    """Only keys with nulls need a second shuffle; they too are applied once."""
    ledger = Ledger("places", "doc string, line bigint", hash_part("doc"))
    applied = [("d1", 1), ("d1", 2), *extra[:2]]
    apply_new(spark.createDataFrame(applied, "doc string, line bigint"), 0, ledger, folder, lambda *_: None)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        batch = spark.createDataFrame([*applied, *extra, ("d1", 3), ("d1", 3)], "doc string, line bigint")
        new = ledger.new_rows(batch, folder, 1)
        assert new._jdf.queryExecution().executedPlan().toString().count("Exchange ") == shuffles
        assert {(r["doc"], r["line"]) for r in new.collect()} == {("d1", 3), *extra[2:]}
        assert new.count() == len({("d1", 3), *extra[2:]})
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_a_long_stream_is_looked_up_in_few_folders():
    for seq in (1, 399, 8_000, 123_456):
        folders = log_streams.LEDGER.folders("state", seq)
        sizes = [int(path.split("commits=")[1].split("/")[0]) for path in folders]
        assert sum(sizes) == seq
        assert len(folders) < 20 * len(set(sizes)) <= 80


@pytest.mark.parametrize("n", [1, 2, 3, 4, 9])
def test_newest_commit_is_found_without_a_listing(spark, folder, n):
    batch = spark.createDataFrame([("a", 1)], "key string, cnt bigint")
    for k in range(n):
        apply_once(batch, k, folder, lambda rows, seq: None)
    os.makedirs(f"{folder}/commits/seq={n}/_temporary/0")  # a commit that was cut off
    newest = newest_commit(spark, folder)
    assert (newest["seq"], newest["batch"]) == (n - 1, n - 1)
