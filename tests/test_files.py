"""Text sources, report sinks and the path runners on files the tests write."""

from __future__ import annotations

import gzip
import os
import tempfile

import pytest
from pyspark.errors import AnalysisException

from linetally.plans import line_jobs
from linetally.sources import text_files
from linetally.sources.guard import OverlappingOutputError, check_output_path


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _write(path: str, data: bytes) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)
    return path


def _lines(df) -> list[str]:
    return sorted(r["line"] for r in df.collect())


def test_line_terminators(spark, folder):
    _write(f"{folder}/in/a.log", b"a\r\nb\rc\n\nd")
    assert _lines(text_files.scan_text_lines(spark, f"{folder}/in")) == sorted(["a", "b", "c", "", "d"])


def test_hidden_empty_gzip_and_bom(spark, folder):
    d = f"{folder}/in"
    _write(f"{d}/_h", b"hidden\n")
    _write(f"{d}/.h", b"hidden\n")
    _write(f"{d}/empty.log", b"")
    _write(f"{d}/z.log.gz", gzip.compress(b"g1\ng2\n"))
    _write(f"{d}/bom.log", b"\xef\xbb\xbfb1\nb2\n")
    assert _lines(text_files.scan_text_lines(spark, d)) == ["b1", "b2", "g1", "g2"]
    whole = {os.path.basename(r["path"]): r["content"] for r in text_files.scan_whole_files(spark, d).collect()}
    assert whole["bom.log"] == "\ufeffb1\nb2\n"
    assert whole["z.log.gz"] == "g1\ng2\n"
    listed = sorted(os.path.basename(r["path"]) for r in text_files.list_files(spark, d).collect())
    assert listed == ["bom.log", "z.log.gz"]


def test_same_path_twice_counts_twice(spark, folder):
    p = _write(f"{folder}/in/a.log", b"x\ny\n")
    assert _lines(text_files.union_inputs(spark, [p, p])) == ["x", "x", "y", "y"]


def test_invalid_utf8_groups_as_one_line(spark, folder):
    _write(f"{folder}/in/a.log", b"a\xffb\na\xfeb\n")
    lines = text_files.scan_text_lines(spark, f"{folder}/in")
    assert {r["line"] for r in lines.collect()} == {"a\ufffdb"}


def test_missing_input(spark, folder):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        text_files.scan_text_lines(spark, f"{folder}/nope").collect()


def test_raw_keys_round_trip(spark, folder):
    rows = [("", 1), ("  padded  ", 2), ("a\tb", 3), ('say "hi", ok', 4), ("日本", 5)]
    counts = spark.createDataFrame(rows, "key string, cnt bigint")
    out = f"{folder}/report"
    text_files.write_kv_text(counts, out, single_file=True)
    body = b"".join(
        open(os.path.join(out, f), "rb").read() for f in sorted(os.listdir(out)) if f.startswith("part-")
    )
    expected = sorted(rows, key=lambda r: r[0].encode())
    assert body == b"".join(f"{k}\t{c}\n".encode() for k, c in expected)
    assert sorted(map(tuple, text_files.read_kv_text(spark, out).collect())) == sorted(rows)
    assert os.path.exists(os.path.join(out, "_SUCCESS"))


def test_save_modes(spark, folder):
    out = f"{folder}/report"
    first = spark.createDataFrame([("a", 1), ("b", 2)], "key string, cnt bigint")
    second = spark.createDataFrame([("c", 3)], "key string, cnt bigint")
    text_files.write_kv_text(first, out)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        text_files.write_kv_text(second, out)
    assert sorted(map(tuple, text_files.read_kv_text(spark, out).collect())) == [("a", 1), ("b", 2)]
    text_files.write_kv_text(second, out, mode="overwrite")
    assert [tuple(r) for r in text_files.read_kv_text(spark, out).collect()] == [("c", 3)]


def test_empty_result_writes_success_marker(spark, folder):
    out = f"{folder}/report"
    text_files.write_kv_text(spark.createDataFrame([], "key string, cnt bigint"), out)
    assert os.path.exists(os.path.join(out, "_SUCCESS"))
    assert text_files.read_kv_text(spark, out).count() == 0


def test_output_overlap_guard(folder):
    check_output_path(f"{folder}/out", [f"{folder}/in"])
    for bad in (f"{folder}/in", folder, f"{folder}/in/sub", f"file:{folder}/in/../in"):
        with pytest.raises(OverlappingOutputError):
            check_output_path(bad, [f"{folder}/in"])


def test_runner_rejects_output_inside_input(spark, folder):
    _write(f"{folder}/in/a.log", b"x:/a\n")
    with pytest.raises(OverlappingOutputError):
        line_jobs.run_uri_hit_count(spark, [f"{folder}/in"], f"{folder}/in/out")
    assert os.listdir(f"{folder}/in") == ["a.log"]


def test_first_field_usage_and_repeats(spark, folder):
    p = _write(f"{folder}/in/a.txt", b"k v\nk w\n one\nsolo\na\tb c\n")
    with pytest.raises(line_jobs.UsageError):
        line_jobs.run_first_field_count(spark, p)
    out = f"{folder}/out"
    got = line_jobs.run_first_field_count(spark, p, p, out)
    assert sorted(map(tuple, got.collect())) == [("a\tb", 2), ("k", 4)]


def test_distinct_tokens_refuses_existing_output(spark, folder):
    p = _write(f"{folder}/in/a.txt", b"a  a A,\nb\x0bc\tz\n")
    out = f"{folder}/out"
    got = line_jobs.run_distinct_tokens(spark, [p], out)
    assert sorted(map(tuple, got.collect())) == [("A,", 1), ("a", 1), ("b\x0bc", 1), ("z", 1)]
    before = sorted(os.listdir(out))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        line_jobs.run_distinct_tokens(spark, [p], out)
    assert sorted(os.listdir(out)) == before
    words = line_jobs.run_word_count(spark, [p], f"{folder}/wc")
    assert sorted(map(tuple, words.collect())) == [("A,", 1), ("a", 2), ("b\x0bc", 1), ("z", 1)]


def test_strict_runner_fails_without_touching_output(spark, folder):
    p = _write(f"{folder}/in/a.log", b"x:/a\n   \n")
    out = f"{folder}/out"
    _write(f"{out}/part-00000", b"old\t1\n")
    with pytest.raises(Exception, match=r"blank line in strict mode of .*a\.log"):
        line_jobs.run_uri_hit_count(spark, [p], out, strict=True)
    assert open(f"{out}/part-00000", "rb").read() == b"old\t1\n"
    line_jobs.run_uri_hit_count(spark, [p], out)
    assert sorted(map(tuple, text_files.read_kv_text(spark, out).collect())) == [("a", 1)]


# Hit counts of a skewed 25-URI report; the URIs are invented for the test.
#: a few busy URIs and a long tail, by a rule
SKEWED_COUNTS = [900 // (n * n + 1) + 1 for n in range(25)]
SKEWED_URIS = [f"app/res{i:02d}/{'get' if i % 2 else 'Get'}" for i in range(25)]


def test_skewed_uri_report_bytes(spark, folder):
    lines = []
    for n, (uri, count) in enumerate(zip(SKEWED_URIS, SKEWED_COUNTS)):
        for k in range(count):
            # Made-up user ids and times; the busy URIs repeat identical lines.
            line = f"[DEFINED][2024-01-01 08:15:{k % 60:02d},{n:03d}][API_ACCESS:]UserID:10000000000{k % 7:05d},API_Access:/{uri}"
            lines.append(line)
    for i in range(3):
        _write(f"{folder}/in/api.log.{i}", "".join(x + "\n" for x in lines[i::3]).encode())
    out = f"{folder}/report"
    line_jobs.run_uri_hit_count(spark, [f"{folder}/in"], out, single_file=True)
    parts = [f for f in sorted(os.listdir(out)) if f.startswith("part-")]
    assert len(parts) == 1
    body = open(os.path.join(out, parts[0]), "rb").read()
    expected = sorted(zip(SKEWED_URIS, SKEWED_COUNTS), key=lambda r: r[0].encode())
    assert body == b"".join(f"{u}\t{c}\n".encode() for u, c in expected)


def test_land_lines_replaces_relanded_files(spark, folder):
    dest = f"{folder}/landed"
    a = spark.createDataFrame([("a.log", "1"), ("a.log", "1"), ("b.log", "2")], "source_file string, line string")
    text_files.land_lines(a, dest)
    again = spark.createDataFrame([("a.log", "3")], "source_file string, line string")
    text_files.land_lines(again, dest)
    got = sorted(map(tuple, text_files.read_landed_lines(spark, dest).collect()))
    assert got == [("a.log", "3"), ("b.log", "2")]


def test_ingest_log_files_lands_each_line_once(spark, folder):
    from linetally.plans.landing import ingest_log_files

    _write(f"{folder}/in/a.log", b"x\r\ny\n")
    _write(f"{folder}/in/b.log.gz", gzip.compress(b"z\nz\n"))
    _write(f"{folder}/in/_SUCCESS", b"")
    dest = f"{folder}/landed"
    ingest_log_files(spark, f"{folder}/in", dest)
    got = sorted(map(tuple, ingest_log_files(spark, f"{folder}/in", dest).collect()))
    assert got == [("a.log", "x"), ("a.log", "y"), ("b.log.gz", "z"), ("b.log.gz", "z")]
    with pytest.raises(OverlappingOutputError):
        ingest_log_files(spark, f"{folder}/in", f"{folder}/in/landed")


def test_overlap_guard_on_cluster_paths():
    check_output_path("hdfs://nn1/reports/out", ["hdfs://nn1/logs/2026"])
    check_output_path("hdfs://nn2/logs/2026/out", ["hdfs://nn1/logs/2026"])
    for bad in ("hdfs://nn1/logs/2026/out", "hdfs://nn1/logs", "hdfs://nn1/logs/2026/"):
        with pytest.raises(OverlappingOutputError):
            check_output_path(bad, ["hdfs://nn1/logs/2026"])
    with pytest.raises(OverlappingOutputError):
        check_output_path("s3a://bucket/data", ["s3a://bucket/data/part-0.parquet"])
