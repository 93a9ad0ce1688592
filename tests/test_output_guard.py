"""Jobs refuse outputs that overlap their inputs, and leave the inputs as they were."""

from __future__ import annotations

import os
import tempfile

import pytest

from linetally.plans import access_logs, count_reports, landing, line_jobs
from linetally.sources import guard, text_files
from linetally.sources.guard import OverlappingOutputError

LOG_SCHEMA = "log_file string, byte_offset bigint, line string, ingested_at timestamp_ntz"


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _write(path: str, data: bytes) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


@pytest.mark.parametrize("inside", ["", "/report"])
@pytest.mark.parametrize(
    "job",
    [
        access_logs.uri_hit_report,
        access_logs.sorted_uri_report,
        access_logs.uri_hits_per_day,
        access_logs.log_line_quarantine,
    ],
)
def test_table_folder_with_a_space_is_safe(spark, folder, job, inside):
    table = f"{folder}/my tables/api_log_lines.parquet"
    spark.createDataFrame([("f", 0, "x:/a", None)], LOG_SCHEMA).write.parquet(table)
    before = sorted(os.listdir(table))
    with pytest.raises(OverlappingOutputError):
        job(spark, f"{folder}/my tables", output=table + inside)
    assert sorted(os.listdir(table)) == before


def test_folder_matched_by_a_pattern_is_safe(spark, folder):
    _write(f"{folder}/logs-1/a.log", b"x:/a\n")
    with pytest.raises(OverlappingOutputError):
        line_jobs.run_uri_hit_count(spark, [f"{folder}/logs*"], f"{folder}/logs-1/out")
    assert os.listdir(f"{folder}/logs-1") == ["a.log"]


def test_default_file_system_fills_missing_hosts(spark):
    settings = spark.sparkContext._jsc.hadoopConfiguration()
    earlier = settings.get("fs.defaultFS")
    settings.set("fs.defaultFS", "hdfs://nn:8020")
    try:
        for output in ("hdfs:///logs/out", "/logs/out", "hdfs://nn/logs/out"):
            with pytest.raises(OverlappingOutputError):
                guard.check_output_path(output, ["hdfs://nn:8020/logs"])
        guard.check_output_path("file:/logs/out", ["/logs"])
    finally:
        settings.set("fs.defaultFS", earlier)


def test_landing_again_replaces_files_that_became_empty(spark, folder):
    for name in ("b c.log", "50%25+1.log", "kept.log"):
        _write(f"{folder}/in/{name}", b"old\n")
    got = landing.ingest_log_files(spark, f"{folder}/in", f"{folder}/out").collect()
    assert sorted(map(tuple, got)) == [("50%25+1.log", "old"), ("b c.log", "old"), ("kept.log", "old")]
    for name in ("b c.log", "50%25+1.log"):
        _write(f"{folder}/in/{name}", b"")
    got = landing.ingest_log_files(spark, f"{folder}/in", f"{folder}/out").collect()
    assert list(map(tuple, got)) == [("kept.log", "old")]


def test_report_merge_writes_its_quarantine(spark, folder):
    rows = [("r", 1, "a\t2"), ("r", 2, "no count"), ("r", 3, "a\t3")]
    spark.createDataFrame(rows, "report_file string, line_no bigint, line string").write.parquet(
        f"{folder}/report_lines.parquet"
    )
    got = count_reports.merge_count_reports(spark, folder, quarantine=f"{folder}/bad")
    assert list(map(tuple, got.collect())) == [("a", 5)]
    bad = spark.read.parquet(f"{folder}/bad").collect()
    assert list(map(tuple, bad)) == [("r", 2, "no count")]


def test_report_reader_refuses_a_line_without_tab(spark, folder):
    _write(f"{folder}/report/part-0", b"a\rb\t1\n")
    with pytest.raises(Exception, match="without a TAB"):
        text_files.read_kv_text(spark, f"{folder}/report").collect()
