"""Landed-file jobs against a plain-Python reading of the same files."""

from __future__ import annotations

import collections
import gzip
import os
import pathlib
import re

import pyarrow.parquet as pq
import pytest

from linetally.plans import landing as L
from linetally.sources.text_files import land_lines, landed_folders

HIDDEN = re.compile(r"(^|/)[_.]")


def python_files(tables_dir: str) -> dict[str, list[str] | None]:
    """path -> decoded lines, for visible files (None marks none)."""
    table = pq.read_table(os.path.join(tables_dir, "landed_files.parquet")).to_pylist()
    out = {}
    for row in table:
        if HIDDEN.search(row["path"]):
            continue
        data = row["content"]
        if row["path"].endswith(".gz"):
            data = gzip.decompress(data)
        text = data.decode("utf-8", "replace")
        if text.startswith("\ufeff"):
            text = text[1:]
        # Lines end at LF, CR or CRLF only; a final terminator adds no line.
        out[row["path"]] = re.split(r"\r\n|\r|\n", re.sub(r"(\r\n|\r|\n)\Z", "", text)) if text else []
    return out


def python_uri(line: str) -> str | None:
    t = line.strip("".join(chr(c) for c in range(0x21)))
    if t == "":
        return None
    return t[t.find(":/") + 2 :] if ":/" in t else t[1:]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def landed(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no table set {request.param}")
    return path, python_files(path)


def test_scan_text_lines(spark, landed):
    path, files = landed
    got = collections.Counter(map(tuple, L.scan_text_lines(spark, path).collect()))
    want = collections.Counter((p, line) for p, lines in files.items() for line in lines)
    assert got == want


def test_file_line_counts(spark, landed):
    path, files = landed
    got = {r["path"]: (r["n_lines"], r["n_chars"]) for r in L.file_line_counts(spark, path).collect()}
    want = {p: (len(lines), sum(len(x) for x in lines)) for p, lines in files.items()}
    assert got == want


def test_read_whole_files(spark, landed):
    path, _ = landed
    table = pq.read_table(os.path.join(path, "landed_files.parquet")).to_pylist()
    want = {}
    for row in table:
        if HIDDEN.search(row["path"]) or not row["content"]:
            continue
        data = gzip.decompress(row["content"]) if row["path"].endswith(".gz") else row["content"]
        want[row["path"]] = data.decode("utf-8", "replace")
    got = {r["path"]: r["content"] for r in L.read_whole_files(spark, path).collect()}
    assert got == want


def test_ingest_logs_keeps_every_line_once(spark, landed):
    path, files = landed
    got = collections.Counter(map(tuple, L.ingest_logs(spark, path).collect()))
    want = collections.Counter(
        (p.rsplit("/", 1)[-1], line) for p, lines in files.items() for line in lines
    )
    assert got == want


def test_uri_hits_from_landed_files(spark, landed):
    path, files = landed
    want = collections.Counter(
        u for lines in files.values() for u in map(python_uri, lines) if u is not None
    )
    got = L.uri_hits_from_landed_files(spark, path).collect()
    assert {r["key"]: r["cnt"] for r in got} == dict(want)
    keys = [r["key"].encode("utf-8") for r in got]
    assert keys == sorted(keys)


def test_decoding_of_built_file_rows(spark):
    import datetime

    from linetally.sources.file_table import file_line_stats, file_lines, listed_files

    t = datetime.datetime(2026, 3, 2, 1, 0, 0)
    # Made-up files: gzip with a BOM and CRLF, an empty gzip, lone terminators,
    # truncated UTF-8 sequences, and hidden names at several depths.
    files = [
        ("in/a.log.gz", gzip.compress(b"\xef\xbb\xbfx\r\ny\r\n")),
        ("in/empty.gz", gzip.compress(b"")),
        ("in/n.log", b"\n"),
        ("in/crlf.log", b"\r\n\r\n"),
        ("in/cr.log", b"a\rb"),
        ("in/bad.log", b"\xe2\x82 \xf0\x9f\x98 ok\xff\n"),
        ("in/.hidden/x.log", b"no\n"),
        ("_tmp/x.log", b"no\n"),
        ("in/sub/_part.log", b"no\n"),
        ("in/zero.log", b""),
    ]
    df = spark.createDataFrame(
        [(p, t, bytearray(c)) for p, c in files], "path string, modified_at timestamp_ntz, content binary"
    )
    want = {}
    for path, content in files:
        if HIDDEN.search(path):
            continue
        data = gzip.decompress(content) if path.endswith(".gz") else content
        text = data.decode("utf-8", "replace").removeprefix("\ufeff")
        want[path] = re.split(r"\r\n|\r|\n", re.sub(r"(\r\n|\r|\n)\Z", "", text)) if text else []
    got = collections.defaultdict(list)
    for r in file_lines(df, line_no="line_no").orderBy("path", "line_no").collect():
        got[r["path"]].append(r["line"])
    assert dict(got) == {p: lines for p, lines in want.items() if lines}
    assert want["in/n.log"] == [""] and want["in/crlf.log"] == ["", ""]
    stats = {r["path"]: (r["n_lines"], r["n_chars"]) for r in file_line_stats(df).collect()}
    assert stats == {p: (len(v), sum(map(len, v))) for p, v in want.items()}
    listed = {r["path"] for r in listed_files(df).collect()}
    assert listed == {p for p, c in files if not HIDDEN.search(p) and c}


def test_files_are_decoded_once(spark, landed):
    path, _ = landed
    for job in (L.scan_text_lines, L.read_whole_files):
        plan = job(spark, path)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("ArrowEvalPython") == 1


def test_landed_lines_keep_their_order(spark, tmp_path):
    """A file that many tasks read lands in their order, beside files that share a task."""
    sources = {"big.log": 40_000, "b.log": 300, "a.log": 500, "name = of 1%2B+é.log": 3}
    for name, n in sources.items():
        (tmp_path / "in").mkdir(exist_ok=True)
        (tmp_path / "in" / name).write_text("".join(f"{name} line {k}\n" for k in range(n)), encoding="utf-8")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        stored = L.ingest_log_files(spark, str(tmp_path / "in"), str(tmp_path / "store"))
        assert {(r[0], r[1]) for r in stored.groupBy("source_file").count().collect()} == set(sources.items())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    folders = landed_folders(spark, str(tmp_path / "store")).collect()
    parts = {r["source_file"]: sorted(pathlib.Path(r["folder"].removeprefix("file:")).glob("part-*")) for r in folders}
    assert len(parts["big.log"]) > 4
    for name, n in sources.items():
        lines = "".join(part.read_text(encoding="utf-8") for part in parts[name]).splitlines()
        assert lines == [f"{name} line {k}" for k in range(n)]


def test_stored_folders_are_found_without_reading_lines(spark, tmp_path):
    lines = spark.createDataFrame([("2026-03-02", "a"), ("10", "b")], "source_file string, line string")
    land_lines(lines, str(tmp_path / "store"))
    folders = landed_folders(spark, str(tmp_path / "store"))
    assert sorted(r["source_file"] for r in folders.collect()) == ["10", "2026-03-02"]
    plan = folders._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<path:string>" in plan
