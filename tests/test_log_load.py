"""Loading landed files: every line once, however often and in whatever parts it runs."""

from __future__ import annotations

import datetime
import gzip

from linetally.plans import log_load as L

SCHEMA = "path string, modified_at timestamp_ntz, content binary"


def call(time: str, uri: str) -> str:
    return f"[DEFINED][{time}][API_ACCESS:]UserID:1,API_Access:/{uri}"


MORNING, EVENING = "2026-03-02 08:00:00,000", "2026-03-02 20:00:00,000"
# Made-up files: damaged lines, gzip, an empty one and a hidden one.
FIRST = [
    ("in/a.log", f"{call(EVENING, 'x')}\n{call(MORNING, 'x')}\r\n\noops\n".encode()),
    ("in/b.log.gz", gzip.compress(call("2026-03-03 09:00:00,000", "y").encode())),
    ("in/empty.log", b""),
    ("in/_part.log", call(MORNING, "hidden").encode()),
]
SECOND = [("in/c.log", f"{call(MORNING, 'x')}\n{call(MORNING, 'z')}\n".encode())]


def files(spark, rows):
    return spark.createDataFrame([(path, None, bytearray(data)) for path, data in rows], SCHEMA)


def state(spark, store):
    """Everything the store holds, without the numbers of the loads."""
    return (
        sorted(map(tuple, L.loaded_lines(spark, store).drop("load").collect())),
        sorted(map(tuple, L.rejected_lines(spark, store).drop("load").collect())),
        sorted(map(tuple, L.loaded_uri_hits(spark, store).collect())),
        sorted(map(str, L.load_audit(spark, store).drop("load").collect())),
    )


def test_a_file_is_loaded_once(spark, tmp_path):
    store = str(tmp_path / "store")
    audit = sorted(map(tuple, L.load_log_files(files(spark, FIRST), store).collect()))
    at = lambda day, hour: datetime.datetime(2026, 3, day, hour)
    assert audit == [
        ("in/a.log", 4, 2, 2, at(2, 8), at(2, 20)),
        ("in/b.log.gz", 1, 1, 0, at(3, 9), at(3, 9)),
        ("in/empty.log", 0, 0, 0, None, None),
    ]
    assert sorted(map(tuple, L.rejected_lines(spark, store).drop("load").collect())) == [
        ("in/a.log", 3, ""), ("in/a.log", 4, "oops")
    ]
    before = state(spark, store)
    L.load_log_files(files(spark, FIRST), store)
    assert state(spark, store) == before

    L.load_log_files(files(spark, FIRST + SECOND), store)
    hits = {(r["log_date"].day, r["uri"]): r["hits"] for r in L.loaded_uri_hits(spark, store).collect()}
    assert hits == {(2, "x"): 3, (2, "z"): 1, (3, "y"): 1}
    assert sorted(r["load"] for r in L.load_audit(spark, store).collect()) == [0, 0, 0, 1]


def test_a_load_that_stopped_is_done_again(spark, tmp_path, monkeypatch):
    whole, broken = str(tmp_path / "whole"), str(tmp_path / "broken")
    for rows in (FIRST, FIRST + SECOND):
        L.load_log_files(files(spark, rows), whole)
    L.load_log_files(files(spark, FIRST), broken)
    before = state(spark, broken)
    with monkeypatch.context() as patch:  # stops once lines, rejected lines and hits are written

        def stop(*_):
            raise RuntimeError("stopped")

        patch.setattr(L.F, "count_if", stop)
        try:
            L.load_log_files(files(spark, FIRST + SECOND), broken)
        except RuntimeError:
            pass
    assert state(spark, broken)[0] == before[0] and state(spark, broken)[3] == before[3]
    L.load_log_files(files(spark, FIRST + SECOND), broken)
    assert state(spark, broken) == state(spark, whole)


def test_no_files(spark, tmp_path):
    store = str(tmp_path / "store")
    assert L.load_log_files(files(spark, []), store).isEmpty()
    assert L.loaded_lines(spark, store).isEmpty() and L.loaded_uri_hits(spark, store).isEmpty()
    assert L.load_log_files(files(spark, [("a.log", b"oops")]), store).collect()[0]["rejected"] == 1


def test_audit_of_the_landed_files(spark, data_root):
    from linetally.plans.landing import file_line_counts

    tables = f"{data_root}/sf0.01"
    counts = {row["path"]: row["n_lines"] for row in file_line_counts(spark, tables).collect()}
    audit = L.log_load(spark, tables).collect()
    assert {row["path"]: row["lines"] for row in audit} == counts
    assert all(row["loaded"] + row["rejected"] == row["lines"] for row in audit)
