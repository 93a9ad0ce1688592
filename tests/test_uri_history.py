"""First and last days of URIs on small made-up reports and log lines."""

from __future__ import annotations

import datetime

from linetally.plans.uri_history import uri_lifecycle


def test_uri_lifecycle(spark, tmp_path):
    reports = [
        ("uri-hits.2026-02-01.txt", 1, "app/a\t5"),
        ("uri-hits.2026-02-01.txt", 1, "app/a\t5"),
        ("uri-hits.2026-02-03.txt", 1, "app/old\t1"),
        ("uri-hits.2026-02-04.txt", 1, "app/old\t0"),
        ("uri-hits.2026-02-31.txt", 1, "app/no-such-day\t1"),
        ("uri-hits.2026-02-03.txt", 2, None),
    ]
    line = "[DEFINED][2026-03-02 10:00:00,000][API_ACCESS:]UserID:1,API_Access:/"
    logs = [("f", 0, line + "app/a", None), ("f", 90, line, None), ("f", 180, "oops", None)]
    spark.createDataFrame(reports, "report_file string, line_no bigint, line string").write.parquet(
        str(tmp_path / "report_lines.parquet")
    )
    spark.createDataFrame(
        logs, "log_file string, byte_offset bigint, line string, ingested_at timestamp_ntz"
    ).write.parquet(str(tmp_path / "api_log_lines.parquet"))
    february, march = datetime.date(2026, 2, 1), datetime.date(2026, 3, 2)
    old = datetime.date(2026, 2, 3)
    assert sorted(map(tuple, uri_lifecycle(spark, str(tmp_path)).collect())) == [
        ("", march, march, 1),
        ("app/a", february, march, 2),
        ("app/old", old, old, 1),
    ]
