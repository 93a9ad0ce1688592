"""Each batch job over the stored tables against its DuckDB statement."""

from __future__ import annotations

import os

import pytest

from linetally.plans import access_logs as A
from linetally.plans import count_reports as C
from linetally.plans import landing as L
from linetally.plans import log_table as T
from linetally.plans import notes as N
from linetally.plans import log_messages
from linetally.plans import traffic_patterns as P
from linetally.plans import uri_paths
from linetally.plans import user_traffic as U
from tests.conftest import assert_same_rows, duck_for

JOBS = [
    (A.trim_lines, A.TRIMMED_LINES_SQL),
    (A.extract_uris, A.EXTRACTED_URIS_SQL),
    (A.uri_hit_report, A.URI_HIT_COUNTS_SQL),
    (A.distinct_uris, A.DISTINCT_URIS_SQL),
    (A.sorted_uri_report, A.SORTED_URI_REPORT_SQL),
    (A.top_uris, A.TOP_URIS_SQL),
    (A.uri_hits_per_file, A.URI_HITS_PER_FILE_SQL),
    (A.uri_hits_per_day, A.URI_HITS_PER_DAY_SQL),
    (A.count_lines_per_file, A.LINES_PER_FILE_SQL),
    (A.requests_per_day, A.REQUESTS_PER_FIRST_FIELD_SQL),
    (A.hits_per_user, A.HITS_PER_USER_SQL),
    (A.distinct_users_per_uri, A.DISTINCT_USERS_PER_URI_SQL),
    (A.user_id_kinds, A.USER_ID_KINDS_SQL),
    (A.requests_per_minute, A.REQUESTS_PER_MINUTE_SQL),
    (A.user_sessions, A.USER_SESSIONS_SQL),
    (A.duplicate_log_lines, A.DUPLICATE_LOG_LINES_SQL),
    (A.late_log_lines, A.LATE_LOG_LINES_SQL),
    (A.log_line_quarantine, A.QUARANTINED_LOG_LINES_SQL),
    (A.union_log_inputs, A.UNION_LOG_INPUTS_SQL),
    (A.write_overwrite, A.URI_HIT_COUNTS_SQL),
    (A.write_error_if_exists, A.FIRST_DAY_URI_HIT_COUNTS_SQL),
    (A.write_text_lines_round_trip, A.WRITTEN_LINES_SQL),
    (A.gateway_timeouts_per_hour, A.GATEWAY_TIMEOUTS_PER_HOUR_SQL),
    (A.uri_latency_profile, A.URI_LATENCY_PROFILE_SQL),
    (A.hot_key_share, A.HOT_KEY_SHARE_SQL),
    (T.access_log_table, T.ACCESS_LOG_TABLE_SQL),
    (T.log_coverage_gaps, T.LOG_COVERAGE_GAPS_SQL),
    (U.uri_call_flow, U.URI_CALL_FLOW_SQL),
    (U.user_peak_rates, U.USER_PEAK_RATES_SQL),
    (P.requests_before_timeouts, P.REQUESTS_BEFORE_TIMEOUTS_SQL),
    (P.traffic_changes, P.TRAFFIC_CHANGES_SQL),
    (uri_paths.frequent_uri_paths, uri_paths.FREQUENT_URI_PATHS_SQL),
    (N.lines_with_first_field, N.LINES_WITH_FIRST_FIELD_SQL),
    (N.first_fields, N.FIRST_FIELDS_SQL),
    (N.tokenize_lines, N.TOKENIZED_LINES_SQL),
    (N.first_field_report, N.FIRST_FIELD_COUNTS_SQL),
    (N.distinct_token_report, N.DISTINCT_TOKENS_SQL),
    (N.word_count_report, N.WORD_COUNTS_SQL),
    (N.token_vocabulary, N.TOKEN_VOCABULARY_SQL),
    (N.word_count_per_doc, N.WORD_COUNT_PER_DOC_SQL),
    (N.doc_key_terms, N.DOC_KEY_TERMS_SQL),
    (N.token_collocations, N.TOKEN_COLLOCATIONS_SQL),
    (log_messages.line_templates, log_messages.LINE_TEMPLATES_SQL),
    (C.read_count_reports, C.VALID_REPORT_LINES_SQL),
    (C.report_line_quarantine, C.INVALID_REPORT_LINES_SQL),
    (C.merge_count_reports, C.MERGED_REPORT_COUNTS_SQL),
    (C.write_kv_text_round_trip, C.REPORT_ROWS_SQL),
    (C.uri_totals_all_days, C.URI_TOTALS_ALL_DAYS_SQL),
    (L.list_log_files, L.LISTED_FILES_SQL),
]

TABLE_SETS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=TABLE_SETS)
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no table set {request.param}")
    return path, duck_for(path)


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql(spark, tables, job, sql):
    path, con = tables
    assert_same_rows(job(spark, path), con, sql)


def test_strict_report_fails_on_blank_lines(spark, tables):
    path, con = tables
    blanks = con.sql(
        f"SELECT count(*) FROM api_log_lines WHERE line IS NOT NULL AND {A.TRIMMED_SQL} = ''"
    ).fetchall()[0][0]
    if blanks == 0:
        assert_same_rows(A.uri_hit_report_strict(spark, path), con, A.URI_HIT_COUNTS_SQL)
    else:
        with pytest.raises(Exception, match="blank log line at"):
            A.uri_hit_report_strict(spark, path).collect()


def test_counts_sum_to_non_blank_lines(spark, tables):
    path, con = tables
    total = sum(r["cnt"] for r in A.uri_hit_report(spark, path).collect())
    expected = con.sql(
        f"SELECT count(*) FROM (SELECT DISTINCT log_file, byte_offset, line FROM api_log_lines) "
        f"WHERE line IS NOT NULL AND {A.TRIMMED_SQL} <> ''"
    ).fetchall()[0][0]
    assert total == expected


def test_per_file_counts_merge_into_the_report(spark, tables):
    from linetally.operators import merge_counts

    path, _ = tables
    per_file = A.uri_hits_per_file(spark, path).select("key", "cnt")
    merged = sorted(map(tuple, merge_counts(per_file).collect()))
    whole = sorted(map(tuple, A.uri_hit_report(spark, path).collect()))
    assert merged == whole


def test_quarantine_and_clean_lines_partition_all_lines(spark, tables):
    path, con = tables
    quarantined = A.log_line_quarantine(spark, path).count()
    well_formed = con.sql(
        f"SELECT count(*) FROM ({A.WELL_FORMED_LOG_LINES_SQL})"
    ).fetchall()[0][0]
    physical = con.sql("SELECT count(DISTINCT (log_file, byte_offset)) FROM api_log_lines").fetchall()[0][0]
    assert quarantined + well_formed == physical


TIME_JOBS = [
    (A.requests_per_minute, A.REQUESTS_PER_MINUTE_SQL),
    (A.gateway_timeouts_per_hour, A.GATEWAY_TIMEOUTS_PER_HOUR_SQL),
    (A.late_log_lines, A.LATE_LOG_LINES_SQL),
    (A.user_sessions, A.USER_SESSIONS_SQL),
    (A.uri_hits_per_day, A.URI_HITS_PER_DAY_SQL),
]


@pytest.mark.parametrize("job,sql", TIME_JOBS, ids=[j.__name__ for j, _ in TIME_JOBS])
def test_time_jobs_ignore_the_session_time_zone(spark, data_root, job, sql):
    # The tables span the 2026-03-08 daylight-saving change of this zone.
    path = os.path.join(data_root, "sf0.01")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert_same_rows(job(spark, path), duck_for(path), sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_distinct_token_report_refuses_existing_output(spark, data_root, tmp_path):
    from pyspark.errors import AnalysisException

    path = os.path.join(data_root, "sf0.001")
    out = tmp_path / "report"
    out.mkdir()
    (out / "part-00000").write_bytes(b"old\t1\n")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        N.distinct_token_report(spark, path, output=str(out))
    assert sorted(p.name for p in out.iterdir()) == ["part-00000"]
    assert (out / "part-00000").read_bytes() == b"old\t1\n"


def test_report_output_may_not_overlap_its_input(spark, data_root, tmp_path):
    import shutil

    from linetally.sources.guard import OverlappingOutputError

    tables = tmp_path / "tables"
    tables.mkdir()
    shutil.copy(os.path.join(data_root, "sf0.001", "api_log_lines.parquet"), tables)
    with pytest.raises(OverlappingOutputError):
        A.uri_hit_report(spark, str(tables), output=str(tables / "api_log_lines.parquet"))
    with pytest.raises(OverlappingOutputError):
        A.uri_hit_report(spark, str(tables), output=str(tmp_path))
    assert sorted(p.name for p in tables.iterdir()) == ["api_log_lines.parquet"]


def test_per_day_report_replaces_only_present_days(spark, data_root, tmp_path):
    path = os.path.join(data_root, "sf0.001")
    out = str(tmp_path / "per-day")
    # An earlier run left a day that the current input does not hold.
    spark.createDataFrame(
        [("2026-01-01", "old/uri", 5)], "day string, key string, cnt bigint"
    ).selectExpr("CAST(day AS DATE) AS day", "key", "cnt").write.partitionBy("day").parquet(out)
    first = sorted(map(tuple, A.uri_hits_per_day(spark, path, output=out).collect()))
    again = sorted(map(tuple, A.uri_hits_per_day(spark, path, output=out).collect()))
    assert first == again
    old = spark.read.parquet(out).where("key = 'old/uri'").collect()
    assert [r["cnt"] for r in old] == [5]
    assert_same_rows(
        spark.createDataFrame(first, "day date, key string, cnt bigint"),
        duck_for(path),
        A.URI_HITS_PER_DAY_SQL,
    )


def test_sorted_report_as_one_file(spark, data_root, tmp_path):
    path = os.path.join(data_root, "sf0.001")
    out = tmp_path / "sorted"
    rows = A.sorted_uri_report(spark, path, output=str(out), single_file=True).collect()
    parts = sorted(p for p in out.iterdir() if p.name.startswith("part-"))
    assert len(parts) == 1
    body = parts[0].read_bytes()
    ordered = sorted(rows, key=lambda r: r["pos"])
    assert body == b"".join(f"{r['key']}\t{r['cnt']}\n".encode() for r in ordered)
    keys = [r["key"].encode() for r in ordered]
    assert keys == sorted(keys) and [r["pos"] for r in ordered] == list(range(len(rows)))


def test_report_part_files_concatenate_in_key_order(spark, data_root, tmp_path):
    path = os.path.join(data_root, "sf0.01")
    out = tmp_path / "report"
    rows = A.uri_hit_report(spark, path, output=str(out)).collect()
    body = b"".join(p.read_bytes() for p in sorted(out.iterdir()) if p.name.startswith("part-"))
    lines = body.split(b"\n")[:-1]
    keys = [line.rsplit(b"\t", 1)[0] for line in lines]
    assert keys == sorted(keys)
    assert len(lines) == len(rows)
    assert (out / "_SUCCESS").exists()
