"""Counting jobs over plain text lines, and runners that read text files and
write ``key<TAB>count`` reports.

The jobs take any DataFrame with a ``line`` column, so they run on text
files and on table columns alike; every input line counts (identical lines
included) and null lines are skipped. The runners read one or more input
paths (a path given twice is read twice), refuse an output that overlaps an
input, compute the counts once under the checkpoint folder, and only then
write the sorted report.

``uri_hit_count``
    hits per URI: the trimmed line after its first ':/'. Blank lines are
    skipped, or fail the job in strict mode.
``first_field_count``
    lines per first space-delimited field.
``distinct_tokens``
    each distinct whitespace-separated token once, with the value 1.
``word_count``
    occurrences per token.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.text import extract_first_field, trim_line, uri_of_trimmed
from linetally.operators.aggregate import count_by_key, distinct_keys
from linetally.operators.lines import tokenize
from linetally.operators.parse import uri_rows
from linetally.plans.reporting import publish_report
from linetally.plans.workspace import new_scratch
from linetally.sources.guard import check_output_path
from linetally.sources.text_files import scan_text_lines


class UsageError(ValueError):
    """A runner was called with too few paths."""


def uri_hit_count(lines: DataFrame, strict: bool = False) -> DataFrame:
    """``(key, cnt)``: hits per URI; ``strict`` fails the job on a blank line and
    names its file if ``lines`` have a ``path``."""
    if not strict:
        return count_by_key(uri_rows(lines.select("line")), "key")
    path = F.col("path") if "path" in lines.columns else F.lit(None).cast("string")
    present = lines.where(F.col("line").isNotNull()).select(
        path.alias("_path"), trim_line("line").alias("_trimmed")
    )
    key = F.when(
        F.col("_trimmed") == "",
        F.raise_error(F.concat_ws(" of ", F.lit("blank line in strict mode"), "_path")),
    ).otherwise(uri_of_trimmed("_trimmed"))
    return count_by_key(present.select(key.alias("key")), "key")


def first_field_count(lines: DataFrame) -> DataFrame:
    """``(key, cnt)``: lines per first space-delimited field, raw and untrimmed."""
    fields = lines.select(extract_first_field("line").alias("key")).where(F.col("key").isNotNull())
    return count_by_key(fields, "key")


def distinct_tokens(lines: DataFrame) -> DataFrame:
    """``(key, 1)`` for each distinct token."""
    return distinct_keys(tokenize(lines.where(F.col("line").isNotNull()), "line"), "token")


def word_count(lines: DataFrame) -> DataFrame:
    """``(key, cnt)``: occurrences per token; a token twice on a line counts 2."""
    return count_by_key(tokenize(lines.where(F.col("line").isNotNull()), "line"), "token")


def _run(
    spark: SparkSession,
    name: str,
    inputs: Sequence[str],
    output: str,
    job,
    mode: str,
    single_file: bool,
) -> DataFrame:
    check_output_path(output, inputs)
    lines = scan_text_lines(spark, list(inputs))
    return publish_report(
        job(lines),
        output,
        new_scratch(spark, name),
        inputs=(lines,),
        mode=mode,
        single_file=single_file,
    )


def run_uri_hit_count(
    spark: SparkSession,
    inputs: Sequence[str],
    output: str,
    strict: bool = False,
    single_file: bool = False,
) -> DataFrame:
    """Count URI hits over text inputs; replace any earlier report at ``output``."""
    return _run(
        spark,
        "uri_hit_count",
        inputs,
        output,
        lambda lines: uri_hit_count(lines, strict),
        "overwrite",
        single_file,
    )


def run_first_field_count(spark: SparkSession, *paths: str, single_file: bool = False) -> DataFrame:
    """``paths`` are one or more inputs followed by the output; fewer than two
    paths is a usage error. Earlier output is replaced."""
    if len(paths) < 2:
        raise UsageError("usage: run_first_field_count(spark, <in> [<in>...], <out>)")
    *inputs, output = paths
    return _run(
        spark, "first_field_count", inputs, output, first_field_count, "overwrite", single_file
    )


def run_distinct_tokens(
    spark: SparkSession, inputs: Sequence[str], output: str, single_file: bool = False
) -> DataFrame:
    """List distinct tokens; fails with PATH_ALREADY_EXISTS if ``output`` exists."""
    return _run(
        spark, "distinct_tokens", inputs, output, distinct_tokens, "errorifexists", single_file
    )


def run_word_count(
    spark: SparkSession, inputs: Sequence[str], output: str, single_file: bool = False
) -> DataFrame:
    """Count token occurrences over text inputs; replace any earlier report."""
    return _run(spark, "word_count", inputs, output, word_count, "overwrite", single_file)
