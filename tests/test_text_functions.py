"""Edge cases of the line functions: trimming, URI cutting, first fields, tokens."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from linetally.functions import (
    extract_first_field,
    extract_uri,
    has_first_field,
    tokens,
    trim_line,
)

# Made-up lines with their expected (uri, first field or None, tokens).
EDGE_CASES = [
    ("k v:/a/b", "a/b", "k", ["k", "v:/a/b"]),
    ("\t x:/a \t", "a", "\t", ["x:/a"]),
    ("GET http://h/p?q=1", "/h/p?q=1", "GET", ["GET", "http://h/p?q=1"]),
    ("a:/b:/c", "b:/c", None, ["a:/b:/c"]),
    ("x:/A 200", "A 200", "x:/A", ["x:/A", "200"]),
    ("x:/", "", None, ["x:/"]),
    ("no marker", "o marker", "no", ["no", "marker"]),
    ("z", "", None, ["z"]),
    ("", None, None, []),
    ("   ", None, None, []),
    (" a b", " b", None, ["a", "b"]),
    ("a\tb c", "\tb c", "a\tb", ["a", "b", "c"]),
    ("a  a A,", "  a A,", "a", ["a", "a", "A,"]),
    ("a\fb\u000bc", "\fb\u000bc", None, ["a", "b\u000bc"]),
    ("x:/a\u00a0", "a\u00a0", None, ["x:/a\u00a0"]),
    ("\u0000x:/日本\u001f", "日本", None, ["\u0000x:/日本\u001f"]),
    ("😀ab", "ab", None, ["😀ab"]),
    (None, None, None, None),
]


@pytest.fixture(scope="module")
def evaluated(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(EDGE_CASES)], "i int, line string")
    out = df.select(
        "i",
        trim_line("line").alias("t"),
        extract_uri("line").alias("uri"),
        has_first_field("line").alias("has"),
        extract_first_field("line").alias("field"),
        tokens("line").alias("toks"),
    ).orderBy("i")
    return out.collect()


@pytest.mark.parametrize("i", range(len(EDGE_CASES)))
def test_uri(evaluated, i):
    assert evaluated[i]["uri"] == EDGE_CASES[i][1]


@pytest.mark.parametrize("i", range(len(EDGE_CASES)))
def test_first_field(evaluated, i):
    assert evaluated[i]["field"] == EDGE_CASES[i][2]
    if EDGE_CASES[i][0] is not None:
        assert evaluated[i]["has"] == (EDGE_CASES[i][2] is not None)


@pytest.mark.parametrize("i", range(len(EDGE_CASES)))
def test_tokens(evaluated, i):
    assert evaluated[i]["toks"] == EDGE_CASES[i][3]


def test_trim_strips_only_controls_and_space(spark):
    chars = "".join(chr(c) for c in range(0x21))
    df = spark.createDataFrame(
        [(chars + "a\u00a0 b\u00a0" + chars,), ("\u2003x\u2003",)], "line string"
    )
    got = [r[0] for r in df.select(trim_line("line")).collect()]
    assert got == ["a\u00a0 b\u00a0", "\u2003x\u2003"]


def test_trim_is_idempotent(spark):
    df = spark.createDataFrame([(line,) for line, *_ in EDGE_CASES], "line string")
    once = df.select(trim_line("line").alias("t"))
    twice = once.select(trim_line("t").alias("t"))
    assert once.collect() == twice.collect()


def test_no_python_in_the_plan(spark):
    df = spark.createDataFrame([("a b:/c",)], "line string")
    plan = df.select(extract_uri("line"), extract_first_field("line"), F.explode(tokens("line")))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in text and "ArrowEval" not in text


# Characters that the line functions treat specially, plus ordinary ones.
ALPHABET = [" ", "\t", "\n", "\r", "\f", "\x0b", "\x00", "\x1f", "\u00a0", ":", "/", "a", "B", "\u65e5", "\U0001f600", ","]
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))


def python_uri(line):
    t = line.strip(CONTROL_AND_SPACE)
    if t == "":
        return None
    i = t.find(":/")
    return t[i + 2 :] if i >= 0 else t[1:]


def python_first_field(line):
    i = line.find(" ")
    return line[:i] if i > 0 else None


def python_tokens(line):
    return re.findall(r"[^ \t\n\r\f]+", line)


def test_functions_match_python_on_random_lines(spark):
    rng = random.Random(2024)
    lines = ["".join(rng.choice(ALPHABET) for _ in range(rng.randrange(0, 12))) for _ in range(3000)]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    got = df.select(
        "i",
        extract_uri("line").alias("uri"),
        extract_first_field("line").alias("field"),
        tokens("line").alias("toks"),
    ).collect()
    for row in got:
        line = lines[row["i"]]
        assert row["uri"] == python_uri(line), repr(line)
        assert row["field"] == python_first_field(line), repr(line)
        assert row["toks"] == python_tokens(line), repr(line)
