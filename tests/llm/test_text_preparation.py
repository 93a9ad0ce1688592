"""Text-preparation operations against plain-Python answers on small invented rows."""

from __future__ import annotations

import datetime
import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linetally.llm import warc
from linetally.llm.decontamination import find_benchmark_words, remove_benchmark_text
from linetally.llm.jobs import tokenizer_file
from linetally.llm.language_id import identify_language, train_language_models
from linetally.llm.line_dedup import drop_shared_lines
from linetally.llm.near_duplicates import near_duplicates
from linetally.llm.packing import Packer, cut_pieces, pack_pieces
from linetally.llm.quality_rules import judge_quality
from linetally.llm.repeated_passages import remove_repeated_passages
from linetally.llm.toxicity import score_toxicity, train_toxicity
from linetally.llm.url_filter import judge_urls
from linetally.llm.warc import capture_index, merge_runs, write_archives
from linetally.plans.workspace import new_scratch

SCHEMA = "doc_id long, text string, key string, leader string, score string"
WORDS = "[^\\x20\\x09-\\x0D]+"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, edited copies, shared lines, empty, null and long ones."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randint(2, 6)))
    base = [word() for _ in range(120)]
    shared = "A line that several of the Documents hold."
    rows = {1: " ".join(base), 2: " ".join(base), 3: " ".join([*base[:60], "new", *base[61:]])}
    rows |= {4: None, 5: "", 6: " \n\t", 7: "two words", 8: "Two  words", 9: "x" * 300, 10: "x" * 120}
    for k in range(11, 40):
        own = [word() for _ in range(rng.randint(1, 90))]
        rows[k] = " ".join(own) + "\n" + (f"  {shared.upper()}\t" if k % 3 else "end") + "\n" + " ".join(base[k : k + 12])
    rows[40] = "\n".join([word() * 3 for _ in range(4000)] + [shared] * 3)
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with other columns whose names the operations use themselves."""
    return spark.createDataFrame([(k, v, None, "x", "y") for k, v in texts.items()], SCHEMA).repartition(3)


def test_near_duplicates_equal_all_pairs(docs, texts):
    sets = {}
    for doc, text in texts.items():
        words = re.findall(WORDS, lower(text))
        sets[doc] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    label = {doc: doc for doc in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    label[a] = min(label[a], label[b])
    found = {row["doc_id"]: row for row in near_duplicates(docs).collect()}
    assert {k: (r["n_shingles"], r["component_id"], r["kept"]) for k, r in found.items()} == {
        k: (len(sets[k]), label[k], label[k] == k) for k in sets
    }


@pytest.mark.parametrize("sizes", [(), (5, 1), (1, 3)])
def test_shared_lines_stay_in_the_last_document(docs, texts, sizes):
    key = lambda line: lower(line.strip(" \t\n\r\x0b\x0c"))
    holders = {}
    for doc, text in texts.items():
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc)
    for row in drop_shared_lines(docs, *sizes).collect():
        lines = (texts[row["doc_id"]] or "").split("\n")
        gone = lambda x: len(key(x)) >= 20 and len(holders[key(x)]) >= 3 and max(holders[key(x)]) != row["doc_id"]
        kept = [line for line in lines if not gone(line)]
        assert (row["text"] or "", row["n_lines"], row["n_dropped"]) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_benchmark_windows(spark, docs, texts):
    items = {1: " ".join(texts[1].split()[20:45]), 2: "TWO words!", 3: None, 4: "", 5: texts[12]}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    windows = {}
    for item, text in items.items():
        words = split(text)
        for i in range(max(1, len(words) - 9)) if words else ():
            windows.setdefault(tuple(words[i : i + 10]), set()).add(item)
    for row in find_benchmark_words(docs, benchmark).collect():
        words, hit, found = split(texts[row["doc_id"]]), set(), set()
        for window, holders in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found |= holders
        assert (row["n_words"], row["hit_words"], row["item_ids"]) == (len(words), sorted(hit), sorted(found))
    left = {row["doc_id"]: row["text"] for row in remove_benchmark_text(docs, benchmark.where("item_id < 5")).collect()}
    assert 7 not in left and left[12] == texts[12] and left[9] == texts[9] and left[4] is None
    assert items[1] not in left[1] and left[1].split()[:20] == texts[1].split()[:20]


def test_benchmark_parts_find_the_same_words(docs, spark, texts, monkeypatch):
    items = [(k, " ".join(texts[1].split()[k : k + 12])) for k in range(0, 60, 9)] + [(99, texts[12])]
    benchmark = spark.createDataFrame(items, "item_id long, text string").coalesce(1)
    whole = sorted(find_benchmark_words(docs, benchmark).select("doc_id", "n_words", "hit_words", "item_ids").collect())
    monkeypatch.setattr("linetally.llm.decontamination.AUTOMATON_WORDS", 20)
    assert sorted(find_benchmark_words(docs, benchmark).select("doc_id", "n_words", "hit_words", "item_ids").collect()) == whole
    assert sum(len(row["item_ids"]) > 1 for row in whole) > 1


def test_benchmark_parts_are_cut_together(spark, monkeypatch):
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    opening, ending = words("o", 12), words("e", 6)
    items = [(1, f"{opening} {words('a', 20)}"), (2, f"{opening} {ending}"), (3, words("c", 41)), (4, words("d", 41))]
    rows = [(1, f"{words('x', 30)} {opening} {ending} {words('y', 30)}"), (2, f"{words('c', 41)} {words('z', 18)} {words('d', 41)}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string").coalesce(1)
    for size in (1000, 1):
        monkeypatch.setattr("linetally.llm.decontamination.AUTOMATON_WORDS", size)
        left = [(r["doc_id"], r["text"].split()) for r in remove_benchmark_text(docs, benchmark).collect()]
        assert left == [(1, f"{words('x', 30)} {words('y', 30)}".split())]


def test_benchmark_text_is_found_and_cut_by_one_python_process(docs, spark, capsys):
    # each further one in a task is kept by the executor, with its memory
    benchmark = spark.createDataFrame([(1, "one made-up item")], "item_id long, text string")
    remove_benchmark_text(docs, benchmark).explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1


def test_repeated_passages_equal_all_windows(docs, texts):
    first = {}
    raw = {doc: (text or "").encode() for doc, text in sorted(texts.items())}
    for doc, data in raw.items():
        for i in range(len(data) - 49):
            first.setdefault(data[i : i + 50], doc)
    for row in remove_repeated_passages(docs).collect():
        data = raw[row["doc_id"]]
        gone = bytearray(len(data))
        for i in range(len(data) - 49):
            if first[data[i : i + 50]] < row["doc_id"]:
                gone[i : i + 50] = b"\1" * 50
        assert bytes(row["kept_bytes"]) == bytes(b for b, x in zip(data, gone, strict=True) if not x)
        assert (row["n_removed"], row["n_spans"]) == (sum(gone), len(re.findall(b"\1+", bytes(gone))))


def test_pieces_hold_the_tokenizer_ids_and_fill_sequences(docs, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file(os.environ["TOKENIZER_DIR"]))
    rows = pack_pieces(cut_pieces(docs, tokenizer_file())).collect()
    ids, used = {}, {}
    for row in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        ids.setdefault(row["doc_id"], []).extend(np.frombuffer(row["tokens"], "<u4").tolist())
        used.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    assert ids == {k: [*tokenizer.encode(v or "", add_special_tokens=False).ids, 0] for k, v in texts.items()}
    for places in used.values():
        places.sort()
        assert [a for a, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 2048


def test_local_search_empties_bins():
    # best fit leaves 4+4 | 3+3+3 | 3 of 10; the exchange finds 4+3+3 twice
    assert sorted(len(x) for x in Packer(np.array([4, 4, 3, 3, 3, 3]), 10).bins) == [3, 3]


def test_quality_measures(spark):
    line = " ".join(f"w{i}" for i in range(60))
    rows = [(1, line), (2, f"{line}\n{line}"), (3, "short"), (4, None), (5, f"{line} {' '.join(f'#{i}%' for i in range(30))}"), (6, "a b " * 40)]
    found = {r["doc_id"]: r for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[k]["kept"] for k in range(1, 7)] == [True, False, False, False, True, False]
    assert [k for k in found if found[k]["marked_up"]] == [5]
    assert (found[2]["n_dup_lines"], found[2]["longest_repeat"], found[2]["n_covered_words"]) == (1, 60, 120)
    assert (found[6]["n_repeat_words"], found[6]["longest_repeat"]) == (80, 78)


def test_long_repeats_are_rejected_and_short_ones_stay(spark):
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    third = f"{words('a', 70)} {words('r', 30)} {words('b', 70)} {words('r', 30)}"
    refrain = f"{words('a', 90)} {words('r', 12)} {words('b', 90)} {words('r', 12)}"
    pasted = f"{words('a', 1500)} {words('r', 120)} {words('b', 1500)} {words('r', 120)}"
    quoted = f"{words('a', 1500)} {words('r', 60)} {words('b', 1500)} {words('r', 60)}"
    docs = spark.createDataFrame(list(enumerate([third, refrain, pasted, quoted])), "doc_id long, text string")
    found = sorted((r["doc_id"], r["base_failed"], r["kept"]) for r in judge_quality(docs).collect())
    assert found == [(0, False, False), (1, False, True), (2, False, False), (3, False, True)]


def test_toxic_words_are_learned(spark):
    # made-up sentences in which one word marks the toxic ones
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices("sun tree river stone bird".split(), k=30)) + " badword" * (i % 2)) for i in range(400)]
    docs = spark.createDataFrame([*rows, (999, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["score"] for r in score_toxicity(docs, train_toxicity(docs, labels)).collect()}
    assert all((scores[i] >= 0.5) == bool(i % 2) for i in range(300, 400)) and 0 <= scores[999] < 0.5
    assert score_toxicity(docs, train_toxicity(docs, labels.limit(0))).where("score >= 0.5").isEmpty()


def test_languages(spark):
    rows = [(i, " ".join(["the weather is nice"] * 5), "en") for i in range(20)]
    rows += [(i, " ".join(["das Wetter ist schön"] * 5), "de") for i in range(20, 40)]
    model, limit = train_language_models(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    new = [(1, "Is the nice weather"), (2, "SCHÖN ist das Wetter"), (3, "12 !"), (4, None), (5, "")]
    found = identify_language(spark.createDataFrame(new, "doc_id long, text string"), model, limit).collect()
    assert [r["lang_pred"] for r in sorted(found)] == ["en", "de", "und", "und", "und"]


def test_every_text_counts_for_the_entropy_limit(spark):
    rng = random.Random(8)  # made-up words in texts of very different entropy
    texts = ["".join(rng.choices("abcdefgh ", range(1, 10), k=rng.randint(5, 60))) for _ in range(5000)]
    model, limit = train_language_models(spark.createDataFrame([(text, "en") for text in texts], "text string, lang string"))
    lowest = model.entropies(texts)[0].min(axis=1)
    assert 0 <= limit - np.percentile(lowest, 99.5) <= 1.01e-4


def test_a_large_language_leaves_a_small_one_its_runs(spark):
    # made-up texts: over a million different runs, each seen twice, beside one short text
    letters = np.random.default_rng(3).integers(0x4E00, 0x9000, (12, 100_000)).astype("<u4")
    large = [row.tobytes().decode("utf-32-le") for row in letters]
    rows = [(text, "zh") for text in large + large] + [("the weather is nice", "en")]
    model, _ = train_language_models(spark.createDataFrame(rows, "text string, lang string"))
    assert model.languages == ["en", "zh"] and len(model.table) > 1_000_000
    entropy, _ = model.entropies(["nice weather", large[0][:50]])
    assert entropy.argmin(axis=1).tolist() == [0, 1]


def test_url_rules(spark):
    urls = [(1, "http://A.net/x"), (2, "x://b.example.NET/en/q?u#v"), (3, "x://net"), (4, None), (5, "no url"), (6, "x://anet/")]
    rules = {"net/": "block", "example.net/en/": "allow"}
    found = {r["page_id"]: r for r in judge_urls(spark.createDataFrame(urls, "page_id long, url string"), rules).collect()}
    assert [found[k]["rule"] for k in range(1, 7)] == ["net/", "example.net/en/", None, None, None, None]
    assert (found[2]["host"], found[2]["path"], found[5]["host"]) == ("b.example.net", "/en/q", "")


def test_urls_of_one_suffix_get_different_verdicts(spark):
    # made-up URLs: each suffix has one ruled page; blocked ones mostly end in digits.
    # The folders have the same letters, so that only the endings tell the pages apart.
    rng, urls = random.Random(5), []
    letters = lambda: "".join(rng.choices("abcdefgh", k=8))
    digits = lambda: "".join(rng.choices("0123456789", k=8))
    for k in range(200):
        host, odd = letters(), k % 20 < 2
        ruled = f"abc/{letters() if odd else digits()}" if k % 2 else f"bca/{digits() if odd else letters()}"
        urls += [(3 * k + i, f"http://{host}.com/{path}") for i, path in enumerate([ruled, f"cab/{digits()}", f"cab/{letters()}"])]
    pages = spark.createDataFrame(urls, "page_id long, url string")
    found = {r["page_id"]: r["verdict"] for r in judge_urls(pages, {"com/abc/": "block", "com/bca/": "allow"}).collect()}
    assert len(found) == 600
    assert sum((found[3 * k + 1], found[3 * k + 2]) == ("block", "allow") for k in range(200)) >= 180


@pytest.mark.parametrize("compress", [False, True])
def test_archives_round_trip(spark, compress):
    page = "WARC/1.1\r\n\r\n\r\nContent-Length: 3\r\n\r\n" * 5
    pages = {1: ("http://b.a/é", page), 2: ("x\r\ny", page), 3: (None, None), 4: ("http://c.a/", "short"), 5: ("http://c.a/", "short")}
    folder = f"{new_scratch(spark, 'test')}/warc"
    table = spark.createDataFrame([(k, *v) for k, v in pages.items()], "page_id long, url string, html string")
    write_archives(table, folder, compress=compress)
    rows = capture_index(spark, folder).collect()
    assert [(r["url_key"], r["page_id"]) for r in rows] == sorted((r["url_key"], r["page_id"]) for r in rows)
    for row in rows:
        data = (pages[row["page_id"]][1] or "").encode()
        assert (row["payload_bytes"], row["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
        assert row["refers_to"] == (1 if row["page_id"] == 2 else None)


def test_captures_of_many_archives_are_merged_by_time(spark, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 5 << 16)  # five small pages, or one larger one
    monkeypatch.setattr(warc, "CAPTURES_PER_RANGE", 20)
    rng = random.Random(1)
    start = datetime.datetime(2026, 1, 1)
    # Made-up pages: one URL holds most captures, and a few pages are large.
    rows = [
        (k, f"http://{'hot' if k % 3 else f'h{k % 7}'}.a/", "x" * (70_000 if k % 40 == 0 else k), start + datetime.timedelta(hours=rng.randrange(50)))
        for k in range(200)
    ]
    folder = f"{new_scratch(spark, 'test')}/warc"
    table = spark.createDataFrame(rows, "page_id long, url string, html string, seen timestamp")
    write_archives(table, folder, time_column="seen")
    index = capture_index(spark, folder)
    found = [(r["url_key"], r["time"], r["page_id"]) for r in index.collect()]
    assert found == sorted((warc.url_key(url), f"{seen:%Y-%m-%dT%H:%M:%SZ}", k) for k, url, _, seen in rows)
    per_archive = [r["count"] for r in index.groupBy("archive").count().collect()]
    assert len(per_archive) >= 40 and max(per_archive) == 5
    assert index.select(F.spark_partition_id()).distinct().count() > 8


def test_loser_tree_merges_runs():
    rng = random.Random(0)
    for _ in range(100):
        runs = [sorted(rng.randrange(20) for _ in range(rng.randrange(9))) for _ in range(rng.randrange(9))]
        assert [runs[a][b] for a, b in merge_runs(runs)] == sorted(x for run in runs for x in run)


def test_texts_of_rows_that_share_an_id(spark):
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    a, b, c = words("a", 60), words("b", 40), words("c", 20)
    rows = [(7, a), (7, b), (8, a + " more"), (9, b + " more"), (10, c), (3, c), (10, a), (12, "short")]
    for order in (rows, rows[::-1]):
        table = spark.createDataFrame(order, "doc_id long, text string").coalesce(1)
        assert {(r["doc_id"], r["component_id"]) for r in near_duplicates(table).collect()} == {
            (3, 3), (7, 3), (8, 3), (9, 3), (10, 3), (12, 12)
        }
        left = sorted((r["doc_id"], r["n_bytes"], bytes(r["kept_bytes"])) for r in remove_repeated_passages(table).collect())
        assert left == sorted(
            [(3, len(c), c.encode()), (7, len(a), a.encode()), (7, len(b), b.encode()), (8, len(a) + 5, b" more")]
            + [(9, len(b) + 5, b" more"), (10, len(c), b""), (10, len(a), b""), (12, 5, b"short")]
        )


def test_columns_named_like_a_result_in_other_case(spark, docs):
    table = docs.withColumns({"N_words": docs.doc_id, "_hit": docs.doc_id, "N_LINES": docs.doc_id})
    items = spark.createDataFrame([(1, "two words")], "item_id long, text string")
    assert judge_quality(table).where("n_words = 2 AND _hit = doc_id").count() == 2
    assert find_benchmark_words(table, items).where("size(hit_words) = 2 AND _hit = doc_id").count() == 2
    assert remove_benchmark_text(table, items).where("N_words = doc_id AND _hit = doc_id").count() == docs.count() - 2
    assert drop_shared_lines(table).where("n_lines = 4003").count() == 1


@pytest.mark.parametrize("operation", [near_duplicates, drop_shared_lines, remove_repeated_passages, judge_quality])
def test_empty_tables(docs, operation):
    assert operation(docs.limit(0)).isEmpty()


def test_empty_tables_of_the_other_operations(spark, docs):
    none = docs.limit(0)
    assert pack_pieces(cut_pieces(none, tokenizer_file())).isEmpty()
    items = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_words(none, items).isEmpty()
    assert find_benchmark_words(docs, items).where("size(hit_words) > 0").isEmpty()
    assert remove_benchmark_text(docs, items).count() == docs.count()
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert judge_urls(pages, {"net/": "block"}).isEmpty()
    folder = f"{new_scratch(spark, 'test')}/warc"
    write_archives(pages, folder)
    assert capture_index(spark, folder).isEmpty()


def test_no_labelled_text_means_an_unknown_language(spark):
    rows = spark.createDataFrame([(1, "some text", None), (2, None, "en")], "doc_id long, text string, lang string")
    found = identify_language(rows, *train_language_models(rows)).collect()
    assert [(r["lang_pred"], r["score"], r["rejected"]) for r in found] == [("und", 0.0, True)] * 2


def test_rows_without_an_id_or_with_a_shared_one(spark):
    line = "this made-up line stands in every text"
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(None, f"{line}\n{text}"), (None, line), (7, f"{line}\n{text}"), (7, line), (8, line), (9, f"{line}\n{text}")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    near = sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in near_duplicates(table).collect())
    assert near[:2] == [(0, 0, True)] * 2 and [x[:2] for x in near[2:]] == [(7, 7), (7, 7), (8, 7), (9, 7)]
    left = drop_shared_lines(table).where("n_dropped = 0").collect()
    assert sorted(r["doc_id"] or 0 for r in left) == [0, 0, 9]
    packed = pack_pieces(cut_pieces(table, tokenizer_file())).collect()
    assert len(packed) == len(rows) and len({(r["sequence_id"], r["offset"]) for r in packed}) == len(rows)
