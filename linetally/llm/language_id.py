"""Language identification with interpolated Kneser-Ney character models.

Spark counts the runs of four characters of every labelled text, per language. From
these counts each language gets the probability of a character after the three
before it, kept in arrays sorted by the packed run of characters. A text has the
language whose model gives it the lowest cross-entropy per character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.llm.columns import with_text_results
from linetally.llm.textbytes import text_blocks
from linetally.plans.workspace import materialize, new_scratch

ORDER = 4
BITS = np.uint64(16)
#: distinct runs that a task gathers before it passes on their counts
TASK_RUNS = 1_000_000
#: runs whose probabilities are worked out at once
STEP_RUNS = 100_000
#: the share of texts in a known language that the limit may reject
REJECTED_SHARE = 0.005
#: entropies are rounded up to parts of this size before they are counted for the limit
ENTROPY_STEPS = 10_000
#: characters beyond these add no certainty to a score
SCORE_CHARACTERS = 30
UNKNOWN = "und"

_letters: list[np.ndarray] = []


def letter_runs(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The packed runs of four characters of each text, and the text of each run.

    Texts are in lower case; everything but letters becomes a space, and spaces are
    single. Each text starts and ends with one.
    """
    if not _letters:
        _letters.append(np.fromiter((chr(c).isalpha() for c in range(0x10000)), bool, 0x10000))
    lower = [(text or "").lower() for text in texts]
    sizes = np.array([len(text) + 2 for text in lower], np.int64)
    joined = " " + "  ".join(lower) + " "
    codes = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
    codes = np.minimum(codes, 0xFFFF)  # rare scripts share one letter
    codes = np.where(_letters[0][codes] | (codes == 0xFFFF), codes, 32).astype(np.uint64)
    text = np.repeat(np.arange(len(texts)), sizes)
    kept = np.ones(len(codes), bool)
    kept[1:] = (codes[1:] != 32) | (codes[:-1] != 32) | (text[1:] != text[:-1])
    codes, text = codes[kept], text[kept]
    if len(codes) < ORDER:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    n = len(codes) - ORDER + 1
    runs = np.zeros(n, np.uint64)
    for k in range(ORDER):
        runs = (runs << BITS) | codes[k : k + n]
    same = text[:n] == text[ORDER - 1 :]
    return runs[same], text[:n][same]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of a partition per language, added up as far as memory allows."""
    totals: dict[str, list] = {}

    def merged(parts):
        runs, place = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
        return runs, np.bincount(place, np.concatenate([p[1] for p in parts]), len(runs)).astype(np.int64)

    def rows(language, runs, counts):
        return pa.RecordBatch.from_arrays(
            [pa.array([language] * len(runs), pa.string()), pa.array(runs.view(np.int64)), pa.array(counts)],
            ["lang", "run", "count"],
        )

    for block in text_blocks(batches):
        languages = np.array(block["lang"].to_pylist(), object)
        runs, text = letter_runs(block["text"].to_pylist())
        for language in set(languages):
            own = np.sort(runs[(languages == language)[text]])
            first = np.flatnonzero(np.diff(own, prepend=~own[:1]) != 0)
            parts = totals.setdefault(language, [])
            parts.append((own[first], np.diff(first, append=len(own))))
            if len(parts) >= 16:
                parts[:] = [merged(parts)]
                if len(parts[0][0]) > TASK_RUNS:
                    yield rows(language, *parts.pop())
    for language, parts in totals.items():
        if parts:
            yield rows(language, *merged(parts))


class Model:
    """The character models of all languages, by common arrays of packed runs."""

    def __init__(self, languages: list[str], counts: dict[str, tuple[np.ndarray, np.ndarray]]):
        self.languages = languages
        #: for each order, the sorted runs; beside them per language the probability
        #: and, for runs that are contexts, the weight of the shorter run
        self.levels = []
        if not languages:
            return  # nothing was learned, so every text is in an unknown language
        seen = [counts[language] for language in languages]
        for order in range(ORDER, 0, -1):
            runs = np.unique(np.concatenate([runs for runs, _ in seen]))
            contexts = np.unique(runs >> BITS)
            share = np.zeros((len(runs), len(languages)))
            weight = np.ones((len(contexts), len(languages)))
            shorter = []
            for k, (own, count) in enumerate(seen):
                if not len(own):
                    shorter.append((own, count))
                    continue
                once, twice = (count == 1).sum(), (count == 2).sum()
                discount = once / (once + 2 * twice) if once and twice else 0.5
                context, place = np.unique(own >> BITS, return_inverse=True)
                total = np.bincount(place, count)
                share[np.searchsorted(runs, own), k] = (count - discount) / total[place]
                weight[np.searchsorted(contexts, context), k] = discount * np.bincount(place) / total
                # a shorter run counts the different characters it was seen after
                mask = np.uint64((1 << (16 * (order - 1))) - 1)
                shorter.append(np.unique(own & mask, return_counts=True))
            self.levels.append((runs, share, contexts, weight))
            seen = shorter
        letters = max(1, len(self.levels[-1][0]))
        self.floor = 1 / (letters + 1)
        # the logarithms take the place of the shares, which only their own runs need
        known, self.table = self.levels[0][:2]
        for start in range(0, len(known), STEP_RUNS):
            step = slice(start, start + STEP_RUNS)
            self.table[step] = np.log(self._probabilities(known[step]))

    def _probabilities(self, runs: np.ndarray) -> np.ndarray:
        """The probability of each run's last character after the others, per language."""
        result = np.zeros((len(runs), len(self.languages)))
        rest = np.ones_like(result)
        for k, (known, share, contexts, weight) in enumerate(self.levels):
            short = runs & np.uint64((1 << (16 * (ORDER - k))) - 1)
            for values, keys, wanted, target in ((share, known, short, 0), (weight, contexts, short >> BITS, 1)):
                at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                hit = keys[at] == wanted
                if target == 0:
                    result[hit] += rest[hit] * values[at[hit]]
                else:
                    rest[hit] *= values[at[hit]]
        return result + rest * self.floor

    def entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character for each text and language, and the characters."""
        runs, text = letter_runs(texts)
        known = self.levels[0][0]
        total = np.zeros((len(texts), len(self.languages)))
        if len(runs) and len(known):
            at = np.minimum(np.searchsorted(known, runs), len(known) - 1)
            values = self.table[at]
            new = known[at] != runs
            if new.any():
                values[new] = np.log(self._probabilities(runs[new]))
            for k in range(len(self.languages)):
                total[:, k] = np.bincount(text, values[:, k], len(texts))
        n = np.bincount(text, minlength=len(texts))
        return -total / np.maximum(n, 1)[:, None], n


def train_language_models(docs: DataFrame) -> tuple[Model, float]:
    """Models from all rows of ``docs(text, lang)`` with a language, and the entropy limit.

    The counts cover every text, and the models hold every counted run: 8 bytes for it
    and 8 more per language, in the driver and in each task that scores texts.
    """
    rows = docs.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    counts = materialize(
        rows.mapInArrow(_count, "lang string, run long, count long").groupBy("lang", "run").agg(F.sum("count").alias("count")),
        f"{new_scratch(docs.sparkSession, 'language-id')}/runs",
    )
    table = counts.toArrow()
    languages = sorted(table["lang"].unique().to_pylist())
    own = {}
    for language in languages:
        mine = table.filter(pc.equal(table["lang"], language))
        runs, count = np.asarray(mine["run"]).view(np.uint64), np.asarray(mine["count"])
        order = np.argsort(runs)
        own[language] = runs[order], count[order]
    model = Model(languages, own)
    return model, _limit(model, rows) if languages else 0.0


def _limit(model: Model, rows: DataFrame) -> float:
    """The entropy that all but a few of the texts stay below, to 0.0001.

    Every text is scored. Equal rounded entropies are counted first, so the percentile
    is taken over few values however many texts there are.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            lowest = shared.value.entropies(block["text"].to_pylist())[0].min(axis=1)
            steps = np.ceil(lowest * ENTROPY_STEPS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(steps)], ["step"])

    steps = rows.select("text").mapInArrow(best, "step long").groupBy("step").count()
    return steps.select(F.percentile("step", 1 - REJECTED_SHARE, F.col("count"))).first()[0] / ENTROPY_STEPS


def identify_language(docs: DataFrame, model: Model, limit: float) -> DataFrame:
    """``docs`` with ``lang_pred``, its ``score`` (0 to 1) and ``rejected``.

    A null text and one without letters are ``und`` with score 0. ``rejected`` marks
    texts whose entropy is above ``limit`` in every language: probably none of the
    learned ones. Columns named like a result are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(block: pa.RecordBatch) -> dict[str, pa.Array]:
        texts = block["text"].to_pylist()
        model = shared.value
        if not model.languages:
            nothing = len(texts)
            return {
                "lang_pred": pa.array([UNKNOWN] * nothing),
                "score": pa.array([0.0] * nothing),
                "rejected": pa.array([True] * nothing),
            }
        entropy, n = model.entropies(texts)
        best = entropy.argmin(axis=1)
        lowest = entropy.min(axis=1)
        certain = np.exp((lowest[:, None] - entropy) * np.minimum(n, SCORE_CHARACTERS)[:, None])
        lettered = np.array([any(map(str.isalpha, text or "")) for text in texts], bool)
        return {
            "lang_pred": pa.array([model.languages[k] if x else UNKNOWN for k, x in zip(best, lettered, strict=True)]),
            "score": pa.array(np.where(lettered, 1 / certain.sum(axis=1), 0.0)),
            "rejected": pa.array(~lettered | (lowest > limit)),
        }

    return with_text_results(docs, "lang_pred string, score double, rejected boolean", compute)
