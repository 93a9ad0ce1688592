"""Toxicity scores from a logistic regression fitted with FTRL-Proximal.

Features are the distinct words, word pairs and pairs with one or two words between
them, hashed into a table of fixed size. FTRL-Proximal gives each weight its own
learning rate, and its L1 term leaves only few weights, which are sent to all tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.llm.columns import with_text_results
from linetally.llm.textbytes import ALPHANUMERIC, LOWER, find_words, mix, text_blocks, text_bytes

TABLE_BITS = 20
#: labelled documents that the model is fitted on, at most; all others are only scored
TRAINING_DOCUMENTS = 12_000
PASSES = 4
ALPHA, BETA, L1, L2 = 0.5, 1.0, 8.0, 1.0


def features(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The text number and table slot of every word and word pair of a block."""
    data, offsets = text_bytes(block["text"])
    words = find_words(LOWER[data], offsets, ALPHANUMERIC)
    text, hashes = words.texts(), words.hashes
    texts, slots = [text], [hashes]
    for gap in (1, 2, 3):
        same = text[:-gap] == text[gap:]
        texts.append(text[:-gap][same])
        # plain and skipping pairs share a slot when they hold the same words
        slots.append(mix(hashes[:-gap] * np.uint64(3) + hashes[gap:])[same])
    return np.concatenate(texts), (np.concatenate(slots) >> np.uint64(64 - TABLE_BITS)).astype(np.int32)


def fit(examples: list[np.ndarray], labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights of the table and the bias, from each text's distinct slots."""
    bias = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 1.5)))
    z, n = np.zeros(1 << TABLE_BITS), np.zeros(1 << TABLE_BITS)
    order = np.random.default_rng(0)
    bias_n = 0.0

    def weights(at):
        active = np.abs(z[at]) > L1
        value = -(z[at] - np.sign(z[at]) * L1) / ((BETA + np.sqrt(n[at])) / ALPHA + L2)
        return np.where(active, value, 0.0)

    for _ in range(PASSES):
        for i in order.permutation(len(examples)):
            at = examples[i]
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w.sum() + bias, -30, 30))) - labels[i]
            squared = n[at] + error * error
            z[at] += error - (np.sqrt(squared) - np.sqrt(n[at])) / ALPHA * w
            n[at] = squared
            bias_n += error * error
            bias -= ALPHA * error / (BETA + np.sqrt(bias_n))
    final = weights(slice(None))
    sums = np.array([final[at].sum() + bias for at in examples])
    return final, bias - _best_cut(sums, labels)


def _best_cut(sums: np.ndarray, labels: np.ndarray) -> float:
    """The log-odds that part the labels with the fewest errors, in the middle of its gap."""
    if labels.min(initial=1) == labels.max(initial=0):
        return 0.0
    order = np.argsort(sums)
    sums, labels = sums[order], labels[order]
    errors = np.cumsum(labels)[:-1] + np.cumsum((1 - labels)[::-1])[::-1][1:]
    errors = np.where(np.diff(sums) > 0, errors, len(labels))
    k = int(errors.argmin())
    return float(sums[k] + sums[k + 1]) / 2 if errors[k] < len(labels) else 0.0


def _fit_sample(table: pa.Table) -> pa.Table:
    table = table.sort_by("doc_id")  # the result doesn't depend on the order of arrival
    labels, examples = np.asarray(table["label"]).astype(float), []
    for block in text_blocks(iter(table.combine_chunks().to_batches())):
        texts, slots = features(block)
        keys = np.unique((texts.astype(np.int64) << 32) | slots)
        ends = np.searchsorted(keys >> 32, np.arange(block.num_rows + 1))
        examples += [keys[a:b] & 0xFFFFFFFF for a, b in zip(ends[:-1], ends[1:], strict=True)]
    weights, bias = fit(examples, labels)
    slots = np.flatnonzero(weights).astype(np.int32)
    return pa.table(
        {"slots": [slots.tobytes()], "weights": [weights[slots].astype(np.float32).tobytes()], "bias": [bias]}
    )


def train_toxicity(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> dict:
    """Fit on the texts of at most ``limit`` rows of ``labels(doc_id, toxic)``.

    The rows are those with the smallest hash of their id, an even sample. Rows
    without id or label are left out. The model is a dictionary of a few kB.
    """
    chosen = (
        labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .groupBy(F.lit(0).alias("all"))
        .applyInArrow(lambda t: _fit_sample(t), "slots binary, weights binary, bias double")
        .collect()
    )
    return rows[0].asDict() if rows else {"slots": b"", "weights": b"", "bias": -1.0}


def score_toxicity(docs: DataFrame, model: dict) -> DataFrame:
    """``docs`` with ``score``, the probability that the whole text is toxic.

    Null and empty texts get the model's base rate. A column named ``score`` is
    replaced, all others pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(block: pa.RecordBatch) -> dict[str, pa.Array]:
        model = shared.value
        weights = np.zeros(1 << TABLE_BITS, np.float32)
        weights[np.frombuffer(model["slots"], np.int32)] = np.frombuffer(model["weights"], np.float32)
        texts, slots = features(block)
        used = weights[slots] != 0
        keys = np.unique((texts[used].astype(np.int64) << 32) | slots[used])
        total = np.bincount(keys >> 32, weights[keys & 0xFFFFFFFF], block.num_rows) + model["bias"]
        return {"score": pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))}

    return with_text_results(docs, "score double", compute)
