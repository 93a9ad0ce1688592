"""Whitening of embeddings: uncorrelated components of unit variance.

Entries become whole numbers, so that sums and products over all vectors are exact and
don't depend on how the rows were dealt. The covariance is then an integer matrix, whose
eigenvalues are found exactly (``linetally.llm.eigen``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.llm.eigen import principal_components

COMPONENTS = 32
#: steps per unit, and what is added to every entry
STEPS, SHIFT = 64, 1_000_000
#: entries are taken apart into digits of this many bits, so that products add up exactly in doubles
DIGIT_BITS = 20
BLOCK_ROWS = 4096
#: results of fewer bits can be added up in 64-bit integers
SAFE = 2.0**62


def whole_numbers(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """``floor(64 * c)`` of every entry, a row for each vector; missing last entries are 0."""
    lengths = np.asarray(pc.list_value_length(vectors)).astype(np.int64)
    values = np.asarray(vectors.flatten()).astype(np.float64)
    matrix = np.zeros((len(vectors), dimensions))
    matrix[np.repeat(np.arange(len(vectors)), lengths), np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    return np.clip(np.floor(STEPS * matrix), -SAFE, SAFE).astype(np.int64)


def products(y: np.ndarray) -> np.ndarray:
    """The exact ``y.T @ y`` in Python integers, for at most ``BLOCK_ROWS`` rows."""
    digits, half = [], 1 << (DIGIT_BITS - 1)
    while not digits or y.any():
        digit = ((y + half) & ((1 << DIGIT_BITS) - 1)) - half
        digits.append(digit.astype(np.float64))
        y = (y - digit) >> DIGIT_BITS
    total = np.zeros((y.shape[1],) * 2, object)
    for i, a in enumerate(digits):
        for j, b in enumerate(digits):
            total += (a.T @ b).astype(np.int64).astype(object) << (DIGIT_BITS * (i + j))
    return total


def _sums(dimensions: int):
    """The number of vectors, the sums of their entries and of products of two, cell by cell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimensions + 1,) * 2, object)
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                y = whole_numbers(batch["vector"].slice(start, BLOCK_ROWS), dimensions)
                total += products(np.column_stack([np.ones(len(y), np.int64), y]))
        row, column = np.triu_indices(dimensions + 1)
        cells = pa.array([str(x) for x in total[row, column]]).cast(pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(column), cells], ["i", "j", "total"])

    return run


def _square_sums(y: np.ndarray) -> pa.Array:
    """Exact sums of squares of the rows, as decimals."""
    if not len(y) or float(np.abs(y).max()) ** 2 * y.shape[1] < SAFE:
        return pa.array((y.astype(np.int64) ** 2).sum(axis=1)).cast(pa.decimal128(38, 0))
    return pa.array([str(x) for x in (y.astype(object) ** 2).sum(axis=1)]).cast(pa.decimal128(38, 0))


RESULTS = (
    "vec_id long, n long, deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double"
)


def whiten(embeddings: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Whitened vectors of ``embeddings(vec_id, <column>)``, one row for each usable vector.

    Rows whose vector is null or holds a null, NaN or infinite entry are dropped. An
    entry ``c`` counts as the whole number ``floor(64 * c) + 1000000``; shorter vectors
    count as ending in zeros. The fit covers all vectors that are left.

    ``n`` is their number. ``whitened`` holds the centred vector along each component, the
    strongest first, divided by the component's standard deviation. ``explained`` is each
    component's share of all variance. ``deviation`` is the squared distance from the mean,
    times ``n`` squared. ``identity_error`` is how far the covariance of the whitened
    vectors is from the identity at most. Directions without any variance can't be
    whitened, so the arrays are shorter where the vectors have fewer than ``components``
    others. Rows that share a ``vec_id`` are vectors of their own; other columns are ignored.
    """
    spark = embeddings.sparkSession
    finite = F.forall(column, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    usable = embeddings.where(F.col(column).isNotNull() & finite).select(
        "vec_id", F.col(column).cast("array<double>").alias("vector")
    )
    dimensions = usable.agg(F.max(F.size("vector"))).first()[0]
    if not dimensions:
        return spark.createDataFrame([], RESULTS)
    cells = usable.select("vector").mapInArrow(_sums(dimensions), "i long, j long, total decimal(38,0)")
    total = np.zeros((dimensions + 1,) * 2, object)
    for i, j, value in cells.groupBy("i", "j").agg(F.sum("total").cast("decimal(38,0)")).collect():
        total[i, j] = total[j, i] = int(value)
    n, sums = total[0, 0], total[0, 1:]
    scatter = n * total[1:, 1:] - np.outer(sums, sums)  # n * n times the covariance
    values, vectors = principal_components(spark, scatter, components)
    scaled = (vectors / np.sqrt(np.array(values))[:, None]).T if values else np.zeros((dimensions, 0))
    explained = [value / int(sum(scatter.diagonal())) for value in values]
    identity_error = float(np.abs(scaled.T @ scatter.astype(float) @ scaled - np.eye(len(values))).max(initial=0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            y = whole_numbers(batch["vector"], dimensions)
            if float(np.abs(y).max(initial=0)) * n >= SAFE / 2:
                y = y.astype(object)
            centred = n * y - (sums if y.dtype == object else sums.astype(np.int64))
            whitened = centred.astype(float) @ scaled
            rows = len(y)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["vec_id"],
                    pa.array([n] * rows, pa.int64()),
                    _square_sums(centred),
                    pa.array(list(whitened), pa.list_(pa.float64())),
                    pa.array([explained] * rows, pa.list_(pa.float64())),
                    pa.array([identity_error] * rows, pa.float64()),
                ],
                ["vec_id", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return usable.mapInArrow(run, RESULTS)
