"""Exact eigenvalues of a symmetric integer matrix, and eigenvectors to double precision.

The characteristic polynomial has integer coefficients. They are computed modulo many
primes, where the matrix can be brought to Hessenberg form without fractions growing,
and put together by the Chinese remainder theorem. All roots are real, so the number
of sign changes after a shift counts exactly the roots above a point, and halving
intervals finds each root to any precision. An eigenvector is what inverse iteration
converges to in the null space of the matrix minus its root, in long integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

#: binary digits behind the point of a root, and of the numbers in inverse iteration
ROOT_BITS, SOLVE_BITS = 96, 320
#: primes whose polynomials one task computes
PRIMES_PER_TASK = 16


def is_prime(n: int) -> bool:
    """Miller-Rabin with bases that decide every number below 3.4 * 10**14."""
    if n < 2 or any(n % p == 0 for p in (2, 3, 5, 7, 11, 13, 17)):
        return n in (2, 3, 5, 7, 11, 13, 17)
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    for base in (2, 3, 5, 7, 11, 13, 17):
        x = pow(base, odd, n)
        if x not in (1, n - 1) and all((x := x * x % n) != n - 1 for _ in range(twos - 1)):
            return False
    return True


def primes_beyond(bound: int) -> list[int]:
    """Primes below 2**31, largest first, whose product is over ``bound``."""
    found, product, n = [], 1, 2**31 - 1
    while product <= bound:
        if is_prime(n):
            found.append(n)
            product *= n
        n -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> list[int]:
    """Coefficients of det(x - matrix) modulo ``p``, constant term first."""
    h = (matrix % p).astype(np.int64)
    d = len(h)
    for k in range(d - 2):  # Hessenberg form: clear column k below row k + 1
        below = np.flatnonzero(h[k + 1 :, k])
        if not len(below):
            continue
        pivot = k + 1 + below[0]
        h[[k + 1, pivot]] = h[[pivot, k + 1]]
        h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        times = h[k + 2 :, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2 :] = (h[k + 2 :] - times[:, None] * h[k + 1] % p) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2 :] * times % p).sum(axis=1)) % p
    leading = np.zeros((d + 1, d + 1), np.int64)  # row k: polynomial of the first k rows and columns
    leading[0, 0] = 1
    for k in range(1, d + 1):
        row = np.roll(leading[k - 1], 1) - h[k - 1, k - 1] * leading[k - 1] % p
        product = 1
        for i in range(k - 1, 0, -1):
            product = product * int(h[i, i - 1]) % p
            row -= int(h[i - 1, k - 1]) * product % p * leading[i - 1] % p
        leading[k] = row % p
    return leading[d].tolist()


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients of det(x - matrix), constant term first.

    ``matrix`` holds Python integers and is symmetric without negative eigenvalues. The
    primes are dealt to the tasks; only the coefficients of each come back.
    """
    d = len(matrix)
    trace = int(sum(matrix[i, i] for i in range(d)))
    # the sums of products of k eigenvalues are largest when all are equal
    bound = max(math.comb(d, k) * (trace // d + 1) ** k for k in range(d + 1))
    primes = primes_beyond(2 * bound + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch["prime"].to_pylist()
            found = [polynomial_modulo(matrix, p) for p in own]
            yield pa.RecordBatch.from_arrays([batch["prime"], pa.array(found, pa.list_(pa.int64()))], ["prime", "found"])

    table = spark.createDataFrame([(p,) for p in primes], "prime long")
    table = table.repartition(-(-len(primes) // PRIMES_PER_TASK))
    total, product = [0] * (d + 1), 1
    for p, found in table.mapInArrow(run, "prime long, found array<long>").collect():
        inverse = pow(product, -1, p)
        total = [x + product * ((y - x) * inverse % p) for x, y in zip(total, found, strict=True)]
        product *= p
    return [x - product if 2 * x > product else x for x in total]


def roots_above(polynomial: list[int], point: int) -> int:
    """How many roots lie above ``point``, if all roots are real (Descartes' rule of signs)."""
    shifted = list(polynomial)
    for k in range(len(shifted) - 1):
        for i in range(len(shifted) - 2, k - 1, -1):
            shifted[i] += point * shifted[i + 1]
    signs = [x > 0 for x in shifted if x]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int) -> list[tuple[int, int]]:
    """The ``count`` largest positive roots as ``(root * 2**ROOT_BITS, multiplicity)``, falling.

    All roots must be real and not negative. Roots that agree in all ``ROOT_BITS``
    digits behind the point are one root. The last one may go beyond ``count``.
    """
    d = len(polynomial) - 1
    scaled = [c << (ROOT_BITS * (d - k)) for k, c in enumerate(polynomial)]
    high = abs(scaled[d - 1]) + 1  # beyond the sum of all roots
    found, left = [], [(0, high, roots_above(scaled, 0), 0)]
    while left and sum(n for _, n in found) < count:
        low, high, above_low, above_high = left.pop()
        inside = above_low - above_high
        if not inside:
            continue
        if high - low == 1:
            found.append((high, inside))
            continue
        if inside == 1:  # the sign changes at a single root
            beyond = _sign(scaled, high)
            if beyond == 0:
                found.append((high, 1))
                continue
            while high - low > 1:
                middle = (low + high) // 2
                sign = _sign(scaled, middle)
                low, high = (low, middle) if sign in (0, beyond) else (middle, high)
                if sign == 0:
                    break
            found.append((high, 1))
            continue
        middle = (low + high) // 2
        above = roots_above(scaled, middle)
        left += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found


def _sign(polynomial: list[int], point: int) -> int:
    value = 0
    for c in reversed(polynomial):
        value = value * point + c
    return (value > 0) - (value < 0)


def null_vectors(matrix: np.ndarray, root: int, count: int) -> np.ndarray:
    """``count`` orthogonal unit vectors (rows) that ``matrix - root / 2**ROOT_BITS`` sends to about zero."""
    d, one = len(matrix), 1 << SOLVE_BITS
    a = matrix * one
    a[np.diag_indices(d)] -= root << (SOLVE_BITS - ROOT_BITS)
    start = np.random.default_rng(0).integers(-(1 << 30), 1 << 30, (d, count))
    right = start.astype(object) * one
    for turn in range(2):
        lower = a.copy()
        for k in range(d):  # elimination with the largest pivot of each column
            pivot = k + int(np.argmax(np.abs(lower[k:, k])))
            lower[[k, pivot]], right[[k, pivot]] = lower[[pivot, k]], right[[pivot, k]]
            lower[k, k] = lower[k, k] or 1
            times = (lower[k + 1 :, k] << SOLVE_BITS) // lower[k, k]
            lower[k + 1 :, k:] -= (times[:, None] * lower[k, k:]) >> SOLVE_BITS
            right[k + 1 :] -= (times[:, None] * right[k]) >> SOLVE_BITS
        for k in range(d - 1, -1, -1):
            known = (lower[k, k + 1 :, None] * right[k + 1 :]).sum(axis=0) >> SOLVE_BITS if k < d - 1 else 0
            right[k] = ((right[k] - known) << SOLVE_BITS) // lower[k, k]
        for i in range(count):
            for j in range(i):
                right[:, i] -= (right[:, j] * ((right[:, i] * right[:, j]).sum() >> SOLVE_BITS)) >> SOLVE_BITS
            norm = math.isqrt(int((right[:, i] * right[:, i]).sum()))
            right[:, i] = (right[:, i] << SOLVE_BITS) // norm
    return np.array([[x / one for x in column] for column in right.T])


def principal_components(spark: SparkSession, matrix: np.ndarray, count: int) -> tuple[list[float], np.ndarray]:
    """The ``count`` largest positive eigenvalues of ``matrix``, falling, and unit eigenvectors (rows).

    ``matrix`` holds Python integers and is symmetric without negative eigenvalues.
    There are fewer when its rank is less. Each eigenvector is computed by a task.
    """
    if not len(matrix) or not any(matrix.diagonal()):
        return [], np.zeros((0, len(matrix)))
    roots = largest_roots(characteristic_polynomial(spark, matrix), count)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place in batch["place"].to_pylist():
                vectors = null_vectors(matrix, *roots[place])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([place] * len(vectors)), pa.array(list(vectors), pa.list_(pa.float64()))], ["place", "vector"]
                )

    table = spark.createDataFrame([(k,) for k in range(len(roots))], "place long").repartition(len(roots))
    rows = sorted(table.mapInArrow(run, "place long, vector array<double>").collect(), key=lambda row: row["place"])[:count]
    values = [roots[row["place"]][0] / (1 << ROOT_BITS) for row in rows]
    return values, np.array([row["vector"] for row in rows])
