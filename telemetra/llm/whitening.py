"""Whitening of embeddings by exact principal components.

Every entry becomes a whole number, so the scatter matrix of any number of vectors
is exact, and so is its characteristic polynomial: it is computed modulo many
primes, by reduction to Hessenberg form, and put together by the Chinese remainder
theorem. A symmetric matrix has real eigenvalues only; then the sign changes of the
shifted polynomial count exactly how many of them exceed a number, which finds each
to any precision. Inverse iteration in long arithmetic gives the components.

Spark reads the vectors twice, once for the scatter and once to project them. What
reaches one place depends on the length of a vector only. The polynomial's cost rises
with about the fifth power of that length: it suits vectors of up to some hundred entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm.common import read_corpus_table, stored

COMPONENTS = 8
#: Entries are rounded down to this fraction of one.
STEPS_PER_UNIT = 1024
#: Bits after the point of a computed eigenvalue.
_FRACTION = 128
#: Totals travel in parts of 32 bits; this many hold any square of single-precision entries.
_PARTS = 11


def whole_numbers(column: pa.Array) -> np.ndarray:
    """The vectors of an Arrow column in whole steps; doubles hold these exactly."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype("float64")
    return np.floor(flat * STEPS_PER_UNIT).reshape(len(column), -1)


def exact_products(rows: np.ndarray) -> np.ndarray:
    """``rows.T @ rows`` of whole numbers, as Python integers."""
    largest = float(np.abs(rows).max(initial=0))
    if largest**2 * len(rows) < 2**53:
        return (rows.T @ rows).astype("int64").astype(object)
    whole = np.frompyfunc(int, 1, 1)(rows)
    return whole.T @ whole


def scatter_matrix(vectors: DataFrame, size: int) -> tuple[int, np.ndarray, np.ndarray]:
    """The number n of ``embedding`` rows of ``size`` entries, their sums S, and n² times their covariance."""
    above = np.triu_indices(size + 1)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1), object)
        for batch in batches:
            if len(batch):
                rows = whole_numbers(batch["embedding"])
                # A last entry of one gives the sums and the number of rows, too.
                total = total + exact_products(np.hstack([rows, np.ones((len(rows), 1))]))
        left, columns = total[above], [np.arange(len(above[0]))]
        for _ in range(_PARTS - 1):
            columns.append((left & 0xFFFFFFFF).astype("int64"))
            left = left >> 32
        columns.append(left.astype("int64"))
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["place", *parts])

    parts = [f"part{k}" for k in range(_PARTS)]
    partial = vectors.select("embedding").mapInArrow(add_up, ", ".join(["place long", *(f"{name} long" for name in parts)]))
    summed = partial.groupBy("place").agg(*(F.sum(name).alias(name) for name in parts)).collect()  # one row per pair of entries
    total = np.zeros((size + 1, size + 1), object)
    for row in summed:
        i, j = above[0][row.place], above[1][row.place]
        total[i, j] = total[j, i] = sum(row[name] << 32 * k for k, name in enumerate(parts))
    n, sums = total[-1, -1], total[-1, :-1]
    return n, sums, n * total[:-1, :-1] - np.outer(sums, sums)


def primes_below(limit: int, product: int) -> list[int]:
    """Falling primes below ``limit`` (at most 2³²), as many as it takes to exceed ``product``."""
    found, reached, number = [], 1, limit | 1
    while reached <= product:
        number -= 2
        odd = number - 1
        twos = (odd & -odd).bit_length() - 1
        # These three witnesses decide every number below 2³².
        for witness in (2, 7, 61):
            power = pow(witness, odd >> twos, number)
            if power != 1 and all(pow(power, 1 << k, number) != odd for k in range(twos)):
                break
        else:
            found.append(number)
            reached *= number
    return found


def polynomial_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Coefficients of det(xI - matrix) modulo a prime below 2³¹, lowest first."""
    h = (matrix % prime).astype("int64")
    size = len(h)
    for m in range(1, size - 1):
        below = np.flatnonzero(h[m:, m - 1])
        if not len(below):
            continue
        swapped = [m + below[0], m]
        h[[m, m + below[0]]] = h[swapped]
        h[:, [m, m + below[0]]] = h[:, swapped]
        factors = h[m + 1 :, m - 1] * pow(int(h[m, m - 1]), -1, prime) % prime
        h[m + 1 :] = (h[m + 1 :] - factors[:, None] * h[m] % prime) % prime
        h[:, m] = (h[:, m] + (h[:, m + 1 :] * factors % prime).sum(axis=1)) % prime
    # Row k holds the polynomial of the first k rows and columns.
    found = np.zeros((size + 1, size + 1), "int64")
    found[0, 0] = 1
    for k in range(size):
        weights, chain = np.zeros(k + 1, "int64"), 1
        for i in range(k, -1, -1):
            weights[i] = h[i, k] * chain % prime
            chain = chain * int(h[i, i - 1]) % prime
        found[k + 1, 1:] = found[k, :-1]
        found[k + 1] = (found[k + 1] - (weights[:, None] * found[: k + 1] % prime).sum(axis=0)) % prime
    return found[size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients, lowest first, for a symmetric matrix of integers without negative eigenvalues."""
    # No coefficient exceeds the one of equal eigenvalues with the same sum; twice that leaves room for the sign.
    bound = 2 * (2 + int(np.trace(matrix)) // len(matrix)) ** len(matrix)
    primes = primes_below(1 << 31, bound)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [polynomial_modulo(matrix, prime) for prime in batch["prime"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["prime"], pa.array(found, pa.list_(pa.int64()))], names=["prime", "rests"])

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    rows = spark.createDataFrame([(prime,) for prime in primes], "prime long").repartition(tasks)
    whole, total = prod(primes), np.zeros(len(matrix) + 1, object)
    for row in rows.mapInArrow(reduce, "prime long, rests array<long>").collect():
        others = whole // row.prime
        total = (total + np.array(row.rests, object) * (others * pow(others, -1, row.prime))) % whole
    return [c - whole if 2 * c > whole else c for c in total]


def roots_above(polynomial: list[int], bound: int, fraction: int = 0) -> int:
    """How many roots, repeated ones included, exceed ``bound`` / 2^``fraction``; all roots must be real."""
    degree = len(polynomial) - 1
    scaled, power = [], 1
    for k, c in enumerate(polynomial):
        scaled.append(c * power << fraction * (degree - k))
        power *= bound or 1
    if bound:
        # The coefficients about the bound, up to positive factors.
        shifted = np.array(scaled[::-1], object)
        for k in range(degree, 0, -1):
            shifted[: k + 1] = np.add.accumulate(shifted[: k + 1])
        scaled = shifted.tolist()
    signs = [c > 0 for c in scaled if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int) -> list[int]:
    """The largest positive roots, falling, repeated ones repeated, in units of 2^-``_FRACTION`` rounded up."""
    top = -polynomial[-2] << _FRACTION  # the sum of all roots
    known = {0: roots_above(polynomial, 0), top: 0}
    found = []
    for place in range(1, min(count, known[0]) + 1):
        low = max(t for t, above in known.items() if above >= place)
        high = min(t for t, above in known.items() if above < place)
        while high - low > 1:
            middle = (low + high) // 2
            known[middle] = roots_above(polynomial, middle, _FRACTION)
            low, high = (middle, high) if known[middle] >= place else (low, middle)
        found.append(high)
    return found


def eigenvectors(matrix: np.ndarray, root: int, count: int) -> np.ndarray:
    """``count`` orthonormal columns that ``matrix`` stretches by ``root`` / 2^``_FRACTION``."""
    size = len(matrix)
    a = matrix * (1 << _FRACTION)
    a[np.diag_indices(size)] -= root
    digits = int(np.abs(a).max()).bit_length() + 64
    # The matrix is all but singular, so solving with it leaves little but the wanted directions.
    vectors = np.array(np.random.default_rng(3).integers(-(2**40), 2**40, (size, count)).tolist(), object)
    order, steps = np.arange(size), []
    for k in range(size):
        best = k + int(np.abs(a[k:, k]).argmax())
        a[[k, best]] = a[[best, k]]
        a[k, k] = a[k, k] or 1
        factors = (a[k + 1 :, k] << digits) // a[k, k]
        a[k + 1 :, k:] -= (factors[:, None] * a[k, k:]) >> digits
        steps.append((best, factors))
    for _ in range(3):
        vectors = vectors << digits
        for k, (best, factors) in enumerate(steps):
            vectors[[k, best]] = vectors[[best, k]]
            vectors[k + 1 :] -= (factors[:, None] * vectors[k]) >> digits
        for k in reversed(order):
            known = (a[k, k + 1 :, None] * vectors[k + 1 :]).sum(axis=0) >> digits if k + 1 < size else 0
            vectors[k] = ((vectors[k] - known) << digits) // a[k, k]
        vectors = np.stack([v * (1 << digits) // (isqrt(int((v * v).sum())) or 1) for v in vectors.T], axis=1)
    return np.linalg.qr((vectors / (1 << digits)).astype("float64"))[0]


@dataclass(frozen=True)
class Components:
    """Unit ``directions`` (one column each) and their ``roots``: n² times the variance along them."""

    directions: np.ndarray
    roots: list[float]
    shares: list[float]


def principal_components(spark: SparkSession, scatter: np.ndarray, count: int) -> Components:
    """The components of largest variance; directions without any variance are none."""
    trace = int(np.trace(scatter))
    if not trace:
        return Components(np.zeros((len(scatter), 0)), [], [])
    roots = largest_roots(characteristic_polynomial(spark, scatter), count)
    # One more than asked for may share the last root; any directions of that plane serve.
    columns = [eigenvectors(scatter, root, roots.count(root)) for root in dict.fromkeys(roots)]
    unit = 1 << _FRACTION
    return Components(np.hstack(columns), [root / unit for root in roots], [root / (trace * unit) for root in roots])


def _finite(vector: Column) -> Column:
    # Beyond single precision an entry counts as infinite.
    return F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= 3.4028234663852886e38))


def whitened_vectors(vectors: DataFrame, count: int = COMPONENTS) -> DataFrame:
    """Each vector along the ``count`` components of largest variance, scaled to unit variance.

    ``vectors`` has ``vec_id`` and ``embedding``. Entries are first rounded down to
    whole steps of 1/1024. Returns one row per row of ``vectors`` and component:
    ``vec_id``, ``component`` (from 1), ``n`` (vectors used), ``deviation`` (n² times
    the squared distance from the mean, exact; NULL beyond 38 digits), ``whitened``,
    ``explained`` (the component's share of all variance) and ``identity_error``
    (the largest difference between the result's covariance and the identity).

    Vectors that are null or empty, hold null or non-finite entries, or have another
    length than most take no part. Repeated rows and ids count as often as they
    occur. Without any variance there are no components, and no rows.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    rows = rows.filter(F.coalesce(_finite(F.col("embedding")), F.lit(False)))
    sizes = rows.groupBy(F.size("embedding").alias("size")).count().filter("size > 0").orderBy(F.desc("count"), "size").first()
    id_type = rows.schema["vec_id"].dataType.simpleString()
    result = f"vec_id {id_type}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if not sizes:
        return vectors.sparkSession.createDataFrame([], result)
    rows = rows.filter(F.size("embedding") == sizes["size"])
    n, sums, scatter = scatter_matrix(rows, sizes["size"])
    found = principal_components(vectors.sparkSession, scatter, count)
    if not found.roots:
        return vectors.sparkSession.createDataFrame([], result)
    scale = found.directions / np.sqrt(found.roots)
    furthest = max(map(abs, sums))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            steps = whole_numbers(batch["embedding"])
            small = len(sums) * (n * float(np.abs(steps).max()) + float(furthest)) ** 2 < 2**62
            kind = "int64" if small else object
            away = (steps.astype("int64") if small else np.frompyfunc(int, 1, 1)(steps)) * n - sums.astype(kind)
            distance = pa.array([str(d) for d in (away * away).sum(axis=1).tolist()])
            along = away.astype("float64") @ scale
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], distance, pa.array(list(along), pa.list_(pa.float64()))], names=["vec_id", "deviation", "along"]
            )

    projected = stored(rows.mapInArrow(project, f"vec_id {id_type}, deviation string, along array<double>"), "whitened")
    pairs = [(i, j) for i in range(len(found.roots)) for j in range(i + 1)]
    errors = [F.abs(F.covar_pop(F.col("along")[i], F.col("along")[j]) - int(i == j)) for i, j in pairs]
    error = projected.agg(F.array_max(F.array(*errors)).alias("error")).first()["error"]
    return projected.select(
        "vec_id", F.expr("try_cast(deviation as decimal(38,0))").alias("deviation"), F.posexplode("along").alias("place", "whitened")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.array(*map(F.lit, found.shares)), F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitened_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """All stored embeddings along their eight main components; a deviation beyond 64 bits is NULL."""
    found = whitened_vectors(read_corpus_table(spark, root, "embeddings"))
    return found.withColumn("deviation", F.expr("try_cast(deviation as bigint)"))
