"""Whitens vectors: decorrelated components of unit variance, from eigenvalue intervals solved by contour integration."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airseries.session import ensure_on_executors

SCALE, SHIFT = 64, 1_000_000  # an entry c counts as floor(64 c) + 1,000,000
LARGEST = float(1 << 46)  # entries beyond it wouldn't stay whole numbers
NODES = 8  # of the quadrature on the upper half of a contour
CROWD = 12  # eigenvalues in an interval, at most, unless they lie too close to be parted
ROUNDS = 20


def count_below(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix lie below ``shift``: the negative pivots of the shifted matrix.

    Pivots are single entries or, where the diagonal is small, pairs with one negative and one positive eigenvalue.
    """
    rest = matrix - shift * np.eye(len(matrix))
    negative = 0
    while len(rest):
        diagonal = int(np.argmax(np.abs(np.diag(rest))))
        i, j = np.unravel_index(np.argmax(np.abs(rest)), rest.shape)
        if not rest[i, j]:
            break
        pivot = [diagonal] if abs(rest[diagonal, diagonal]) >= 0.64 * abs(rest[i, j]) else [i, j]
        negative += int(rest[diagonal, diagonal] < 0) if len(pivot) == 1 else 1
        others = np.setdiff1d(np.arange(len(rest)), pivot)
        rest = rest[np.ix_(others, others)] - rest[np.ix_(others, pivot)] @ np.linalg.solve(rest[np.ix_(pivot, pivot)], rest[np.ix_(pivot, others)])
        rest = (rest + rest.T) / 2
    return negative


def intervals(matrix: np.ndarray) -> list[tuple[float, float, int]]:
    """Intervals that hold all eigenvalues, from the greatest down, with the number in each: few, or a tight cluster."""
    reach = float(np.abs(matrix).sum(axis=1).max()) * 1.01 or 1.0
    waiting, found = [(-reach, reach, 0, len(matrix))], []
    while waiting:
        low, high, below, until = waiting.pop()
        if until == below:
            continue
        if until - below <= CROWD or high - low < 1e-9 * reach:
            found.append((low, high, until - below))
            continue
        middle = (low + high) / 2
        count = min(max(count_below(matrix, middle), below), until)
        waiting += [(low, middle, below, count), (middle, high, count, until)]
    return found


def solve_interval(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues between ``low`` and ``high`` with unit eigenvectors, from the greatest down.

    Solves with complex shifts on a circle through both ends, summed by Gauss-Legendre weights, project random vectors
    onto the wanted eigenvectors.  Rayleigh-Ritz values of the projection are refined until residuals vanish.
    """
    size = len(matrix)
    random = np.random.default_rng(7)
    basis = random.standard_normal((size, min(size, 2 * count + 4)))
    centre, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(NODES)
    turns = np.exp(1j * np.pi / 2 * (nodes + 1))
    scale = np.abs(matrix).max() or 1.0
    for _ in range(ROUNDS):
        projected = np.zeros_like(basis)
        for weight, turn in zip(weights, turns):
            solved = np.linalg.solve((centre + radius * turn) * np.eye(size) - matrix, basis)
            projected += weight / 2 * radius * (turn * solved).real
        basis = np.linalg.qr(projected)[0]
        values, inner = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ inner
        # With exact vectors outside the interval too, those nearest to its centre are the wanted ones.
        own = np.sort(np.argsort(np.abs(values - centre), kind="stable")[:count])[::-1]
        residual = np.abs(matrix @ basis[:, own] - basis[:, own] * values[own]).max()
        if residual <= 1e-14 * size * scale:
            break
    return values[own], basis[:, own]


def principal_components(covariance: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` greatest eigenvalues and their unit eigenvectors (columns).

    Intervals are solved from the top until enough are found.  Counts of eigenvalues tell how many each must give.
    """
    values, vectors = [], []
    for low, high, count in intervals(covariance):
        if sum(map(len, values)) >= wanted:
            break
        found = solve_interval(covariance, low, high, count)
        values.append(found[0])
        vectors.append(found[1])
    if not values:
        return np.zeros(0), np.zeros((len(covariance), 0))
    # Intervals are solved apart; this removes what rounding leaves between their vectors.
    return np.concatenate(values)[:wanted], np.linalg.qr(np.hstack(vectors))[0][:, :wanted]


def _moments(vectors: DataFrame, size: int, centre: np.ndarray, project: np.ndarray) -> np.ndarray:
    """The covariance (divisor n) of all vectors less ``centre``, projected; partial sums are added by Spark."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((project.shape[1],) * 2), 0
        for batch in batches:
            own = (batch.column("x").flatten().to_numpy().reshape(-1, size) - centre) @ project
            total += own.T @ own
            n += len(own)
        if n:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size + 1)), pa.array(np.append(total.ravel(), n))], ["cell", "value"])

    cells = vectors.select("x").mapInArrow(add, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).orderBy("cell")
    values = cells.toPandas()["value"].to_numpy()
    return (values[:-1] / values[-1]).reshape((project.shape[1],) * 2)


def whole_numbers(vector: Column) -> Column:
    """The vector in whole numbers; null if it, or an entry, is null, not finite or too large."""
    entry = lambda c: F.floor(c.cast("double") * SCALE) + SHIFT
    fits = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST, F.lit(False)))
    return F.when(fits & (F.size(vector) > 0), F.transform(vector, entry))


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """The whitened principal components of every vector, a row for each.

    ``vectors`` needs ``vec_id`` and ``embedding`` (an array of numbers); other columns are ignored.  Rows are left out if
    the vector is null, empty, holds a null, an entry that isn't finite or one beyond 2^46, or has another length than
    most vectors (of equally common lengths, the greatest).  All other rows count, repeated ones each time.

    Only sums reach Spark's driver: the covariance of d dimensions has d * d numbers, whatever the number of vectors.

    Returns per vector and component (from 1, by falling variance): ``vec_id``, ``component``, ``n`` (vectors),
    ``deviation`` (squared distance from the mean, times n squared, exact; null if beyond a 64-bit number),
    ``whitened``, ``explained`` (share of the variance) and ``identity_error`` (the greatest difference between the
    covariance of all ``whitened`` and the identity).  Components without variance have ``whitened`` null, and don't
    count for ``identity_error``, which is null if there are no others.  A sign may turn, for all vectors alike.
    """
    spark = vectors.sparkSession
    ensure_on_executors(spark)
    rows = vectors.select(F.col("vec_id"), whole_numbers(F.col("embedding")).alias("x")).where("x is not null")
    kind = rows.schema["vec_id"].dataType.simpleString()
    out = f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    size = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if size is None:
        return spark.createDataFrame([], out)
    size, n = size
    rows = rows.where(F.size("x") == size)
    sums = rows.select(F.posexplode("x").alias("at", "x")).groupBy("at").agg(F.sum(F.col("x").cast("decimal(38,0)")).alias("sum")).orderBy("at")
    sums = [int(row["sum"]) for row in sums.collect()]
    centre = np.array([s / n for s in sums])
    covariance = _moments(rows, size, centre, np.eye(size))
    covariance = (covariance + covariance.T) / 2
    values, basis = principal_components(covariance, min(components, size))
    total = float(np.trace(covariance))
    varies = values > 1e-12 * max(total, 1e-300)
    project = np.where(varies, basis / np.sqrt(np.where(varies, values, 1)), 0)
    error = None
    if varies.any():
        error = float(np.abs(_moments(rows, size, centre, project[:, varies]) - np.eye(int(varies.sum()))).max())
    explained = values / total if total else np.zeros(len(values))
    # n x - S in 64 bits where its squares can't overflow, else in Python's whole numbers.
    whole, rest = np.array([s // n for s in sums]), [s % n for s in sums]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                x = part.column("x").flatten().to_numpy().reshape(-1, size)
                off = x - whole
                if (float(np.abs(off).max()) + 1) * n < 2.0**31 / np.sqrt(size):
                    deviation = ((off * n - np.array(rest)) ** 2).sum(axis=1).tolist()
                else:
                    deviation = [sum((n * d - r) ** 2 for d, r in zip(own, rest)) for own in off.tolist()]
                    deviation = [d if d < 1 << 63 else None for d in deviation]
                white = ((x - centre) @ project).ravel()
                k = len(values)
                ids = part.column("vec_id").take(pa.array(np.repeat(np.arange(len(x)), k)))
                columns = [
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(white), n)),
                    pa.array([d for d in deviation for _ in range(k)], pa.int64()),
                    pa.array(white, mask=np.tile(~varies, len(x))),
                    pa.array(np.tile(explained, len(x))),
                    pa.array([error] * len(white), pa.float64()),
                ]
                yield pa.RecordBatch.from_arrays([ids, *columns], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.select("vec_id", "x").mapInArrow(apply, out)
