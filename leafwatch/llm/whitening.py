"""Whitening of vectors along their leading principal components.

The covariance's eigenvalues are found by spectrum slicing.  For any shift, the signs in the
LDL' factors of the shifted matrix tell how many eigenvalues lie below it, so counts at a few
shifts isolate each leading eigenvalue.  Rayleigh quotient iteration then converges on it within
some three steps, and the counts at the ends of its interval certify that it has the right number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors handled at once.
ROWS = 2000
#: Tasks that add up the moments of all others; as many results come to the driver.
GROUPS = 16
EPS = np.finfo(float).eps
#: Directions with a smaller share of the variance have none, as far as double precision can tell.
LEAST_SHARE = 1e-11


@dataclass
class Moments:
    """Number, mean and summed products of deviations from the mean of some rows."""

    n: int
    mean: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, x: np.ndarray) -> "Moments":
        mean = x.mean(axis=0)
        x = x - mean
        return cls(len(x), mean, x.T @ x)

    def __add__(self, other: "Moments") -> "Moments":
        n, apart = self.n + other.n, other.mean - self.mean
        return Moments(n, self.mean + apart * (other.n / n),
                       self.products + other.products + np.outer(apart, apart) * (self.n * (other.n / n)))

    @property
    def covariance(self) -> np.ndarray:
        return self.products / self.n


@dataclass
class Whitening:
    """The fit of all vectors of one length."""

    n: int
    sums: list[int]         # exact
    axes: np.ndarray        # a column for each component, divided by the root of its eigenvalue
    explained: np.ndarray


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and squared off-diagonal of a tridiagonal matrix with the eigenvalues of ``a``."""
    a = a.copy()
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        size = np.sqrt(v @ v)
        if np.abs(v[1:]).max() == 0:
            continue
        v[0] += np.copysign(size, v[0])
        v /= np.sqrt(v @ v)
        # The reflection 1 - 2vv' from both sides.
        rest = a[k + 1:, k + 1:]
        w = 2 * (rest @ v)
        w -= v * (w @ v)
        rest -= np.outer(v, w) + np.outer(w, v)
        a[k + 1, k] = np.copysign(size, -v[0])
    return a.diagonal().copy(), a.diagonal(-1) ** 2


def count_below(diagonal: np.ndarray, squares: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """For each shift the number of smaller eigenvalues: negative pivots of the LDL' factors."""
    least = EPS * max(np.abs(diagonal).max(), np.sqrt(squares.max(initial=0)), 1e-300)
    pivot = diagonal[0] - shifts
    below = (pivot < 0).astype(int)
    for d, s in zip(diagonal[1:], squares):
        pivot = d - shifts - s / np.where(np.abs(pivot) < least, -least, pivot)
        below += pivot < 0
    return below


def leading_components(v: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a covariance and their unit vectors, as columns.

    Directions without variance are left out.  Equal eigenvalues get any orthogonal vectors of
    their common space.
    """
    size, trace = len(v), float(np.trace(v))
    values: list[float] = []
    vectors = np.zeros((size, 0))
    if not trace > 0:
        return np.array(values), vectors
    v = v / trace
    diagonal, squares = tridiagonal(v)
    small = 4 * size * EPS
    random = np.random.default_rng(0)
    for number in range(min(count, size)):
        low, high, ends = -small, 1 + small, (0, size)
        # The eigenvalue that has ``size - number - 1`` smaller ones.
        found, wanted = None, size - number - 1
        while found is None:
            inner = np.linspace(low, high, 34)[1:-1]
            below = count_below(diagonal, squares, inner)
            edges = np.r_[low, inner, high]
            counts = np.r_[ends[0], below, ends[1]]
            k = int(np.argmax(counts > wanted))
            low, high, ends = edges[k - 1], edges[k], (counts[k - 1], counts[k])
            if high - low <= small or counts[k] - counts[k - 1] == 1:
                found = refine(v, vectors, low, high, small, random)
        if found[0] < LEAST_SHARE:
            break
        values.append(found[0])
        vectors = np.column_stack([vectors, found[1]])
    return np.array(values) * trace, vectors


def refine(v: np.ndarray, known: np.ndarray, low: float, high: float, small: float,
           random: np.random.Generator) -> tuple[float, np.ndarray] | None:
    """Rayleigh quotient iteration from the middle of an interval; None if it leaves the interval."""

    def solve(shift: float, x: np.ndarray) -> np.ndarray:
        shifted = v - shift * np.eye(len(v))
        try:
            x = np.linalg.solve(shifted, x)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
            x = np.linalg.solve(shifted + small * EPS * np.eye(len(v)), x)
        for _ in range(2):
            x = x - known @ (known.T @ x)
        return x / np.sqrt(x @ x)

    x = random.normal(size=len(v))
    shift = (low + high) / 2
    for _ in range(3):
        x = solve(shift, x)
    for _ in range(20):
        value = float(x @ v @ x)
        if np.abs(v @ x - value * x).max() <= 4 * EPS:
            break
        x = solve(value, x)
    value = float(x @ v @ x)
    return (value, x) if low - small <= value <= high + small or high - low <= small else None


def levels(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The lengths of the vectors of an Arrow list column and all their components in one array."""
    return np.diff(column.offsets.to_numpy()), column.flatten().to_numpy()


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows with vectors of one length, and the vectors as a matrix."""
    for batch in batches:
        for part in (batch.slice(k, ROWS) for k in range(0, batch.num_rows, ROWS)):
            lengths = levels(part["x"])[0]
            for length in np.unique(lengths):
                some = part.filter(pa.array(lengths == length))
                yield some, levels(some["x"])[1].reshape(some.num_rows, -1)


def summed(rows: DataFrame, values) -> dict[int, tuple[list[int], Moments]]:
    """Exact sums of ``x`` and moments of ``values(x)``, over all rows, by vector length.

    Each task sums up its own rows, a few tasks those results, and the driver the rest.
    """
    schema = "part int, length int, n long, sums array<string>, mean binary, products binary"

    def emit(part: int, totals: dict) -> Iterator[pa.RecordBatch]:
        for length, (sums, m) in sorted(totals.items()):
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([length], pa.int32()), pa.array([m.n]),
                 pa.array([[str(s) for s in sums]]), pa.array([m.mean.tobytes()]), pa.array([m.products.tobytes()])],
                ["part", "length", "n", "sums", "mean", "products"])

    def add(totals: dict, length: int, sums: list[int], m: Moments) -> None:
        if length in totals:
            before, old = totals[length]
            sums, m = [a + b for a, b in zip(before, sums)], old + m
        totals[length] = sums, m

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict = {}
        for _, x in blocks(batches):
            high, low = x >> 20, x & 0xFFFFF  # sums of either half can't overflow
            sums = [(a << 20) + b for a, b in zip(high.sum(axis=0).tolist(), low.sum(axis=0).tolist())]
            add(totals, x.shape[1], sums, Moments.of(values(x)))
        yield from emit(TaskContext.get().partitionId(), totals)

    def unpack(row: dict) -> tuple[int, list[int], Moments]:
        mean = np.frombuffer(row["mean"])
        return row["length"], [int(s) for s in row["sums"]], Moments(
            row["n"], mean, np.frombuffer(row["products"]).reshape(mean.size, -1))

    def further(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict = {}
        part = 0
        for batch in batches:
            for row in batch.to_pylist():
                part = row["part"]
                add(totals, *unpack(row))
        yield from emit(part, totals)

    partial = rows.select("x").mapInArrow(first, schema)
    partial = partial.repartition(GROUPS, F.col("part")).sortWithinPartitions("part").mapInArrow(further, schema)
    totals: dict = {}
    for row in sorted(partial.collect(), key=lambda r: r.part):
        add(totals, *unpack(row.asDict()))
    return totals


def whitened(x: np.ndarray, fit: Whitening) -> np.ndarray:
    return (x - np.array([s / fit.n for s in fit.sums])) @ fit.axes


def deviation(x: np.ndarray, fit: Whitening) -> list[int]:
    """Exact squared distance of each row of ``x`` from the mean, times n squared."""
    most = max(max(abs(fit.n * int(lo) - s), abs(fit.n * int(hi) - s))
               for lo, hi, s in zip(x.min(axis=0), x.max(axis=0), fit.sums))
    if most ** 2 * x.shape[1] < 2 ** 63 and fit.n * int(np.abs(x).max()) < 2 ** 63:
        apart = fit.n * x - np.array(fit.sums, np.int64)
        return (apart * apart).sum(axis=1).tolist()
    apart = fit.n * x.astype(object) - np.array(fit.sums, object)
    return (apart * apart).sum(axis=1).tolist()


def whiten(vectors: DataFrame, components: int = 8, scale: int = 1024, base: int = 100_000) -> DataFrame:
    """Each usable row of ``vectors`` (vec_id, embedding) on the leading principal components.

    Components become whole numbers first: floor(scale * c) + base.  Returns, for each row and
    component (from 1, by falling eigenvalue): vec_id, component, n (vectors fitted), deviation
    (sum over dimensions of (n * x - S) squared, S being the sum of x, exact, as a decimal string), whitened, explained
    (the component's share of the variance) and identity_error (how far the covariance of all
    whitened values is from the identity, at most).

    Rows whose vector is null, empty, or holds null or non-finite components are left out, and so
    are those with components of 2^62 / scale or more, whose whole numbers don't fit in a long.  Vectors of different lengths are fitted apart.  Directions without variance are no
    components; equal vectors alone thus give no rows.  Repeated rows count as often as they
    occur.  Other columns are ignored.
    """
    c = F.col("embedding")
    usable = (F.size(c) > 0) & F.forall(c, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) * scale < 2.0 ** 62))
    rows = (vectors.select(F.col("vec_id").cast("long"), c.cast("array<double>").alias("embedding"))
            .where(usable)
            .select("vec_id", F.transform(c, lambda v: F.floor(v * scale) + base).alias("x")))

    fits = {}
    for length, (sums, moments) in summed(rows, lambda x: x.astype(float)).items():
        covariance = moments.covariance
        values, axes = leading_components(covariance, components)
        fits[length] = Whitening(moments.n, sums, axes / np.sqrt(values), values / np.trace(covariance))
    fits = {length: fit for length, fit in fits.items() if len(fit.explained)}
    errors = {}
    if fits:
        # All vectors of a length that has components, whitened; the others add nothing.
        known = rows.where(F.size("x").isin(sorted(fits)))
        errors = {length: float(np.abs(moments.covariance - np.eye(len(moments.mean))).max()) for length, (_, moments)
                  in summed(known, lambda x: whitened(x, fits[x.shape[1]])).items()}

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in blocks(batches):
            fit = fits.get(x.shape[1])
            if not fit:
                continue
            y = whitened(x, fit)
            rows, found = y.shape
            every = pa.array(np.repeat(np.arange(rows), found))
            yield pa.RecordBatch.from_arrays(
                [part["vec_id"].take(every), pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), rows)),
                 pa.array(np.full(y.size, fit.n)), pa.array([str(d) for d in deviation(x, fit)]).take(every),
                 pa.array(y.ravel()), pa.array(np.tile(fit.explained, rows)),
                 pa.array(np.full(y.size, errors[x.shape[1]]))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, "vec_id long, component int, n long, deviation string, whitened double, "
                                    "explained double, identity_error double")
