"""Whitening of embeddings: their leading principal components, each scaled to unit variance.

Entries are first put on a grid of whole numbers, so sums over any number of executors are exact
and come out the same in any order. The executors add up the covariance of centred vectors; its
size depends on the length of the vectors only. The driver finds the leading eigenvectors of that
one matrix, and the executors project all vectors onto them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GRID = 1024  # steps of the grid in one unit of an entry
SHIFT = 100_000  # added on the grid, so that usual entries are positive
LARGEST_ENTRY = 2.0 ** 30
COMPONENTS = 8
# Eigenvalues closer than this share of the matrix norm count as a cluster.
CLUSTER_GAP = 1e-3
OUTPUT = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
          "identity_error double")


# --- eigenvectors of one symmetric matrix -----------------------------------------------

def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and the orthogonal Q with Q' matrix Q tridiagonal, by Householder
    reflections."""
    a = matrix.astype(float).copy()
    n = len(a)
    q = np.eye(n)
    for k in range(n - 2):
        v = a[k + 1:, k].copy()
        reflected = -np.copysign(np.linalg.norm(v), v[0])
        if reflected == 0:
            continue
        v[0] -= reflected
        v /= np.linalg.norm(v)
        rest = a[k + 1:, k + 1:]
        w = rest @ v
        w -= (v @ w) * v
        rest -= 2 * (np.outer(v, w) + np.outer(w, v))
        a[k + 1:, k] = a[k, k + 1:] = 0
        a[k + 1, k] = a[k, k + 1] = reflected
        q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), q


def eigenvalues_below(diagonal: np.ndarray, off: np.ndarray, points: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix are below each of ``points``: the negative
    terms of its Sturm sequence there."""
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    squares = np.append(0.0, off ** 2)
    term = np.ones(len(points))
    below = np.zeros(len(points), int)
    for d, square in zip(diagonal, squares):
        term = d - points - square / term
        term = np.where(np.abs(term) < tiny, -tiny, term)
        below += term < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, falling, all bisected at once to double precision."""
    reach = np.append(0.0, np.abs(off)) + np.append(np.abs(off), 0.0)
    margin = np.finfo(float).eps * (np.abs(diagonal) + reach).max() + np.finfo(float).tiny
    low = np.full(count, (diagonal - reach).min() - margin)
    high = np.full(count, (diagonal + reach).max() + margin)
    place = len(diagonal) - 1 - np.arange(count)  # how many eigenvalues are smaller
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        above = eigenvalues_below(diagonal, off, middle) <= place
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def eigenvectors(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A unit eigenvector of the tridiagonal matrix for each of the falling ``values``, in rows.

    Inverse iteration from seeded starts. Vectors of close eigenvalues would all turn to one
    direction, so in a cluster each is made orthogonal to those before it after every step.
    """
    matrix = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    norm = np.abs(matrix).sum(1).max() or 1.0
    start = np.random.default_rng(7)
    vectors = np.zeros((len(values), len(diagonal)))
    first = 0  # of the cluster
    for k, value in enumerate(values):
        if k and values[k - 1] - value > CLUSTER_GAP * norm:
            first = k
        # A slight shift, another one for each of equal eigenvalues, keeps the system solvable.
        shifted = matrix - (value - (k - first + 1) * 4 * np.finfo(float).eps * norm) * np.eye(len(matrix))
        vector = start.standard_normal(len(matrix))
        for _ in range(5):
            vector = np.linalg.solve(shifted, vector)
            vector /= np.abs(vector).max()
            for _ in range(2):
                vector -= vectors[first:k].T @ (vectors[first:k] @ vector)
            vector /= np.linalg.norm(vector)
        vectors[k] = vector
    return vectors


def leading_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors in rows, at most ``count``.

    Eigenvalues that are zero up to rounding are left out: along them the vectors don't vary.
    The largest entry of a vector is positive, so reruns agree.
    """
    diagonal, off, q = tridiagonal(covariance)
    values = leading_eigenvalues(diagonal, off, min(count, len(diagonal)))
    values = values[values > 4 * len(diagonal) * np.finfo(float).eps * max(values[0], 0.0)]
    vectors = eigenvectors(diagonal, off, values) @ q.T
    largest = np.abs(vectors).argmax(1)
    return values, vectors * np.sign(vectors[np.arange(len(vectors)), largest])[:, None]


# --- the vectors --------------------------------------------------------------------------

def on_grid(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``column`` of its usable vectors of ``size`` entries, and these on the grid."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(float)  # nulls become NaN
    fits = lengths == size
    vectors = entries[np.repeat(fits, lengths)].reshape(-1, size)
    usable = (np.abs(vectors) < LARGEST_ENTRY).all(1)  # false for NaN
    return np.flatnonzero(fits)[usable], np.floor(GRID * vectors[usable]).astype(np.int64) + SHIFT


@dataclass
class Whitening:
    """What the executors need to project vectors; ``sums`` holds exact whole numbers."""

    n: int
    sums: list[int]
    covariance: np.ndarray
    values: np.ndarray
    components: np.ndarray

    @property
    def centre(self) -> np.ndarray:
        """The mean rounded to whole numbers. Entries less the centre are small, so their products
        add up exactly."""
        return np.array([(2 * s + self.n) // (2 * self.n) for s in self.sums], np.int64)

    @property
    def left(self) -> list[int]:
        """n times the distance from the centre to the mean."""
        return [s - self.n * int(c) for s, c in zip(self.sums, self.centre)]

    def deviations(self, offsets: np.ndarray) -> pa.Array:
        """Sum over the entries of (n x - S) squared, null where it passes 64 bits. ``offsets`` are
        the entries less the centre."""
        largest = self.n * (float(np.abs(offsets).max(initial=0)) + 1)
        if largest * largest * offsets.shape[1] < 2.0 ** 62:
            return pa.array(((self.n * offsets - np.array(self.left, np.int64)) ** 2).sum(1))
        exact = ((self.n * offsets.astype(object) - np.array(self.left, object)) ** 2).sum(1)
        return pa.array([d if d < 1 << 63 else None for d in exact], pa.int64())


def entry_sums(vectors: DataFrame) -> tuple[int, list[int]]:
    """Number of usable vectors of the most common length, and the exact sum of each entry."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, int] = defaultdict(int)
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            lengths = pc.unique(pc.list_value_length(batch.column(1))).drop_null().to_pylist()
            for size in filter(None, lengths):
                at, x = on_grid(batch.column(1), size)
                counts[size] += len(at)
                sums[size] = sums.get(size, 0) + x.sum(0).astype(object)
        rows = [(size, counts[size], i, Decimal(int(total)))
                for size, totals in sums.items() for i, total in enumerate(totals)]
        yield pa.record_batch([pa.array(list(c), t) for c, t in zip(
            zip(*rows) if rows else [[]] * 4, [pa.int32(), pa.int64(), pa.int32(), pa.decimal128(38, 0)])],
            ["size", "n", "entry", "total"])

    best = (vectors.mapInArrow(add_up, "size int, n long, entry int, total decimal(38,0)")
            .groupBy("size", "entry").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
            .groupBy("size").agg(F.first("n").alias("n"), F.array_sort(F.collect_list(F.struct("entry", "total"))).alias("sums"))
            .orderBy(F.desc("n"), "size").first())
    return (best.n, [int(s.total) for s in best.sums]) if best else (0, [])


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """The whitening of ``vec_id`` and ``embedding`` in ``vectors``. The driver receives one cell for
    each pair of entries, however many vectors there are."""
    n, sums = entry_sums(vectors)
    model = Whitening(n, sums, np.zeros((len(sums), len(sums))), np.zeros(0), np.zeros((0, len(sums))))
    if not n:
        return model
    size, centre = len(sums), model.centre

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((size, size))
        for batch in batches:
            offsets = (on_grid(batch.column(1), size)[1] - centre).astype(float)
            products += offsets.T @ offsets
        row, column = np.triu_indices(size)
        yield pa.record_batch([pa.array(row, pa.int32()), pa.array(column, pa.int32()), pa.array(products[row, column])],
                              ["i", "j", "product"])

    cells = (vectors.mapInArrow(multiply, "i int, j int, product double")
             .groupBy("i", "j").agg(F.sum("product").alias("product")).toPandas())
    left = np.array(model.left, float) / n
    covariance = np.zeros((size, size))
    covariance[cells["i"], cells["j"]] = covariance[cells["j"], cells["i"]] = cells["product"] / n
    model.covariance = covariance - np.outer(left, left)
    if np.trace(model.covariance) > 0:
        model.values, model.components = leading_components(model.covariance, components)
    return model


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row for every usable vector and component (from 1, by falling variance).

    ``whitened`` is the vector's place along the component in standard deviations, ``explained``
    the component's share of the whole variance, ``deviation`` the exact squared distance of the
    vector from the mean, times n squared, on the grid (null past 64 bits). ``identity_error`` says
    how far the covariance of ``whitened`` is from the identity.

    Vectors that are null or hold a null, a NaN, an infinity or an entry beyond 2^30 are left out,
    as are those of another length than most. Components without variance don't exist, so equal
    vectors and empty tables give no rows. Repeated rows and null ids count one by one. Only
    ``vec_id`` and ``embedding`` are read.
    """
    vectors = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    model = fit(vectors, components)
    scaled = model.components / np.sqrt(model.values)[:, None]
    count = len(scaled)
    explained = model.values / (np.trace(model.covariance) or 1.0)
    error = float(np.abs(scaled @ model.covariance @ scaled.T - np.eye(count)).max(initial=0.0))
    shared = embeddings.sparkSession.sparkContext.broadcast((model, scaled, explained, error))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, scaled, explained, error = shared.value
        centre, left = model.centre, np.array(model.left, float) / max(model.n, 1)
        for batch in batches if count else ():
            at, x = on_grid(batch.column(1), len(centre))
            offsets = x - centre
            whitened = (offsets - left) @ scaled.T
            each = np.repeat(np.arange(len(at)), count)
            yield pa.record_batch([
                batch.column(0).take(pa.array(at[each])), pa.array(np.tile(np.arange(1, count + 1), len(at)), pa.int32()),
                pa.array(np.full(len(each), model.n)), model.deviations(offsets).take(pa.array(each)),
                pa.array(whitened.ravel()), pa.array(np.tile(explained, len(at))), pa.array(np.full(len(each), error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(project, OUTPUT)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings along their eight leading components."""
    return whiten(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
