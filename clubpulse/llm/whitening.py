"""Whiten vectors: express them by their leading principal components, each scaled to variance 1.

The components come from subspace iteration. Every multiplication with the
covariance is one pass over the vectors, spread over the cluster: each task sums
XᵀXQ of its centred vectors, and only that small product leaves the tasks.
Between the passes a Chebyshev recurrence damps the directions of low variance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clubpulse.llm.vectors import finite_vector, usual_length
from clubpulse.session import checkpoint

WIDTH = 20          # directions followed, or twice the components wanted
DEGREE = 8          # passes between two looks at the subspace
CERTIFIED = 1e-13   # |Ve - λe| that an eigenvector may leave, in units of the largest λ
MOST_ROUNDS = 100
BLOCK_BYTES = 4 << 20


class Whitening(NamedTuple):
    """A fitted transform. ``components`` has a unit eigenvector of the
    covariance in each column, by falling ``variances``; ``explained`` is each
    one's share of the whole variance. ``count`` and ``sums`` describe the
    vectors it was fitted on; ``identity_error`` is the largest entry by which
    the covariance of their whitened forms departs from the identity."""
    count: int
    sums: list
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.count for s in self.sums])

    def transform(self, rows: DataFrame, vector: str, out: str = "whitened") -> DataFrame:
        """Append the whitened form of each vector, an array of doubles; NULL
        where the vector has another length or an entry that is no finite number."""
        mean, scaled = self.mean, self.components / np.sqrt(self.variances)
        fits = finite_vector(vector) & (F.size(vector) == len(mean))
        # The vector goes last, under a name that clashes with none.
        sent = rows.drop(out).withColumn("__vector", F.when(fits, F.col(vector).cast("array<double>")))
        schema = sent.drop("__vector").withColumn(out, F.lit(None).cast("array<double>")).schema

        def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in stream:
                *kept, vectors = batch.columns
                made = (vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(mean)) - mean) @ scaled
                there = np.array(vectors.is_valid())
                offsets = np.append(0, np.cumsum(there * scaled.shape[1])).astype(np.int32)
                lists = pa.ListArray.from_arrays(offsets, made.ravel(), mask=pa.array(~there))
                yield pa.RecordBatch.from_arrays([*kept, lists], names=schema.names)

        return sent.mapInArrow(run, schema)


def _packed(rows: DataFrame, vector: str, size: int) -> DataFrame:
    """The vectors as blocks of doubles, which each pass reads as they are."""
    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            matrix = batch.column(0).flatten().to_numpy().reshape(-1, size)
            step = max(1, BLOCK_BYTES // (8 * size))
            for i in range(0, len(matrix), step):
                yield pa.RecordBatch.from_arrays([pa.array([matrix[i:i + step].tobytes()], pa.binary())], ["block"])

    return checkpoint(rows.select(F.col(vector).cast("array<double>")).mapInArrow(run, "block binary"))


def _summed(blocks: DataFrame, compute: Callable[[np.ndarray], np.ndarray], size: int, width: int) -> np.ndarray:
    """The sum over all blocks of a ``width`` columns wide matrix made from each."""
    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in stream:
            for block in batch.column(0):
                made = compute(np.frombuffer(block.as_buffer()).reshape(-1, size))
                total = made if total is None else total + made
        if total is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["place", "value"])

    parts = blocks.mapInArrow(run, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
    found = parts.toPandas().sort_values("place")["value"].to_numpy()
    return found.reshape(-1, width)


def leading_eigenvectors(multiply: Callable[[np.ndarray], np.ndarray], size: int,
                         count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix without negative
    ones, and their eigenvectors. The matrix is known by what ``multiply`` makes
    of a few columns.

    Two Krylov steps show where the spectrum begins and ends. Then each round
    filters the subspace: a Chebyshev polynomial of the matrix stays small on the
    eigenvalues below those followed and grows fast above them. A QR
    factorisation and the Rayleigh-Ritz projection turn the result into
    eigenvectors, whose residuals are checked.
    """
    width = min(size, max(WIDTH, 2 * count))
    block = np.linalg.qr(np.random.default_rng(5).normal(size=(size, width)))[0]
    basis, images = block, multiply(block)
    for _ in range(2):
        if (room := min(width, size - basis.shape[1])) == 0:
            break
        # Orthogonalised twice, as the first time leaves rounding errors.
        new = images[:, -width:]
        for _ in range(2):
            new = np.linalg.qr(new - basis @ (basis.T @ new))[0]
        new = np.linalg.qr(np.concatenate([basis, new[:, :room]], axis=1))[0][:, -room:]
        basis, images = np.concatenate([basis, new], axis=1), np.concatenate([images, multiply(new)], axis=1)
    values, turn = np.linalg.eigh(basis.T @ images)
    low, block = max(values[0], 0.0), basis @ turn[:, ::-1][:, :width]

    best = np.inf
    for _ in range(MOST_ROUNDS):
        block = np.linalg.qr(block)[0]
        images = multiply(block)
        values, turn = np.linalg.eigh(block.T @ images)
        values, turn = values[::-1], turn[:, ::-1]
        block, images = block @ turn, images @ turn
        left = np.linalg.norm(images - block * values, axis=0)[:count].max()
        # Rounding sets a limit, seen when a round no longer helps.
        if left <= CERTIFIED * values[0] or (left > best / 2 and best <= 100 * CERTIFIED * values[0]):
            return values[:count], block[:, :count]
        best = min(best, left)
        low = min(low, max(values[-1], 0.0))
        centre, half = (values[-1] + low) / 2, max((values[-1] - low) / 2, 1e-6 * values[0])
        before, block = block, (images - centre * block) / half
        for _ in range(DEGREE - 1):
            before, block = block, 2 * (multiply(block) - centre * block) / half - before
        # Each column grew by its own eigenvalue; that says nothing of its use.
        block /= np.linalg.norm(block, axis=0)
    raise ArithmeticError(f"eigenvectors not certified after {MOST_ROUNDS} rounds: residual {left}")


def fit_whitening(rows: DataFrame, vector: str, count: int = 8) -> Whitening | None:
    """Fit a transform to up to ``count`` components on all usable vectors.

    Vectors that are null, empty or hold null or non-finite entries are left
    out, as are those of another length than most have. Repeated rows count each
    time; other columns are ignored. Directions without variance are no
    components, so equal vectors leave none. Without any usable vector there is
    nothing to fit and the result is None.
    """
    usable = rows.select(F.col(vector).alias("v")).where(finite_vector("v"))
    usual = usual_length(usable, "v")
    if usual is None:
        return None
    size, total = usual
    usable = usable.where(F.size("v") == size)
    sums = [s for (s,) in usable.select(F.posexplode("v")).groupBy("pos").agg(
        F.sum("col").alias("s")).orderBy("pos").select("s").collect()]
    mean = np.array([s / total for s in sums])
    blocks = _packed(usable, "v", size)

    def multiply(q: np.ndarray) -> np.ndarray:
        def product(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ q)
        return _summed(blocks, product, size, q.shape[1]) / total

    variance = _summed(blocks, lambda x: np.square(x - mean).sum(axis=0)[:, None], size, 1).sum() / total
    if variance == 0:
        return Whitening(total, sums, np.zeros((size, 0)), np.zeros(0), np.zeros(0), 0.0)
    values, vectors = leading_eigenvectors(multiply, size, min(count, size))
    real = values > 1e-12 * values[0]
    values, vectors = values[real], vectors[:, real]
    scaled = vectors / np.sqrt(values)

    def spread(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ scaled
        return white.T @ white

    audit = _summed(blocks, spread, size, len(values)) / total - np.eye(len(values))
    return Whitening(total, sums, vectors, values, values / variance, float(np.abs(audit).max()))


WHITENED = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
            "identity_error double")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The embeddings along their eight leading principal components, one row
    for each, with each vector's squared distance from the mean.

    Entries are first rounded to whole 1024ths, so that sums over them are exact;
    ``deviation`` is the squared distance times n², as a whole number (NULL
    beyond the range of a long)."""
    table = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    rows = table.where(finite_vector("embedding")).select("vec_id", F.transform(
        "embedding", lambda c: F.floor(c.cast("double") * 1024) + 100_000).alias("x"))
    model = fit_whitening(rows, "x", 8)
    if model is None:
        return spark.createDataFrame([], WHITENED)
    n, sums = F.lit(model.count).cast("long"), F.array(*[F.lit(s).cast("long") for s in model.sums])

    def squared(x: Column, s: Column) -> Column:
        far = F.try_subtract(F.try_multiply(x, n), s)
        return F.try_multiply(far, far)

    deviation = F.aggregate(F.zip_with("x", sums, squared), F.lit(0).cast("long"), F.try_add)
    explained = F.array(*map(F.lit, model.explained.tolist()))
    return model.transform(rows.withColumn("deviation", deviation), "x").select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
            "vec_id", (F.col("place") + 1).alias("component"), n.alias("n"), "deviation", "whitened",
            F.get(explained, F.col("place")).alias("explained"), F.lit(model.identity_error).alias("identity_error"))
