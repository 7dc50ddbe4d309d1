"""Whitening of embeddings on their first principal components, by the Jacobi-Davidson method.

The covariance matrix is never built: its product with a few columns is one pass over the vectors in
blocks, centred first. The largest eigenvectors are sought in a small subspace (Rayleigh-Ritz). It
grows by corrections that solve the projected correction equation of each wanted vector, by a few
steps of MINRES for all of them at once. A vector whose residual has reached double precision is
locked, and the search goes on at right angles to it. The program that starts the job keeps a few
dozen columns as long as one vector, and never rows of the table.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.frames import settled

# The functions below run in Python workers; ship them by value so executors need no package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COMPONENTS, SCALE = 4, 256
#: Residuals are at most this part of the largest eigenvalue.
RESIDUAL = 1e-14
#: Steps of MINRES for a correction, columns sought beside the wanted ones, and columns of the subspace.
STEPS, BESIDE, SUBSPACE = 3, 12, 96
#: Rounds after which a residual that rounding keeps above ``RESIDUAL`` is accepted as it is.
ROUNDS = 60
#: Vectors of a block, and bytes of blocks that one task reads in a pass.
BLOCK_ROWS, TASK_BYTES = 8192, 32_000_000

Product = Callable[[np.ndarray], np.ndarray]


def _packed(dims: int):
    """Vectors of whole numbers as blocks of bytes, with their sums."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                rows = batch.column(0).slice(start, BLOCK_ROWS).flatten().to_numpy().reshape(-1, dims)
                columns = [[len(rows)], [rows.sum(0)], [rows.tobytes()]]
                types = [pa.int64(), pa.list_(pa.int64()), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["n", "sums", "block"])

    return run


def _summed(blocks: DataFrame, dims: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all blocks of a small array made from each."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for block in batch.column(0):
                total = total + part(np.frombuffer(block.as_buffer(), np.int64).reshape(-1, dims))
        if not isinstance(total, int):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "value"])

    parts = blocks.select("block").mapInArrow(run, "at long, value double")
    return np.array([r.value for r in parts.groupBy("at").agg(F.sum("value").alias("value")).orderBy("at").collect()])


def covariance_product(blocks: DataFrame, mean: np.ndarray, n: int) -> Product:
    """The product of the blocks' covariance matrix with a few columns, in one pass."""

    def product(columns: np.ndarray) -> np.ndarray:
        def part(rows: np.ndarray) -> np.ndarray:
            centred = rows - mean
            return centred.T @ (centred @ columns)

        return _summed(blocks, len(mean), part).reshape(columns.shape) / n

    return product


def _minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Solves ``product(x) = right`` for each column by so many steps of MINRES."""

    def over(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.divide(a, b, out=np.zeros(np.broadcast(a, b).shape), where=b > 0)

    size = np.linalg.norm(right, axis=0)
    v, before = over(right, size), np.zeros_like(right)
    w, w_before, x = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    left, link = size, np.zeros_like(size)
    c_before = c = np.ones_like(size)
    s_before = s = np.zeros_like(size)
    for _ in range(steps):
        image = product(v)
        along = (v * image).sum(0)
        image = image - along * v - link * before
        size = np.linalg.norm(image, axis=0)
        # The next column of the tridiagonal matrix, turned by the last two rotations and a new one.
        third, second, first = s_before * link, s * along + c_before * c * link, c * along - c_before * s * link
        length = np.hypot(first, size)
        c_before, s_before, c, s = c, s, over(first, length), over(size, length)
        w_before, w = w, over(v - third * w_before - second * w, length)
        x = x + c * left * w
        left = -s * left
        before, v, link = v, over(image, size), size
    return x


def _against(columns: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """The part of the columns at right angles to others, without those that vanish, made orthonormal."""
    for _ in range(2):
        for other in others:
            columns = columns - other @ (other.T @ columns)
        columns = columns / np.maximum(np.linalg.norm(columns, axis=0), 1e-300)
    u, size, _ = np.linalg.svd(columns, full_matrices=False)
    u = u[:, size > 1e-8]
    for other in others:
        u = u - other @ (other.T @ u)
    return np.linalg.qr(u)[0]


def _correction(product: Product, values: np.ndarray, known: np.ndarray) -> Product:
    """The matrix of the correction equation: shifted by each column's value, at right angles to the known columns."""

    def projected(columns: np.ndarray) -> np.ndarray:
        columns = columns - known @ (known.T @ columns)
        columns = product(columns) - values * columns
        return columns - known @ (known.T @ columns)

    return projected


def eigenpairs(product: Product, dims: int, wanted: int, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    locked, values = np.zeros((dims, 0)), []
    basis = _against(np.random.default_rng(seed).standard_normal((dims, min(wanted + BESIDE, dims))), locked)
    images = product(basis)
    largest = 0.0
    for round_ in range(1, ROUNDS + wanted + 1):
        value, turn = np.linalg.eigh((basis.T @ images + images.T @ basis) / 2)
        value, turn = value[::-1], turn[:, ::-1]
        basis, images = basis @ turn, images @ turn
        largest = max(largest, value[0])
        sought = min(wanted - len(values) + BESIDE, basis.shape[1])
        residual = images[:, :sought] - basis[:, :sought] * value[:sought]
        residual -= locked @ (locked.T @ residual)
        size = np.linalg.norm(residual, axis=0)
        # Only the largest may be locked, so that no greater one is passed over.
        done = 0
        while done < min(sought, wanted - len(values)) and (size[done] <= RESIDUAL * largest or round_ > ROUNDS):
            done += 1
        if done:
            locked, values = np.hstack([locked, basis[:, :done]]), [*values, *value[:done]]
            basis, images, value, residual = basis[:, done:], images[:, done:], value[done:], residual[:, done:]
        if len(values) == wanted:
            break
        targets = basis[:, : residual.shape[1]]
        if basis.shape[1] > SUBSPACE:
            basis, images = basis[:, : SUBSPACE // 2], images[:, : SUBSPACE // 2]

        projected = _correction(product, value[: residual.shape[1]], np.hstack([locked, targets]))
        added = _against(_minres(projected, -residual, STEPS), locked, basis)
        if not added.shape[1]:
            added = _against(np.random.default_rng(seed + round_).standard_normal((dims, 1)), locked, basis)
        basis, images = np.hstack([basis, added]), np.hstack([images, product(added)])
    order = np.argsort(values)[::-1]
    return np.array(values)[order], locked[:, order]


def _projected(n: int, sums: np.ndarray, scaled: np.ndarray):
    """Each row's distance from the mean, in whole numbers, and its whitened entries."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(-1, len(sums))
            far = ((n * x.astype(np.float64) - sums) ** 2).sum(1) > 9.2e18
            deviation = pa.array(((n * x - sums) ** 2).sum(1), mask=far)
            whitened = list((x - sums / n) @ scaled)
            yield pa.RecordBatch.from_arrays([batch.column(0), deviation, pa.array(whitened, pa.list_(pa.float64()))], ["id", "deviation", "whitened"])

    return run


def whitened_components(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component: (id_col, component, n, deviation, whitened, explained, identity_error).

    Entries count in whole steps of 1 / 256, rounded down. Mean and covariance are taken over the
    ``n`` distinct vectors, each once. ``whitened`` is the centred vector on a unit eigenvector of the
    covariance, over the root of its eigenvalue; components are numbered by falling eigenvalue.
    ``deviation`` is the exact sum of ``(n * x - sum) ** 2``, null where it needs more than 63 bits,
    ``explained`` the component's share of all variance, and ``identity_error`` how far the
    covariance of the whitened vectors is from the identity at most.

    Vectors that are null or hold null or non-finite entries are left out, and so are empty ones and
    those of another length than most. Components without variance are left out, so that a table
    with fewer than two different vectors gives no rows. Repeated rows are kept.
    """
    schema = f"id {vectors.schema[id_col].dataType.simpleString()}, deviation long, whitened array<double>"
    result = f"`{id_col}` {vectors.schema[id_col].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    odd = F.exists("vector", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(~odd & (F.size("vector") > 0))
    common = rows.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], result)
    dims = common.dims
    rows = rows.where(F.size("vector") == dims).select("id", F.transform("vector", lambda c: F.floor(c * SCALE)).alias("x"))
    blocks = settled(rows.select("x").distinct().mapInArrow(_packed(dims), "n long, sums array<long>, block binary"))
    n = blocks.agg(F.sum("n")).first()[0]
    blocks = blocks.coalesce(math.ceil(n * dims * 8 / TASK_BYTES))
    at = blocks.select(F.posexplode("sums").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value"))
    sums = np.array([r.value for r in at.orderBy("at").collect()])
    mean = sums / n

    variance = _summed(blocks, dims, lambda x: ((x - mean) ** 2).sum(0)).sum() / n
    values, axes = eigenpairs(covariance_product(blocks, mean, n), dims, min(components, dims))
    real = values > 1e-12 * variance
    values, axes = values[real], axes[:, real]
    if not len(values):
        return vectors.sparkSession.createDataFrame([], result)
    scaled = axes / np.sqrt(values)
    k = len(values)

    def moments(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ scaled
        return np.vstack([white.T @ white, white.sum(0)])

    moments = _summed(blocks, dims, moments).reshape(k + 1, k) / n
    error = float(np.abs(moments[:k] - np.outer(moments[k], moments[k]) - np.eye(k)).max())
    explained = F.get(F.array(*[F.lit(float(v / variance)) for v in values]), F.col("at"))
    found = rows.mapInArrow(_projected(n, sums, scaled), schema).select("id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return found.select(
        F.col("id").alias(id_col),
        (F.col("at") + 1).alias("component"),
        F.lit(int(n)).cast("long").alias("n"),
        "deviation",
        "whitened",
        explained.alias("explained"),
        F.lit(error).alias("identity_error"),
    )
