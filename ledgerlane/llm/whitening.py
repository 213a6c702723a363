"""Whitening of embeddings: centred, turned onto their principal axes, and scaled to variance 1.

The covariance matrix is never built. A pass over the vectors multiplies it with a block of
directions: each task centres its vectors, takes their products with the block, and returns one
small matrix. The driver keeps only such blocks, as wide as a vector is long.

The axes come from a Jacobi-Davidson search. The best directions in a small subspace are found by
Rayleigh-Ritz. Those whose residual is down to rounding are locked; for each of the others a few
steps of MINRES solve, outside all directions found so far, for the correction that it lacks. One
pass serves a step of all corrections at once. The corrections widen the subspace.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMPONENTS = 32
INNER_STEPS = 5
MAX_ROUNDS = 200
# Partial sums of more tasks than this are added up by tasks before they reach the driver.
DIRECT_PARTIALS = 64

Apply = Callable[[np.ndarray], np.ndarray]


@dataclass
class Whitening:
    """``n`` vectors whose entries sum to ``sums``; one column of ``axes`` and one of ``variances`` a component."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def is_finite_vector(vector: str) -> Column:
    """True for vectors that are not null and hold neither nulls nor infinite or undefined entries."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf")))
    return F.col(vector).isNotNull() & ~bad


def matrix(vectors: pa.Array, dims: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Distance from the mean ``sums / n``. Whole numbers lose nothing but the last rounding."""
    if x.dtype.kind != "i":
        return x - sums / n
    return (x - sums // n) - (sums % n) / n


def total(vectors: DataFrame, dims: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``part`` over all batches of vectors; its shape and type must not depend on the batch."""

    def add(arrays: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        held = None
        for array in arrays:
            held = array if held is None else held + array
        if held is not None:
            data = [[held.tobytes()], [held.dtype.str], [list(held.shape)]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(data[0], pa.binary()), pa.array(data[1]), pa.array(data[2], pa.list_(pa.int32()))],
                ["bytes", "type", "shape"],
            )

    def unpack(batch) -> Iterator[np.ndarray]:
        for row in batch.to_pylist():
            yield np.frombuffer(row["bytes"], dtype=row["type"]).reshape(row["shape"])

    schema = "bytes binary, type string, shape array<int>"
    parts = vectors.mapInArrow(
        lambda batches: add(part(matrix(b.column(0), dims)) for b in batches if b.num_rows), schema
    )
    tasks = vectors.rdd.getNumPartitions()
    if tasks > DIRECT_PARTIALS:
        parts = parts.repartition(int(tasks**0.5)).mapInArrow(
            lambda batches: add(array for b in batches for array in unpack(b)), schema
        )
    return sum(array for array in unpack(parts.toArrow()))


def orthonormal(block: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``block`` adds to the orthonormal columns of ``others``."""
    known = np.hstack(others)
    out = np.zeros((len(block), 0))
    for column in (block / np.maximum(np.linalg.norm(block, axis=0), 1e-300)).T:
        for _ in range(3):
            column = column - known @ (known.T @ column)
            column = column - out @ (out.T @ column)
            size = np.linalg.norm(column)
            if size < 1e-10:
                break
            column = column / size
        else:
            out = np.column_stack([out, column])
    return out


def safe(divisor: np.ndarray) -> np.ndarray:
    return np.where(np.abs(divisor) > 1e-300, divisor, 1e-300)


def corrections(apply: Apply, found: np.ndarray, values: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """MINRES steps for ``P (A - value) P t = -residual``, all columns in step; P removes ``found``."""

    def project(block: np.ndarray) -> np.ndarray:
        return block - found @ (found.T @ block)

    b = -project(residuals)
    beta = np.linalg.norm(b, axis=0)
    start = beta.copy()
    v_old, v = np.zeros_like(b), b / safe(beta)
    w_old, w, t = np.zeros_like(b), np.zeros_like(b), np.zeros_like(b)
    c_old, c, s_old, s = (np.full(len(beta), x) for x in (1.0, 1.0, 0.0, 0.0))
    eta, beta = beta, np.zeros_like(beta)
    for _ in range(INNER_STEPS):
        av = project(apply(v) - v * values)
        alpha = np.sum(v * av, axis=0)
        v_new = av - alpha * v - beta * v_old
        beta_new = np.linalg.norm(v_new, axis=0)
        # Two earlier rotations and a new one keep the tridiagonal system triangular.
        delta = c * alpha - c_old * s * beta
        above, top = s * alpha + c_old * c * beta, s_old * beta
        length = safe(np.hypot(delta, beta_new))
        c_old, c, s_old, s = c, delta / length, s, beta_new / length
        w_old, w = w, (v - above * w - top * w_old) / length
        t = t + c * eta * w
        eta = -s * eta
        v_old, v, beta = v, v_new / safe(beta_new), beta_new
        if np.all(np.abs(eta) <= 0.1 * start):
            break
    return project(t)


def leading_axes(apply: Apply, dims: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix and their unit eigenvectors, as columns.

    ``apply`` multiplies the matrix with a block. Each residual ends within a few roundings of the
    largest eigenvalue. Where rounding alone keeps it above that, the best directions stay.
    """
    locked, values = np.zeros((dims, 0)), np.zeros(0)
    basis = orthonormal(np.random.default_rng(1).standard_normal((dims, min(dims, k + 8))), locked)
    image, best, stalled = apply(basis), np.inf, 0
    for _ in range(MAX_ROUNDS):
        projected = basis.T @ image
        ritz, turn = np.linalg.eigh((projected + projected.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        want = k - len(values)
        residuals = image[:, :want] - basis[:, :want] * ritz[:want]
        # The images still hold parts along the locked axes, by rounding only.
        residuals = residuals - locked @ (locked.T @ residuals)
        sizes = np.linalg.norm(residuals, axis=0)
        limit = 2 * dims * np.finfo(float).eps * max([abs(ritz[0]), *values[:1]])
        stalled = 0 if sizes.max() < 0.5 * best else stalled + 1
        best = min(best, sizes.max())
        done = want if stalled > 3 and basis.shape[1] + len(values) == dims else int(
            np.argmin(np.append(sizes <= limit, False))
        )
        locked, values = np.hstack([locked, basis[:, :done]]), np.append(values, ritz[:done])
        if len(values) >= k:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        if done:
            best, stalled = np.inf, 0
        basis, image, ritz, residuals = basis[:, done:], image[:, done:], ritz[done:], residuals[:, done:]
        if basis.shape[1] > 4 * k:
            basis, image = basis[:, : k + 8], image[:, : k + 8]
        wanted = k - len(values)
        found = np.hstack([locked, basis[:, :wanted]])
        if basis.shape[1] + len(values) < dims:
            extra = orthonormal(corrections(apply, found, ritz[:wanted], residuals), locked, basis)
            basis, image = np.hstack([basis, extra]), np.hstack([image, apply(extra)]) if extra.size else image
        else:
            basis = orthonormal(basis, locked)
            image = apply(basis)
    raise ArithmeticError(f"{k - len(values)} of {k} axes did not settle in {MAX_ROUNDS} rounds")


def fit_whitening(rows: DataFrame, vector: str, components: int = COMPONENTS) -> Whitening:
    """Mean, axes and variances of all vectors that :func:`is_finite_vector` accepts.

    Other vectors are left out. Repeated vectors count each time. Axes along which the vectors do
    not vary are left out, so there can be fewer than ``components``, and none for an empty table.
    Vectors of different lengths raise a ValueError.
    """
    vectors = rows.where(is_finite_vector(vector)).select(F.col(vector).alias("vector"))
    n, dims, longest = vectors.agg(F.count(F.lit(1)), F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if dims != longest:
        raise ValueError(f"vectors have lengths from {dims} to {longest}")
    if not dims:
        return Whitening(n, np.zeros(0), np.zeros((0, 0)), np.zeros(0), np.zeros(0), 0.0)
    sums = total(vectors, dims, lambda x: x.sum(axis=0))

    def apply(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            c = centred(x, n, sums)
            return c.T @ (c @ block)

        return total(vectors, dims, part) / n

    variances, axes = leading_axes(apply, dims, min(components, dims))
    varies = variances > 4 * dims * np.finfo(float).eps * max(variances[0], np.finfo(float).tiny)
    variances, axes = variances[varies], axes[:, varies]
    scaled = axes / np.sqrt(variances)

    def moments(x: np.ndarray) -> np.ndarray:
        c = centred(x, n, sums)
        w = np.column_stack([c @ scaled, np.ones(len(c))])
        return np.column_stack([w.T @ w, np.full(w.shape[1], np.square(c).sum())])

    sums_of_products = total(vectors, dims, moments) / n
    mean, k = sums_of_products[-1, :-2], len(variances)
    off = sums_of_products[:k, :k] - np.outer(mean, mean) - np.eye(k)
    spread = sums_of_products[0, -1]
    return Whitening(n, sums, axes, variances, variances / (spread or 1.0), float(np.abs(off).max(initial=0.0)))


def whiten(rows: DataFrame, key: str, vector: str, model: Whitening) -> DataFrame:
    """``key``, ``whitened`` (one entry a component) and ``deviation`` of every vector of the fit's kind.

    ``deviation`` is the squared distance from the mean, times the square of the number of fitted
    vectors: exact for vectors of whole numbers, null for others, and an error where it passes the
    range of a long. Vectors with null or non-finite entries give no row. Other columns are left
    aside, whatever their names.
    """
    scaled, n, sums = model.axes / np.sqrt(model.variances), model.n, model.sums
    # Above this distance from the mean a square might pass 64 bits; such rows are taken with Python's own integers.
    near = (2**62 / max(len(sums), 1)) ** 0.5

    def deviations(x: np.ndarray) -> list[int | None]:
        if x.dtype.kind != "i":
            return [None] * len(x)
        far = n * (x - sums // n) - sums % n
        if np.abs((x - sums // n).astype(float)).max(initial=0.0) * n < near / 2:
            return np.square(far).sum(axis=1).tolist()
        return [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums)) for row in x]

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch.column(1), len(sums))
                w = centred(x, n, sums) @ scaled
                offsets = np.arange(len(w) + 1, dtype=np.int32) * w.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.ListArray.from_arrays(offsets, w.ravel()), pa.array(deviations(x), pa.int64())],
                    ["key", "whitened", "deviation"],
                )

    kept = rows.where(is_finite_vector(vector)).select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    schema = f"key {kept.schema['key'].dataType.simpleString()}, whitened array<double>, deviation bigint"
    return kept.mapInArrow(turn, schema).withColumnRenamed("key", key)
