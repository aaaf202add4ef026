"""Whitens embeddings: uncorrelated components of variance one, the strongest first.

The covariance matrix is never built. Each product of it with a few vectors is one pass
over the stored rows, which every task centres before it multiplies. A block
Jacobi-Davidson method finds the eigenvectors from such products: Ritz pairs of a growing
subspace are corrected by equations that a few MINRES steps solve, projected off the pairs
found so far. A pair is locked once its residual is down to rounding errors.

Entries are put on a grid of ``GRID`` steps a unit, so that sums over all rows are exact.
Left out are null vectors, those that hold a null, NaN or infinite entry or one too large
for the grid, and those whose length isn't the most common one. Repeated rows count one by
one. Components without variance can't be whitened and are left out; equal vectors or an
empty table have none, and so no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quorum.operators.common import stored

GRID, OFFSET = 64, 1_000_000
LARGEST = 2.0**55  # entries beyond don't fit the grid
INNER_STEPS = 4  # of MINRES, each a pass over the rows
SPARE = 8  # vectors that the subspace has more than there are components to find


def grid_vectors(embeddings: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The usable vectors as whole numbers: vec_id, x = floor(GRID * entry) + OFFSET."""
    vector = F.col(vector_column).cast("array<double>")
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c) <= LARGEST, F.lit(False)) & ~F.isnan(c))
    found = stored(embeddings.filter(usable).select(
        F.col(id_column).alias("vec_id"), F.transform(vector, lambda c: F.floor(c * GRID) + OFFSET).alias("x")), "grid-vectors")
    length = found.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return found.filter(F.size("x") == (length["size"] if length else 0))


@dataclass
class Centre:
    """The exact mean of all vectors, as whole numbers and the rest: mean = whole + rest / n."""
    n: int
    whole: np.ndarray
    rest: np.ndarray

    @staticmethod
    def of(vectors: DataFrame) -> Centre:
        sums = {r.pos: (r.n, int(r.total)) for r in vectors.select(F.posexplode("x").alias("pos", "x")).groupBy("pos").agg(
            F.count("*").alias("n"), F.sum(F.col("x").cast("decimal(19,0)")).alias("total")).collect()}  # a row for each dimension
        n = sums[0][0] if sums else 0
        parts = [divmod(sums[i][1], n) for i in range(len(sums))]
        return Centre(n, *(np.array([p[i] for p in parts], dtype=np.int64) for i in (0, 1)))

    def centred(self, x: pa.ListArray) -> np.ndarray:
        return self.steps(x) - self.rest / self.n

    def steps(self, x: pa.ListArray) -> np.ndarray:
        """The vectors less the whole part of the mean."""
        return x.flatten().to_numpy().reshape(-1, len(self.whole)) - self.whole


def matrix_sum(vectors: DataFrame, centre: Centre, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` of the centred rows, over blocks of all rows.

    Each task gives one matrix, and the tasks' matrices are added up in Spark. The driver
    gets one, whose size depends on the number of dimensions alone.
    """
    shape = part(np.zeros((1, len(centre.whole)))).shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            if batch.num_rows:
                total += part(centre.centred(batch.column(0)))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    added = vectors.select("x").mapInArrow(sums, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros(shape).ravel()
    out[added["place"].to_numpy()] = added["value"].to_numpy()
    return out.reshape(shape)


def minres(product: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate x with product(x) = right, for each column on its own; ``product`` is symmetric."""
    def ratio(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.divide(a, b, out=np.zeros(np.broadcast(a, b).shape), where=b > 0)

    size = np.linalg.norm(right, axis=0)
    x, before, step, step_before = (np.zeros_like(right) for _ in range(4))
    now, left, beta = ratio(right, size), size, np.zeros_like(size)
    cos, cos_before, sin, sin_before = np.ones_like(size), np.ones_like(size), np.zeros_like(size), np.zeros_like(size)
    for _ in range(steps):
        image = product(now)
        alpha = (now * image).sum(axis=0)
        image -= alpha * now + beta * before
        following = np.linalg.norm(image, axis=0)
        turned = cos * alpha - cos_before * sin * beta
        length = np.hypot(turned, following)
        step, step_before = ratio(now - (sin * alpha + cos_before * cos * beta) * step - sin_before * beta * step_before, length), step
        cos, cos_before, sin, sin_before = ratio(turned, length), cos, ratio(following, length), sin
        x += cos * left * step
        left = -sin * left
        now, before, beta = ratio(image, following), now, following
    return x


def orthonormal(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormal columns that span what ``vectors`` add to the orthonormal ``basis``."""
    for _ in range(2):  # the second time removes what rounding left
        vectors = vectors - basis @ (basis.T @ vectors)
        left, size, _ = np.linalg.svd(vectors, full_matrices=False)
        vectors = left[:, size > 1e-10 * max(size.max(initial=0), 1e-300)]
    return vectors[:, :len(basis) - basis.shape[1]]


def leading_eigenpairs(product: Callable[[np.ndarray], np.ndarray], size: int, wanted: int, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix with no negative ones, falling, and their unit eigenvectors as columns.

    ``product`` multiplies the matrix of ``size`` rows with a few columns.
    """
    wanted = min(wanted, size)
    most = min(size, 3 * (wanted + SPARE))  # columns of the subspace before it is cut down to the best
    basis = orthonormal(np.random.default_rng(1).standard_normal((size, min(size, wanted + SPARE))), np.zeros((size, 0)))
    images = product(basis)
    locked = 0  # leading pairs that are done
    for _ in range(rounds):
        small = basis.T @ images
        values, turns = np.linalg.eigh((small + small.T) / 2)
        values, turns = values[::-1], turns[:, ::-1]
        basis, images = basis @ turns, images @ turns
        residuals = images[:, :wanted] - basis[:, :wanted] * values[:wanted]
        exact = np.linalg.norm(residuals, axis=0) <= 4 * size * np.finfo(float).eps * max(values[0], 0)
        locked = wanted if exact.all() else int(np.argmin(exact))
        if locked == wanted:
            return values[:wanted], basis[:, :wanted]
        open_pairs = np.flatnonzero(~exact)
        if basis.shape[1] + len(open_pairs) > most and most < size:
            basis, images = basis[:, :wanted + SPARE], images[:, :wanted + SPARE]
        found = basis[:, :wanted]

        def corrected(t: np.ndarray) -> np.ndarray:
            t = t - found @ (found.T @ t)
            t = product(t) - t * values[open_pairs]
            return t - found @ (found.T @ t)

        right = residuals[:, open_pairs]
        more = orthonormal(minres(corrected, found @ (found.T @ right) - right, INNER_STEPS), basis)
        basis, images = np.hstack((basis, more)), np.hstack((images, product(more)))
    raise RuntimeError(f"{wanted - locked} of {wanted} components are not exact after {rounds} rounds")


def whiten(embeddings: DataFrame, components: int = 32, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """One row per usable vector and component: vec_id, component, n, deviation, whitened, explained, identity_error.

    ``n`` is the number of usable vectors and ``deviation`` the sum over dimensions of
    (n * x - sum of x) squared, null beyond 64 bits. ``whitened`` is the component's value
    with variance one, ``explained`` its share of the total variance. ``identity_error``
    is the largest difference between the covariance of all values and the identity.
    """
    vectors = grid_vectors(embeddings, id_column, vector_column)
    centre = Centre.of(vectors)
    n, rest = centre.n, centre.rest
    values, axes, total = np.zeros(0), np.zeros((len(rest), 0)), 0.0
    if n:
        total = float(matrix_sum(vectors, centre, lambda c: np.array([(c * c).sum()]))[0]) / n
    if total:
        values, axes = leading_eigenpairs(lambda w: matrix_sum(vectors, centre, lambda c: c.T @ (c @ w)) / n, len(rest), components)
        varied = values > 1e-12 * total
        values, axes = values[varied], axes[:, varied]
    scaled = axes / np.sqrt(values)
    error = 0.0
    if len(values):
        moments = matrix_sum(vectors, centre, lambda c: np.vstack(((z := c @ scaled).T @ z, z.sum(axis=0)))) / n
        error = float(np.abs(moments[:-1] - np.outer(moments[-1], moments[-1]) - np.eye(len(values))).max())
    rest_squared = sum(int(r) ** 2 for r in rest)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                steps = centre.steps(batch.column(1))
                white = (steps - rest / n) @ scaled
                most = int(np.abs(steps).max())
                if most * max(most, n) * len(rest) >= 1 << 63:
                    steps = steps.astype(object)  # Python's numbers have no largest one
                squares, products = (steps * steps).sum(axis=1).tolist(), (steps * rest).sum(axis=1).tolist()
                deviations = [n * n * s - 2 * n * p + rest_squared for s, p in zip(squares, products, strict=True)]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), pa.array([d if d < 1 << 63 else None for d in deviations], pa.int64()),
                    pa.FixedSizeListArray.from_arrays(pa.array(white.ravel()), len(values)).cast(pa.list_(pa.float64()))],
                    ["vec_id", "deviation", "white"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    shares = F.array(*(F.lit(float(v / total)) for v in values)).cast("array<double>")
    rows = (vectors if len(values) else vectors.limit(0)).mapInArrow(project, f"vec_id {kind}, deviation long, white array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("white").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))
