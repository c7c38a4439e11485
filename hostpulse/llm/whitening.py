"""Principal components of vectors and their whitened coordinates, by Golub-Kahan-Lanczos bidiagonalisation."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostpulse.sources.tables import read_table

# Directions that one pass over the rows multiplies by; more need fewer passes.
BLOCK = 16
# Parts of a block's variance, and of a residual, that are rounding noise.
NOISE = 1e-13
# Rows centred at once.
ROWS_AT_ONCE = 4096


def _matrices(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and whole-number vectors, in pieces of bounded size."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            ids, vectors = batch.slice(at, ROWS_AT_ONCE).columns
            yield ids, vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


class CentredRows:
    """The rows of ``vectors`` (an id and an array of ``dimensions`` longs) minus their mean, as a matrix X that stays distributed."""

    def __init__(self, vectors: DataFrame, dimensions: int):
        self.vectors, self.dimensions = vectors, dimensions
        total = self._sum(lambda rows: np.append(rows.sum(axis=0), len(rows)), "bigint")
        self.count, self.sums = int(total[-1]), total[:-1]

    def _sum(self, of_rows: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
        """The sum over all rows of the array that ``of_rows`` computes from some of them."""
        dimensions = self.dimensions

        def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for _, rows in _matrices(batches, dimensions):
                found = of_rows(rows)
                total = found if total is None else total + found
            if total is not None:
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["at", "part"])

        sums = self.vectors.mapInArrow(of_batches, f"at int, part {kind}").groupBy("at").agg(F.sum("part").alias("part"))
        return np.array([part for _, part in sorted((r["at"], r["part"]) for r in sums.collect())])

    def products(self, right: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
        """For Z = X ``right``: (X ``others``)ᵀZ, ZᵀZ, XᵀZ and the sum of the squares in X, in one pass over the rows."""
        count, sums = self.count, self.sums

        def of_rows(rows: np.ndarray) -> np.ndarray:
            centred = (rows * count - sums) / count
            image = centred @ right
            parts = ((centred @ others).T @ image, image.T @ image, centred.T @ image, np.sum(centred * centred))
            return np.concatenate([np.ravel(p) for p in parts])

        total, width = self._sum(of_rows, "double"), right.shape[1]
        ends = np.cumsum([others.shape[1] * width, width * width, self.dimensions * width])
        against, gram, back, squares = np.split(total, ends)
        return against.reshape(others.shape[1], width), gram.reshape(width, width), back.reshape(self.dimensions, width), float(squares[0])


def _further(directions: np.ndarray, known: np.ndarray, width: int) -> np.ndarray:
    """Up to ``width`` unit vectors orthogonal to ``known`` and to each other, that span ``directions`` if they can."""
    width = min(width, len(known) - known.shape[1])
    if not width:
        return known[:, :0]
    spare = np.random.default_rng(known.shape[1]).standard_normal((len(known), width))
    scale = np.abs(directions).max(initial=0) or 1.0
    found = np.hstack([directions / scale, spare * NOISE])[:, : directions.shape[1] + width]
    for _ in range(2):
        found = found - known @ (known.T @ found)
        found = np.linalg.svd(found, full_matrices=False)[0][:, :width]
    return found


def principal_components(rows: CentredRows, components: int) -> tuple[np.ndarray, np.ndarray, float]:
    """The leading unit eigenvectors (as columns) of the rows' covariance, their eigenvalues by falling size, and the covariance's trace.

    Golub-Kahan-Lanczos bidiagonalisation of the centred rows X, in blocks:
    right vectors V are multiplied by X, left vectors U by Xᵀ, and each new
    block is orthogonalised twice against all before it. U has one row per row
    of X, so it is never stored: U = X W, and only the small W is kept. What
    remains is a small block-bidiagonal matrix UᵀXV, whose singular values and
    vectors give the result. Directions without variance are left out.
    """
    dimensions = rows.dimensions
    right = _further(np.zeros((dimensions, 0)), np.zeros((dimensions, 0)), BLOCK)
    newest, left, images = right, np.zeros((dimensions, 0)), np.zeros((dimensions, 0))
    trace = 0.0
    while newest.shape[1]:
        weights = newest
        for _ in range(2):
            against, gram, back, trace = rows.products(weights, left)
            size, turn = np.linalg.eigh(gram - against.T @ against)
            real = size > NOISE * (trace if weights is newest else 1)
            scaled = turn[:, real] / np.sqrt(size[real])
            weights, image = (weights - left @ against) @ scaled, (back - images @ against) @ scaled
            if not real.any():
                break
        left, images = np.hstack([left, weights]), np.hstack([images, image])
        bidiagonal = images.T @ right
        from_left, deviations, from_right = np.linalg.svd(bidiagonal, full_matrices=False)
        # Xᵀu of the leading left vectors: what lies outside the right vectors found so far shows how far they are from converged.
        outside = images @ from_left[:, :components]
        outside = outside - right @ (right.T @ outside)
        if right.shape[1] >= components and np.abs(outside).max(initial=0) <= NOISE * deviations.max(initial=0):
            break
        newest = _further(image - right @ (right.T @ image), right, BLOCK)
        right = np.hstack([right, newest])
    wanted = np.flatnonzero(deviations**2 > NOISE * trace)[:components]
    return right @ from_right[wanted].T, deviations[wanted] ** 2 / rows.count, trace / rows.count


def whiten(vectors: DataFrame, id_col: str, vector_col: str, components: int = 32) -> DataFrame:
    """``(id, n, deviation, whitened, explained, identity_error)`` for every vector of whole numbers.

    ``whitened`` lists the vector's coordinates along the leading principal
    components of all n vectors, each divided by its standard deviation, and
    ``explained`` the share of the total variance along each. ``deviation`` is
    the sum over dimensions of (n x - sum of x)², exact while below 2**63.
    ``identity_error`` is the largest entry by which the covariance of the
    whitened vectors misses the identity.

    Null vectors and vectors with null entries are left out, as are those
    whose length is not the commonest (the longest of equally common ones).
    Repeated rows and null ids count like any others. There are at most as many
    components as directions in which the vectors differ, so a single vector
    has none. An empty table gives an empty result.
    """
    whole = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<bigint>").alias("vector"))
    # Each block of components reads the vectors twice.
    whole = whole.where(F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull())).checkpoint()
    length = whole.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    kind = vectors.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, n bigint, deviation bigint, whitened array<double>, explained array<double>, identity_error double"
    if length is None or length["length"] == 0:
        return vectors.sparkSession.createDataFrame([], schema)
    dimensions = length["length"]
    rows = CentredRows(whole.where(F.size("vector") == dimensions), dimensions)
    axes, variances, trace = principal_components(rows, components)
    whitening = axes / np.sqrt(variances)
    covariance = rows.products(whitening, np.zeros((dimensions, 0)))[1] / rows.count
    error = float(np.abs(covariance - np.eye(len(variances))).max(initial=0))
    count, sums = rows.count, rows.sums

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, found in _matrices(batches, dimensions):
            scaled = found * count - sums
            whitened = pa.array(((scaled / count) @ whitening).tolist(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([ids, pa.array((scaled * scaled).sum(axis=1)), whitened], ["id", "deviation", "whitened"])

    explained = F.array(*[F.lit(share) for share in (variances / trace).tolist()]) if len(variances) else F.array().cast("array<double>")
    placed = rows.vectors.mapInArrow(of_batches, f"id {kind}, deviation bigint, whitened array<double>")
    return placed.select(
        "id", F.lit(count).cast("bigint").alias("n"), "deviation", "whitened", explained.alias("explained"), F.lit(error).alias("identity_error")
    )


def embedding_components(spark: SparkSession, data_dir: str, components: int = 32) -> DataFrame:
    """One row per embedding and principal component, over embeddings in steps of 1/64; those with null or non-finite entries are left out."""
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    embeddings = read_table(spark, data_dir, "embeddings").where(F.col("embedding").isNotNull() & finite)
    steps = F.transform("embedding", lambda c: F.floor(64 * c.cast("double")) + 1_000_000)
    found = whiten(embeddings.select("vec_id", steps.alias("steps")), "vec_id", "steps", components)
    entries = found.select("*", F.posexplode(F.arrays_zip("whitened", "explained")))
    return entries.select(
        F.col("id").alias("vec_id"), (F.col("pos") + 1).alias("component"), "n", "deviation", "col.whitened", "col.explained", "identity_error"
    )
