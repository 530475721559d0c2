"""Whiten embeddings: uncorrelated components of variance 1, strongest first.

The principal components come from a QR factorisation of the centred vectors
and not from their covariance, which would square all errors. Only Gram matrices
travel: every pass multiplies the vectors, as orthogonalised so far, with
themselves, adds the small results up and factorises the sum by Cholesky. The
first pass adds a shift to the diagonal, without which the factorisation could
fail; the later ones make up for it and for rounding. The factors' product R has
the singular values and right singular vectors of the centred vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.llm.common import stored

COMPONENTS = 16
PASSES = 8
_EPS = np.finfo(float).eps


class Whitening(NamedTuple):
    n: int  # distinct vectors
    sums: list  # of each dimension over them, exact for whole numbers
    components: np.ndarray  # a unit vector in each row
    variances: np.ndarray  # of each component
    total: float  # variance of all dimensions
    identity_error: float  # largest entry of the whitened vectors' covariance minus the identity

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return _centred(vectors, self.n, self.sums)


def _centred(vectors: np.ndarray, n: int, sums: list) -> np.ndarray:
    """Vectors minus their mean. The mean's whole part goes first, without rounding if vectors are whole numbers."""
    whole = [s // n for s in sums]
    rest = np.array([(s - w * n) / n for s, w in zip(sums, whole)])
    return (vectors - np.array(whole, vectors.dtype)).astype(float) - rest


def usable(vector: Column) -> Column:
    """Whether a vector has entries and all are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def _usual(df: DataFrame, vector_col: str) -> DataFrame:
    """Rows with a usable vector of the usual length."""
    rows = df.filter(usable(F.col(vector_col)))
    sizes = rows.groupBy(F.size(vector_col).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.filter(F.size(vector_col) == (sizes["size"] if sizes else 0))


def _gram(vectors: DataFrame, width: int, prepare) -> np.ndarray:
    """The sum of the outer products of all rows of ``prepare(vectors)``, a matrix of this width."""
    i, j = np.triu_indices(width)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            if len(batch):
                rows = prepare(batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1))
                total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], ["i", "j", "g"])

    matrix = np.zeros((width, width))
    for r in vectors.mapInArrow(partial, "i long, j long, g double").groupBy("i", "j").agg(F.sum("g").alias("g")).collect():
        matrix[r.i, r.j] = matrix[r.j, r.i] = r.g
    return matrix


def fit(df: DataFrame, components: int = COMPONENTS, vector_col: str = "embedding") -> Whitening | None:
    """Find up to ``components`` principal components of the distinct vectors in ``df``.

    Vectors that are NULL or empty, hold NULL or a number that isn't finite, or
    differ in length from most others don't count. Repeated vectors count once.
    Directions in which the vectors don't differ give no component, so there may
    be fewer, or none. None if no vector counts.
    """
    vectors = stored(_usual(df, vector_col).select(F.col(vector_col).alias("vector")).distinct(), "distinct-vectors")
    places = vectors.select(F.posexplode("vector").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("sum"), F.count("*").alias("n"))
    found = places.orderBy("at").collect()  # one row for each dimension
    if not found:
        return None
    n, sums, width = found[0].n, [r["sum"] for r in found], len(found)

    factors: list[np.ndarray] = []

    def orthogonalised(rows: np.ndarray) -> np.ndarray:
        rows = _centred(rows, n, sums)
        for r in factors:
            rows = np.linalg.solve(r.T, rows.T).T
        return rows

    product = np.eye(width)
    for step in range(PASSES):
        gram = _gram(vectors, width, orthogonalised)
        size = np.linalg.norm(gram, 2)
        if size == 0:
            break
        shift = 11 * (n * width + width * (width + 1)) * _EPS if step == 0 else 16 * width * _EPS
        factors.append(np.linalg.cholesky(gram + min(shift, 1.0) * size * np.eye(width)).T)
        product = factors[-1] @ product
        # Orthonormal rows have a Gram matrix with eigenvalues 1, and 0 where vectors don't differ.
        if step and np.abs(gram @ gram - gram).max() < 1e-6:
            break
    values, directions = (np.zeros(width), np.eye(width)) if not factors else np.linalg.svd(product)[1:]
    kept = int((values[:components] > values[0] * 1e-12).sum())
    variances, directions = values ** 2 / n, directions[:kept]
    model = Whitening(n, sums, directions, variances[:kept], float(variances.sum()), 0.0)
    covariance = _gram(vectors, kept, lambda rows: _whitened(rows, model)) / n if kept else np.zeros((1, 1))
    return model._replace(identity_error=float(np.abs(covariance - np.eye(kept)).max()) if kept else 0.0)


def _whitened(vectors: np.ndarray, model: Whitening) -> np.ndarray:
    return model.centred(vectors) @ model.components.T / np.sqrt(model.variances)


def whiten(df: DataFrame, model: Whitening | None, vector_col: str = "embedding") -> DataFrame:
    """Rows of ``df`` whose vector counts, as :func:`fit` says, with ``whitened``: its components, strongest first.

    Repeated rows stay. Without a model, no row is left. A column ``whitened`` in ``df`` is replaced.
    """
    @F.pandas_udf("array<double>")
    def components(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(_whitened(np.stack(vectors.to_list()), model)) if len(vectors) else [], dtype=object)

    width = len(model.sums) if model else -1
    rows = df.filter(usable(F.col(vector_col)) & (F.size(vector_col) == width))
    kept = [F.col(f"`{c}`") for c in df.columns if c != "whitened"]
    return rows.select(*kept, (components(F.col(vector_col)) if model else F.lit(None).cast("array<double>")).alias("whitened"))
