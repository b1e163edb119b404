"""Whitening of quantised embeddings by their strongest components.

The components are the right singular vectors of the centred vectors, found by
Golub-Kahan-Lanczos bidiagonalisation. Each step takes one pass over the table,
in which every task multiplies its rows by a direction and back. The left
vectors, one entry a row, are never stored: each is the table times a known
direction, so both sides can be fully reorthogonalised on the driver with
vectors as wide as an embedding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotcat.session import materialize

#: Components weaker than this share of the strongest one's deviation are rounding noise.
NOISE = 1e-7


def finite(vector: Column) -> Column:
    """Whether a vector and all its entries are present and finite."""
    return F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def summed(stored: DataFrame, width: int, partial: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``partial`` over blocks of rows: added up in each task, then on the cluster place by place."""

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(partial(matrix(batch, width)) for batch in batches if batch.num_rows)
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"place": np.arange(len(total), dtype=np.int32), "value": total})

    places = stored.select("vector").mapInArrow(added, f"place int, value {kind}").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    return places["value"].to_numpy()[np.argsort(places["place"].to_numpy())]


def right_singular(product: Callable[[np.ndarray], tuple[np.ndarray, float]], width: int, count: int, spread: float) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest singular values of a table and their right vectors, as columns.

    ``product`` returns, for a direction, table-transposed times table times it, and the squared length of
    the table times it; ``spread`` is the sum of all squared singular values. It stops as soon as the
    vectors are exact and what is left of ``spread`` is too little for another value of their size,
    at the latest after one step for each dimension; so equal values are all found.
    """
    draw = np.random.default_rng(1)
    right, back, ahead = np.zeros((0, width)), np.zeros((0, width)), np.zeros((0, width))
    small = np.zeros((width, width))
    residual, tiny = draw.normal(size=width), 1e-12 * np.sqrt(spread)
    for step in range(width):
        for _ in range(2):
            residual = residual - right.T @ (right @ residual)
        length = np.sqrt(residual @ residual)
        if step and length <= tiny:
            # The directions so far are closed under the table: go on with a fresh one, not linked to them.
            residual, length = draw.normal(size=width), 0.0
            for _ in range(2):
                residual = residual - right.T @ (right @ residual)
        if step:
            small[step - 1, step] = length
        right = np.vstack([right, residual / np.sqrt(residual @ residual)])
        # The left vector is the table times this direction, once its part along earlier left vectors is gone.
        direction = right[-1] - ahead.T @ (back @ right[-1])
        turned, squared = product(direction)
        long = np.sqrt(squared)
        small[step, step] = long
        scale = 1 / long if long > tiny else 0.0
        ahead, back = np.vstack([ahead, direction * scale]), np.vstack([back, turned * scale])
        residual = back[-1] - small[step, step] * right[-1]
        known = small[: step + 1, : step + 1]
        left, values, mixed = np.linalg.svd(known)
        few = min(count, step + 1)
        inexact = np.sqrt(residual @ residual) * np.abs(left[-1, :few]).max()
        if few == count and inexact <= 1e-14 * values[0] and spread - (values**2).sum() < values[few - 1] ** 2:
            break
    return values[:count], (mixed[:count] @ right).T


def whiten(rows: DataFrame, key: str = "vec_id", vector: str = "vector", count: int = 8) -> DataFrame:
    """Each row's standardised position along the ``count`` strongest components, one row for each of them.

    Vectors hold whole numbers. Rows without a vector, or with a missing entry, are left out; shorter
    vectors count as filled with zeros; repeated rows and null keys count like others. Returns the key;
    ``component``, from 1; ``n``, the number of vectors; ``deviation``, the exact squared distance from
    the mean times n squared (null beyond the range of a long); ``whitened``; ``explained``, the
    component's share of all variance; and ``identity_error``, by how much the whitened columns'
    covariance misses the identity. Components without variance are left out.
    """
    given = rows.select(F.col(key).alias("key"), F.col(vector).cast("array<long>").alias("vector")).where(F.forall("vector", lambda x: x.isNotNull()))
    width = given.agg(F.max(F.size("vector"))).first()[0] or 0
    schema = f"`{key}` {given.schema['key'].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not width:
        return rows.sparkSession.createDataFrame([], schema)
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector")))
    stored = materialize(given.select("key", filled.alias("vector")), "vectors")
    *sums, n = (int(x) for x in summed(stored, width, lambda x: np.append(x.sum(axis=0), len(x)), "long"))
    total = np.array(sums)

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - total) / n

    def product(direction: np.ndarray) -> tuple[np.ndarray, float]:
        def partial(x: np.ndarray) -> np.ndarray:
            away = centred(x)
            along = away @ direction
            return np.append(along @ away, along @ along)

        *turned, squared = summed(stored, width, partial) / n
        return np.array(turned), squared

    spread = float(summed(stored, width, lambda x: np.array([(centred(x) ** 2).sum()]))[0]) / n
    values, components = right_singular(product, width, min(count, width), spread)
    strong = (values > NOISE * values[0]) & (values > 0)
    values, components = values[strong], components[:, strong]
    if not len(values):
        return rows.sparkSession.createDataFrame([], schema)

    def white(x: np.ndarray) -> np.ndarray:
        return centred(x) @ components / values

    covariance = summed(stored, width, lambda x: (white(x).T @ white(x)).ravel()).reshape(len(values), -1) / n
    error = float(np.abs(covariance - np.eye(len(values))).max())
    names = [key, "component", "n", "deviation", "whitened", "explained", "identity_error"]

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, k = matrix(batch, width), len(values)
            away = n * x - total
            exact = pa.array((away**2).sum(axis=1), mask=(away.astype(float) ** 2).sum(axis=1) >= 2.0**63)
            row = np.repeat(np.arange(len(x)), k)
            constant = [np.full(len(row), value) for value in (n, error)]
            columns = [batch.column("key").take(pa.array(row)), np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)), constant[0], exact.take(pa.array(row)),
                       white(x).ravel(), np.tile(values**2 / spread, len(x)), constant[1]]
            yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names)

    return stored.mapInArrow(placed, schema)
