"""Whitening of embeddings by exact principal components.

Vectors are put on a grid of integers, so sums and the scatter matrix are exact however many rows and
tasks there are. The eigenvalues of the covariance are roots of the scatter matrix's characteristic
polynomial, computed without rounding (see ``eigen``). Only matrices of the vectors' dimension ever
reach the driver; rows are read in place and not shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.corpus import read
from clickpulse.llm.eigen import combine, eigenvectors, largest_roots, polynomial_modulo, primes_for

GRID = 64
COMPONENTS = 32
TASKS = 64  # for the steps that work on primes and components

# Sums over many tasks are kept as two numbers, as one column holds 38 digits at most.
_SPLIT = 10 ** 18
_LIMB_BITS, _LIMB_ROWS = 20, 1 << 12
_RESULT = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")


def _on_grid(batch: pa.RecordBatch) -> np.ndarray:
    rows = batch.column("vector")
    return np.floor(GRID * rows.flatten().to_numpy().reshape(len(rows), -1)).astype(np.int64)


def exact_products(a: np.ndarray) -> np.ndarray:
    """``a.T @ a`` as Python integers. Numbers are cut into limbs of 20 bits, whose products add up
    exactly in floating point for blocks of rows, where they are fast."""
    total = np.zeros((a.shape[1],) * 2, object)
    limbs = []
    while a.any():
        low = (a + (1 << _LIMB_BITS - 1)) % (1 << _LIMB_BITS) - (1 << _LIMB_BITS - 1)
        limbs.append(low.astype(float))
        a = (a - low) >> _LIMB_BITS
    for i, left in enumerate(limbs):
        for j, right in enumerate(limbs):
            for at in range(0, len(a), _LIMB_ROWS):
                part = (left[at:at + _LIMB_ROWS].T @ right[at:at + _LIMB_ROWS]).astype(np.int64).astype(object)
                total += part << _LIMB_BITS * (i + j)
    return total


def _scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of products of all pairs of entries over a task's rows. A last entry of 1 in each row makes
    them hold the plain sums and the number of rows too."""
    total = 0
    for batch in batches:
        if batch.num_rows:
            x = _on_grid(batch)
            total = total + exact_products(np.column_stack([x, np.ones(len(x), np.int64)]))
    if isinstance(total, np.ndarray):
        i, j = np.triu_indices(len(total))
        high, low = zip(*(divmod(value, _SPLIT) for value in total[i, j]))
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), *(pa.array(map(Decimal, x), pa.decimal128(38)) for x in (high, low))],
                                         ["i", "j", "high", "low"])


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and vector (doubles) of the rows of ``vectors`` (vec_id, embedding) that can be whitened.

    Left out are null vectors, those with entries that are null, not finite or too large for 64-bit
    integers on the grid, and those that are not as long as most others.
    """
    rows = (vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
            .where(F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < F.lit(2.0 ** 62 / GRID)))))
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size("vector") == F.lit(length["length"] if length else 0)).where(F.size("vector") > 0)


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row for each usable vector and component, numbered from 1 by falling eigenvalue.

    ``vectors`` has vec_id and embedding. ``whitened`` is the vector's deviation from the mean along the
    component in standard deviations; ``explained`` is the component's share of the variance.
    ``deviation`` is the squared length of ``n * x - sum``, exact, null beyond 38 digits. The covariance
    of all whitened values differs from the identity by ``identity_error`` at most. Directions in which
    the vectors don't vary at all are no components, so fewer than two different vectors give no rows.
    Repeated rows and ids count as often as they occur.
    """
    spark, rows = vectors.sparkSession, usable_vectors(vectors)
    sums = (rows.mapInArrow(_scatter, "i int, j int, high decimal(38,0), low decimal(38,0)")
            .groupBy("i", "j").agg(F.sum("high").alias("high"), F.sum("low").alias("low")).collect())  # dimension squared / 2 rows
    products = {(r.i, r.j): int(r.high) * _SPLIT + int(r.low) for r in sums}
    if not products:
        return spark.createDataFrame([], _RESULT)
    size = max(products)[0]
    n, total = products[size, size], [products[i, size] for i in range(size)]
    scatter = [[n * products[min(i, j), max(i, j)] - total[i] * total[j] for j in range(size)] for i in range(size)]
    trace = sum(scatter[i][i] for i in range(size))
    if not trace:
        return spark.createDataFrame([], _RESULT)

    primes = primes_for(scatter)
    modulo = F.udf(lambda k: polynomial_modulo(scatter, primes[k]), "array<long>")
    found = spark.range(0, len(primes), 1, min(TASKS, len(primes))).select("id", modulo("id")).collect()
    roots = largest_roots(combine({primes[k]: coefficients for k, coefficients in found}), components)
    axes = F.udf(lambda k: eigenvectors(scatter, *roots[k]).T.tolist(), "array<array<double>>")
    found = dict(spark.range(0, len(roots), 1, min(TASKS, len(roots))).select("id", axes("id")).collect())
    directions = np.array([axis for k in range(len(roots)) for axis in found[k]][:components]).T
    values = [value for value, times in roots for _ in range(times)][:components]
    # The scatter matrix is n**2 times the covariance.
    scaled = directions / np.sqrt([float(value / n ** 2) for value in values])
    project = partial(_project, n=n, total=total, scaled=scaled)

    pairs = (rows.mapInArrow(partial(_covariance, project=project), "i int, j int, total double")
             .groupBy("i", "j").agg(F.sum("total").alias("total")).collect())
    error = max(abs(r.total / n - (r.i == r.j)) for r in pairs)
    explained = F.array(*(F.lit(float(value / trace)) for value in values))
    return (rows.mapInArrow(partial(_whitened, project=project, n=n, total=total), "vec_id long, deviation decimal(38,0), whitened array<double>")
            .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error")))


def _deviations(x: np.ndarray, n: int, total: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """``x - total / n`` in two parts: a whole number and what is left of the mean, times n."""
    return x - np.array([value // n for value in total]), np.array([value % n for value in total])


def _project(x: np.ndarray, n: int, total: list[int], scaled: np.ndarray) -> np.ndarray:
    whole, rest = _deviations(x, n, total)
    return (whole - rest / n) @ scaled


def _covariance(batches: Iterator[pa.RecordBatch], project) -> Iterator[pa.RecordBatch]:
    total = sum(y.T @ y for y in (project(_on_grid(batch)) for batch in batches if batch.num_rows))
    if isinstance(total, np.ndarray):
        i, j = np.triu_indices(len(total))
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total[i, j])], ["i", "j", "total"])


def _whitened(batches: Iterator[pa.RecordBatch], project, n: int, total: list[int]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            x = _on_grid(batch)
            whole, rest = _deviations(x, n, total)
            if x.shape[1] * (n * (int(abs(whole).max()) + 1)) ** 2 >= 1 << 63:  # too large for machine integers
                whole, rest = whole.astype(object), rest.astype(object)
            squares = ((n * whole - rest) ** 2).sum(1).tolist()
            deviations = pa.array([Decimal(value) if value < 10 ** 38 else None for value in squares], pa.decimal128(38))
            y = project(x)
            arrays = pa.ListArray.from_arrays(np.arange(len(y) + 1, dtype=np.int32) * y.shape[1], pa.array(y.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), deviations, arrays], ["vec_id", "deviation", "whitened"])


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The whitened table ``embeddings``, deviations as long integers (null where they don't fit)."""
    return whiten(read(spark, folder, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("long"))
