"""Whitening of integer vectors, with equal vectors grouped first.

Every distinct vector is stored once with its number of copies. Sums and the centred covariance are matrix
products over these vectors, weighted by their copies or by one, which tasks make batch by batch and Spark
adds up. The components are eigenvectors of the covariance. Each distinct vector is projected once, and the
rows get its result by a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType

from segmint.llm.common import extended, stored
from segmint.sources import read_table

COMPONENTS = 16


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of an array column whose arrays have one length and no nulls."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(vectors: DataFrame, column: str, part: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all batches of ``part(vectors, weights)``, a matrix. Each task adds up its own batches;
    then each row of the matrix is added by one task, so the driver receives the sum alone."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + part(_matrix(batch.column(0)), batch.column(1).to_numpy())
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array(list(total))], names=["i", "row"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, row in zip(batch.column(0).to_pylist(), _matrix(batch.column(1)) if batch.num_rows else (), strict=True):
                rows[i] = rows[i] + row if i in rows else row
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(list(rows)), pa.array(list(rows.values()))], names=["i", "row"])

    kind = "long" if vectors.schema[column].dataType == ArrayType(LongType()) and part is _totals else "double"
    schema = f"i long, row array<{kind}>"
    parts = vectors.select(column, "weight").mapInArrow(add, schema).repartition("i").mapInArrow(merge, schema)
    return np.array([r.row for r in sorted(parts.collect())])


def _totals(x: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return np.append(weight @ x, weight.sum())[None]


def covariance(vectors: DataFrame, column: str) -> tuple[int, np.ndarray, np.ndarray]:
    """Total weight, weighted sums and covariance (divisor: the total weight) of an array column beside ``weight``."""
    *sums, n = _summed(vectors, column, _totals)[0].tolist()
    centred = Centre(sums, int(n))

    def part(x: np.ndarray, weight: np.ndarray) -> np.ndarray:
        c = centred(x)
        return (c * weight[:, None]).T @ c

    return int(n), np.array(sums), _summed(vectors, column, part) / n


@dataclass
class Centre:
    """Subtracts the mean. Of integers it takes off the whole part first, so nothing is rounded away."""

    sums: list
    n: int

    def __call__(self, x: np.ndarray) -> np.ndarray:
        if x.dtype.kind != "i":
            return x - np.array(self.sums) / self.n
        whole, rest = zip(*(divmod(s, self.n) for s in self.sums), strict=True)
        return (x - np.array(whole)) - np.array(rest) / self.n


@dataclass
class Whitening:
    """What was fitted (``n`` total weight, ``sums``, ``explained`` share of the variance for each component,
    ``identity_error``) and ``vectors``: each distinct ``x`` with ``copies``, ``weight`` and ``whitened``."""

    n: int
    sums: list[int]
    explained: list[float]
    identity_error: float
    vectors: DataFrame


def fit_whitening(rows: DataFrame, by_copies: bool = False, components: int = COMPONENTS) -> Whitening | None:
    """Fit on the distinct vectors ``x`` (array of long, all of one length) of ``rows`` and whiten them. A vector
    weighs one, or with ``by_copies`` as many as there are rows with it. Rows without a vector, or with a null
    in it, are left out; without any other row there is nothing to fit. There are as many components as asked
    for, or fewer if the vectors vary in fewer directions."""
    usable = rows.where("size(x) > 0 AND NOT exists(x, e -> e IS NULL)")
    distinct = usable.groupBy("x").agg(F.count(F.lit(1)).alias("copies"))
    distinct = stored(distinct.withColumn("weight", F.col("copies") if by_copies else F.lit(1).cast("long")), "distinct-vectors")
    if distinct.isEmpty():
        return None
    n, sums, spread = covariance(distinct, "x")
    values, vectors = np.linalg.eigh(spread)
    values, vectors = values[::-1], vectors[:, ::-1]
    kept = min(components, int(np.count_nonzero(values > values[0] * len(values) * np.finfo(float).eps)))
    centred, projection = Centre(sums.tolist(), n), vectors[:, :kept] / np.sqrt(values[:kept])

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                z = pa.array(list(centred(_matrix(batch.column("x"))) @ projection), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([*batch.columns, z], names=[*batch.schema.names, "whitened"])

    white = stored(distinct.mapInArrow(whiten, extended(distinct, whitened=ArrayType(DoubleType()))), "white-vectors")
    error = float(np.abs(covariance(white, "whitened")[2] - np.eye(kept)).max()) if kept else 0.0
    return Whitening(n, sums.tolist(), (values[:kept] / values.sum()).tolist(), error, white)


def whitened_rows(rows: DataFrame, fitted: Whitening) -> DataFrame:
    """``rows`` with what is known of their vector ``x``. Both sides are read from storage, so that Spark can split
    the rows of a frequent vector over many tasks. Columns of ``rows`` named as those of ``fitted.vectors`` are replaced."""
    return rows.drop("copies", "weight", "whitened").join(fitted.vectors, "x")


#: A vector's entries as whole numbers: so many steps a unit, from an origin that keeps them positive.
STEPS, ORIGIN = 64, 1_000_000


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitened components of every embedding without a gap, from whole-number steps, with each embedding's
    exact squared distance from the mean, scaled by the square of the number of distinct vectors (null beyond a long)."""
    entry = lambda c: F.floor(c.cast("double") * STEPS).try_cast("long") + ORIGIN
    finite = "NOT exists(embedding, e -> e IS NULL OR isnan(e) OR abs(e) = double('Infinity'))"
    rows = read_table(spark, data_dir, "embeddings").where(finite).select("vec_id", F.transform("embedding", entry).alias("x"))
    fitted = fit_whitening(rows)
    kind = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if fitted is None:
        return spark.createDataFrame([], kind)
    n, sums = F.lit(fitted.n).cast("long"), F.array(*[F.lit(s).cast("long") for s in fitted.sums])
    apart = F.zip_with("x", sums, lambda x, s: F.try_subtract(F.try_multiply(n, x), s))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, a: F.try_add(total, F.try_multiply(a, a)))
    fitted.vectors = fitted.vectors.withColumn("deviation", deviation)
    explained = F.array(*[F.lit(e) for e in fitted.explained])
    return (
        whitened_rows(rows, fitted)
        .select("vec_id", "deviation", F.posexplode("whitened").alias("i", "whitened"))
        .select(
            "vec_id", (F.col("i") + 1).alias("component"), n.alias("n"), "deviation", "whitened",
            explained[F.col("i")].alias("explained"), F.lit(fitted.identity_error).alias("identity_error"),
        )
    )
