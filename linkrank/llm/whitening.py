"""Whitens embedding vectors with an exact covariance from bit-sliced products.

The sums of products of all pairs of dimensions come from bit planes. In each
block of vectors a dimension's values are shifted to start at zero, and each of
their binary digits is packed across the rows into machine words. The digits of
two dimensions that are set in the same rows are counted by AND and popcount, and
the counts, weighted by the digits' powers of two, add up to the exact product.
Blocks add up as integers, and so does the centring; only then does the
covariance become floating point and is split into its principal components.

The driver holds one number for each pair of dimensions, never vectors.

Defined results: rows without a whole vector (see ``whole_vectors``) are dropped;
repeated rows count as often as they occur; an empty table gives no rows. A
component without any variance has nothing to scale: its ``whitened`` is null. Only
the named columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkrank.llm.vectors import scaled, whole_vectors
from linkrank.sources.scratch import cut_lineage
from linkrank.sources.tables import load_table

COMPONENTS = 8
SHIFT = 100_000

_BLOCK_ROWS = 8192
# Scaled components stay exact in doubles below this size.
_MOST = 2.0**40
_NUMBER = "decimal(38,0)"


def _kind(bound: int) -> type:
    """64-bit integers where they can hold ``bound``, else Python's."""
    return np.int64 if bound < 1 << 62 else object


def cross_products(values: np.ndarray) -> np.ndarray:
    """The sum over all rows of the product of every two columns; exact.

    ``values`` are integers of at least 0. Only pairs with the first column
    before or at the second are filled.
    """
    rows, dims = values.shape
    bits = max(1, int(values.max()).bit_length())
    padded = np.zeros((dims, -(-rows // 64) * 64), dtype=np.int64)
    padded[:, :rows] = values.T
    planes = np.stack([np.packbits((padded >> k & 1).astype(bool), axis=1).view(np.uint64) for k in range(bits)], axis=1)
    kind = _kind(rows << 2 * bits)
    weights = np.array([1 << k for k in range(bits)], dtype=kind)
    found = np.zeros((dims, dims), dtype=kind)
    for a in range(dims):
        for k in range(bits):
            both = np.bitwise_count(planes[a, k] & planes[a:]).sum(axis=-1, dtype=np.int64)
            found[a, a:] += both.astype(kind) @ weights * weights[k]
    return found


@dataclass
class Moments:
    """The number of vectors, and the sums of their components and of all products of two."""

    n: int
    sums: np.ndarray
    products: np.ndarray


def exact_moments(whole: DataFrame, vector: str, dims: int) -> Moments:
    """The moments of all scaled and shifted vectors, as Python integers."""
    above = np.triu_indices(dims)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, products = 0, np.zeros(dims, dtype=object), np.zeros((dims, dims), dtype=object)
        for batch in batches:
            for at in range(0, batch.num_rows, _BLOCK_ROWS):
                x = scaled(batch.column(vector).slice(at, _BLOCK_ROWS)) + SHIFT
                low = x.min(axis=0)
                rest = x - low
                some, low = rest.sum(axis=0).astype(object), low.astype(object)
                n += len(x)
                sums += some + len(x) * low
                products += cross_products(rest) + np.outer(low, some) + np.outer(some, low) + len(x) * np.outer(low, low)
        first = np.concatenate((above[0], np.arange(dims), [-1]))
        second = np.concatenate((above[1], np.full(dims + 1, -1)))
        total = [*products[above], *sums, n]
        columns = [pa.array(first), pa.array(second), pa.array(total, pa.decimal128(38, 0))]
        yield pa.RecordBatch.from_arrays(columns, names=["a", "b", "total"])

    found = whole.select(vector).mapInArrow(add_up, f"a long, b long, total {_NUMBER}").groupBy("a", "b").agg(F.sum("total").cast(_NUMBER).alias("total"))
    n, sums, products = 0, np.zeros(dims, dtype=object), np.zeros((dims, dims), dtype=object)
    for a, b, total in found.collect():
        if a < 0:
            n = int(total)
        elif b < 0:
            sums[a] = int(total)
        else:
            products[a, b] = products[b, a] = int(total)
    return Moments(n, sums, products)


def principal_components(moments: Moments) -> tuple[np.ndarray, np.ndarray, float]:
    """Eigenvalues of the covariance, largest first, their unit vectors as columns, and the total variance."""
    n = moments.n
    centred = n * moments.products - np.outer(moments.sums, moments.sums)
    covariance = np.array([[x / n**2 for x in row] for row in centred.tolist()])
    values, vectors = np.linalg.eigh(covariance)
    return values[::-1], vectors[:, ::-1], float(np.trace(covariance))


def _project(whole: DataFrame, key: str, vector: str, moments: Moments, axes: np.ndarray) -> DataFrame:
    """``key``, ``deviation`` and ``whitened``: all coordinates along the columns of ``axes``."""
    n = moments.n
    # The mean is middle + rest / n, in integers.
    middle = np.array([s // n for s in moments.sums], dtype=np.int64)
    rest = moments.sums - n * middle.astype(object)
    constant = int((rest * rest).sum())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _BLOCK_ROWS):
                block = batch.slice(at, _BLOCK_ROWS)
                x = scaled(block.column(vector)) + SHIFT - middle
                largest = int(np.abs(x).max())
                squares = (x.astype(_kind(largest**2 * x.shape[1])) ** 2).sum(axis=1).astype(object)
                kind = _kind(largest * n * x.shape[1])
                crossed = (x.astype(kind) @ rest.astype(kind)).astype(object)
                deviation = n * n * squares - 2 * n * crossed + constant
                along = (x - (rest / n).astype(float)) @ axes
                edges = np.arange(len(x) + 1, dtype=np.int32) * axes.shape[1]
                lists = pa.ListArray.from_arrays(pa.array(edges), pa.array(along.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [block.column(key), pa.array(deviation.tolist(), pa.decimal128(38, 0)), lists], names=[key, "deviation", "whitened"]
                )

    schema = T.StructType([T.StructField(key, whole.schema[key].dataType)])
    return whole.mapInArrow(place, schema.add("deviation", T.DecimalType(38, 0)).add("whitened", T.ArrayType(T.DoubleType())))


def _identity_error(placed: DataFrame, count: int) -> float | None:
    """The largest absolute entry of the whitened coordinates' covariance minus the identity."""
    along = [F.get("whitened", F.lit(k)) for k in range(count)]
    if not count:
        return None
    means = placed.agg(*map(F.avg, along)).first()
    centred = [c - F.lit(m) for c, m in zip(along, means)]
    pairs = [(a, b) for a in range(count) for b in range(a, count)]
    found = placed.agg(*[F.avg(centred[a] * centred[b]) for a, b in pairs]).first()
    return max(abs(x - (a == b)) for (a, b), x in zip(pairs, found))


def whiten(rows: DataFrame, key: str, vector: str, components: int = COMPONENTS) -> DataFrame:
    """One row for each whole vector and principal component, numbered from 1 by falling variance.

    ``deviation`` is the squared distance of n times the scaled vector from the
    sum of all n; ``whitened`` the coordinate along the component in standard
    deviations; ``explained`` the component's share of the variance;
    ``identity_error`` how far all coordinates are from uncorrelated unit variance.
    """
    result = T.StructType([T.StructField(key, rows.schema[key].dataType)])
    for name, kind in (
        ("component", T.IntegerType()),
        ("n", T.LongType()),
        ("deviation", T.DecimalType(38, 0)),
        ("whitened", T.DoubleType()),
        ("explained", T.DoubleType()),
        ("identity_error", T.DoubleType()),
    ):
        result.add(name, kind)
    whole, dims = whole_vectors(rows, vector, _MOST, [key])
    if not dims:
        return rows.sparkSession.createDataFrame([], result)
    moments = exact_moments(whole, vector, dims)
    values, vectors, variance = principal_components(moments)
    shown = min(components, dims)
    # Below this an eigenvalue is a rounding error of the largest one.
    count = int((values[:shown] > values[0] * dims * np.finfo(float).eps).sum()) if variance else 0
    placed = cut_lineage(_project(whole, key, vector, moments, vectors[:, :count] / np.sqrt(values[:count])))
    shares = [float(max(v, 0.0) / variance) if variance else None for v in values[:shown]]
    numbered = placed.select(key, "deviation", "whitened", F.explode(F.sequence(F.lit(1), F.lit(shown))).alias("component"))
    return numbered.select(
        key,
        "component",
        F.lit(moments.n).cast("long").alias("n"),
        "deviation",
        F.get("whitened", F.col("component") - 1).alias("whitened"),
        F.get(F.array(*map(F.lit, shares)).cast("array<double>"), F.col("component") - 1).alias("explained"),
        F.lit(_identity_error(placed, count)).cast("double").alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, table_dir: str) -> DataFrame:
    """The first coordinates of all ``embeddings``; a deviation beyond 64 bits is null."""
    found = whiten(load_table(spark, table_dir, "embeddings"), "vec_id", "embedding")
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
