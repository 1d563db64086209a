"""Whiten embeddings: turn vectors so that their components don't vary together, and scale each to a variance of one.

Entries are first brought to whole numbers, so that every statistic is exact however the rows are split over tasks.  The
covariance is found by polarisation: the variances of all dimensions and of the sums of all pairs of dimensions are
aggregated, and ``cov(i, j) = (var(i + j) - var(i) - var(j)) / 2``.  Only these numbers, a matrix as wide as a vector, reach
the Spark driver, which takes its eigenvectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from workclock.llm.texts import read

#: An entry c becomes the whole number floor(SCALE * c) + SHIFT.
SCALE, SHIFT = 1024, 100_000
COMPONENTS = 8
#: Entries must stay below this size; larger ones count as infinite.
LARGEST = 2.0**32
#: Components with less than this share of the largest variance are rounding errors, not directions in which vectors differ.
LEAST_SHARE = 1e-13


def usable_vectors(table: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector has the table's full length and only finite entries."""
    finite = F.forall(vector, lambda e: F.coalesce(F.abs(e) < F.lit(LARGEST), F.lit(False)))
    clean = table.where(F.col(vector).isNotNull() & finite)
    length = clean.agg(F.max(F.size(vector))).first()[0]
    return clean.where(F.size(vector) == F.lit(length or 0))


def whole_numbers(flat: np.ndarray, rows: int) -> np.ndarray:
    return np.floor(flat.astype(np.float64) * SCALE).astype(np.int64).reshape(rows, -1) + SHIFT


def squares_of_sums(y: np.ndarray) -> np.ndarray:
    """The sums over all rows of each dimension's square and of each squared sum of two dimensions, row by row of the
    upper triangle."""
    if 4 * int(np.abs(y).max()) ** 2 * len(y) >= 2**63:
        y = y.astype(object)  # Python's integers, which don't overflow
    out = []
    for i in range(y.shape[1]):
        pairs = y[:, i:] + y[:, i:i + 1]
        pairs[:, 0] = y[:, i]
        out.append((pairs * pairs).sum(axis=0))
    return np.concatenate(out)


def exact_totals(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> list[int]:
    """The totals over all vectors of the whole numbers that ``measure`` makes of a batch of them."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in (b for b in batches if b.num_rows):
            found = measure(whole_numbers(batch.column(0).flatten().to_numpy(zero_copy_only=False), batch.num_rows)).astype(object)
            total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()),
                                              pa.array([Decimal(int(t)) for t in total], pa.decimal128(38, 0))], ["at", "total"])

    summed = vectors.mapInArrow(partial, "at int, total decimal(38,0)").groupBy("at").agg(F.sum("total").alias("total"))
    return [int(r.total) for r in sorted(summed.collect())]


def covariance(n: int, sums: list[int], squares: list[int]) -> np.ndarray:
    """The covariance matrix from the totals of ``squares_of_sums`` over vectors less the whole part of their mean."""
    rest = [s % n for s in sums]  # what the mean has beyond its whole part, times n
    size = len(sums)
    pairs = {pair: k for k, pair in enumerate((i, j) for i in range(size) for j in range(i, size))}
    # Variances times n * n, as whole numbers.
    var = [n * squares[pairs[i, i]] - rest[i] ** 2 for i in range(size)]
    out = np.diag([v / n**2 for v in var])
    for (i, j), k in pairs.items():
        if i < j:
            both = n * squares[k] - (rest[i] + rest[j]) ** 2
            out[i, j] = out[j, i] = (both - var[i] - var[j]) / (2 * n**2)
    return out


def whiten(table: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Per usable row of ``table``:

    * ``key``: as it is, whether NULL or repeated;
    * ``n``: the number of usable vectors, all of which the statistics cover;
    * ``deviation``: the squared distance from the mean in whole numbers, times n * n; NULL if a long can't hold it;
    * ``values``: for each component ``component`` (from 1), ``whitened`` and ``explained``, its share of all variance;
    * ``identity_error``: how far the covariance of the whitened values is from the identity, at most.

    Rows are left out if their vector is NULL, shorter than others, or holds a NULL, NaN or infinite entry.  Repeated rows
    count each time.  Where vectors vary in fewer directions than ``components``, the rest have NULL as ``whitened``; there
    are never more components than dimensions.
    """
    table = usable_vectors(table.select(key, vector), vector)
    vectors = table.select(vector)
    n = vectors.count()
    sums = exact_totals(vectors, lambda x: x.sum(axis=0)) if n else []
    if not sums:
        empty = "n long, deviation long, values array<struct<component:int,whitened:double,explained:double>>, identity_error double"
        return table.select(key, *[F.lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(empty)]).where("false")
    whole = np.array([s // n for s in sums])
    spread = covariance(n, sums, exact_totals(vectors, lambda x: squares_of_sums(x - whole)))
    variances, axes = np.linalg.eigh(spread)
    variances, axes = variances[::-1][:components], axes[:, ::-1][:, :components]
    varied = variances > LEAST_SHARE * max(variances[0], 0)
    turn = np.where(varied, axes / np.sqrt(np.where(varied, variances, 1)), np.nan)
    rest = np.array([s % n / n for s in sums])
    wrapped = np.array([s % 2**64 for s in sums], np.uint64).view(np.int64)

    def whitened(x: np.ndarray) -> np.ndarray:
        return (x - whole - rest) @ turn

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(varied), len(varied)))
        for batch in batches:
            w = whitened(whole_numbers(batch.column(0).flatten().to_numpy(zero_copy_only=False), batch.num_rows))
            total += w.T @ w
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["at", "total"])

    found = vectors.mapInArrow(products, "at int, total double").groupBy("at").agg(F.sum("total").alias("total")).collect()
    errors = np.array([r.total for r in sorted(found)]).reshape(len(varied), -1) / n - np.eye(len(varied))
    error = float(np.abs(errors[varied][:, varied]).max(initial=0))

    @F.pandas_udf("struct<deviation:bigint,whitened:array<double>>")
    def measured(batch: pd.Series) -> pd.DataFrame:
        x = whole_numbers(np.concatenate(batch.to_list()), len(batch))
        # Whole numbers wrap around, so a total that fits comes out right whatever its parts were.
        exact = ((n * x - wrapped) ** 2).sum(axis=1)
        fits = (((x - whole - rest) * n) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
        return pd.DataFrame({"deviation": pd.array(exact, "Int64"), "whitened": list(whitened(x))}).assign(
            deviation=lambda found: found["deviation"].where(fits))

    total = float(np.trace(spread))
    shares = F.array(*[F.lit(float(v) / total if total else 0.0) for v in variances])
    values = F.transform("measured.whitened", lambda w, i: F.struct(
        (i + 1).cast("int").alias("component"), F.nanvl(w, F.lit(None)).alias("whitened"), F.get(shares, i).alias("explained")))
    return table.select(key, measured(vector).alias("measured")).select(
        key, F.lit(n).cast("long").alias("n"), "measured.deviation", values.alias("values"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per embedding and component."""
    return whiten(read(spark, tables_dir, "embeddings")).select("*", F.inline("values")).select(
        "vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")
