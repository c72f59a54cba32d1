"""Whitening embeddings: uncorrelated components of variance one, from exact sums."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import exact_spectrum as spectrum
from vitrine.llm.staging import stage
from vitrine.llm.vectors import finite, matrix, whole_numbers
from vitrine.session import ship_with_tasks, use_utc

EXACT = 1 << 53


def moments(vectors: DataFrame, width: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Rows, sums by dimension and sums of products, as exact whole numbers.

    Each task adds up its rows; what leaves it is one number for each pair of
    dimensions. A leading column of ones brings the count and the sums along.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1), object)
        for batch in batches:
            x = matrix(batch.column(0))
            if not len(x):
                continue
            x = np.hstack([np.ones((len(x), 1), np.int64), x])
            # Products of doubles are exact while their sums stay below 2^53.
            largest = max(1, int(x.max()), -int(x.min()))
            rows = EXACT // largest ** 2
            for k in range(0, len(x), max(1, rows)):
                part = x[k:k + max(1, rows)].astype(np.float64 if rows else object)
                total += (part.T @ part).astype(np.int64 if rows else object)
        i, j = np.triu_indices(width + 1)
        yield pa.RecordBatch.from_pydict({"i": i, "j": j, "total": [str(t) for t in total[i, j]]})

    sums = vectors.select("x").mapInArrow(add, "i long, j long, total string").groupBy("i", "j").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    whole = np.zeros((width + 1, width + 1), object)
    for i, j, total in sums.collect():
        whole[i, j] = whole[j, i] = int(total)
    return whole[0, 0], whole[0, 1:], whole[1:, 1:]


def components(spark: SparkSession, scatter: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest positive eigenvalues of an integer matrix, falling, and their unit vectors.

    Spark deals out the primes, one polynomial for each, and then the
    eigenvalues, one factorisation for each.
    """
    bits = spectrum.coefficient_bits(scatter)
    primes = spectrum.primes_below(1 << 31, bits)

    def residues(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(coefficients=[spectrum.polynomial_modulo(scatter, p) for p in batch["prime"].tolist()])

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for place in batch["place"].tolist():
                found = spectrum.eigenvectors(scatter, roots[place])
                yield pd.DataFrame({"place": place, "number": range(len(found)), "vector": [v.tolist() for v in found]})

    tasks = spark.sparkContext.defaultParallelism
    dealt = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(min(tasks, len(primes)))
    found = dealt.mapInPandas(residues, "prime long, coefficients array<long>").collect()
    polynomial = spectrum.combine({r.prime: r.coefficients for r in found})
    roots = spectrum.largest_roots(polynomial, wanted, int(np.trace(scatter)).bit_length())
    if not roots:
        return np.zeros(0), np.zeros((0, len(scatter)))
    dealt = spark.createDataFrame([(i,) for i in range(len(roots))], "place int").repartition(min(tasks, len(roots)))
    rows = sorted(dealt.mapInPandas(vectors, "place int, number int, vector array<double>").collect())[:wanted]
    # Either sign is right; the largest entry is made positive.
    axes = np.array([np.array(r.vector) * np.sign(max(r.vector, key=abs)) for r in rows])
    return np.array([roots[r.place].middle / (1 << roots[r.place].shift) for r in rows]), axes


def whiten(vectors: DataFrame, wanted: int = 32) -> DataFrame:
    """Every vector on the largest principal components, each scaled to variance one.

    `vectors` has vec_id and x, a list of whole numbers. The covariance is over
    all rows, with the number of rows as divisor. Rows with a null vector, a
    null within it, or a length other than the longest take no part.

    Returns a row for each vector and component with a positive eigenvalue, up
    to `wanted`: vec_id, component (from 1, by falling eigenvalue), n (rows),
    deviation (n^2 times the vector's squared distance from the mean, exact; an
    error if it exceeds a long), whitened, explained (the component's share of
    the variance), identity_error (how far the whitened covariance is from the
    identity at most). Vectors that are all equal have no components, and so
    no rows.
    """
    spark = vectors.sparkSession
    for module in (__name__, spectrum.__name__, matrix.__module__):
        ship_with_tasks(module)
    table = stage(vectors.filter(F.col("x").isNotNull() & ~F.exists("x", lambda v: v.isNull())).select("vec_id", "x"), "vectors")
    width = table.agg(F.max(F.size("x"))).first()[0] or 0
    table = table.filter(F.size("x") == width)
    n, sums, products = moments(table, width)
    scatter = n * products - np.outer(sums, sums)
    values, axes = components(spark, scatter, wanted) if width and n else (np.zeros(0), np.zeros((0, width)))
    onto = (axes / np.sqrt(values)[:, None]).T

    def centred(x: np.ndarray) -> np.ndarray:
        """n times each vector's distance from the mean, in whole numbers."""
        small = n * max(1, int(np.abs(x).max())) < 1 << 62
        return x * int(n) - sums.astype(np.int64) if small else x.astype(object) * n - sums

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                away = centred(matrix(batch.column(1)))
                exact = away if float(np.abs(away).max()) ** 2 * width < 1 << 62 else away.astype(object)
                whitened = away.astype(np.float64) @ onto
                lists = pa.ListArray.from_arrays(np.arange(len(batch) + 1, dtype=np.int32) * len(values), whitened.ravel())
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array((exact * exact).sum(1).tolist(), pa.int64()), lists],
                                                 ["vec_id", "deviation", "whitened"])

    def covariance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(values), len(values)))
        for batch in batches:
            if len(batch):
                part = centred(matrix(batch.column(0))).astype(np.float64) @ onto
                total += part.T @ part
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_pydict({"i": i.ravel(), "j": j.ravel(), "total": total.ravel()})

    entries = table.select("x").mapInArrow(covariance, "i long, j long, total double").groupBy("i", "j").agg(F.sum("total").alias("total"))
    error = entries.agg(F.max(F.abs(F.col("total") / F.lit(int(n or 1)) - (F.col("i") == F.col("j")).cast("int")))).first()[0]
    trace = int(np.trace(scatter)) or 1
    shares = F.array(*[F.lit(float(v) / trace) for v in values]).cast("array<double>")
    kind = table.schema["vec_id"].dataType.simpleString()
    placed = table.mapInArrow(project, f"vec_id {kind}, deviation long, whitened array<double>")
    return placed.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(int(n)).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("place")).alias("explained"), F.lit(error).cast("double").alias("identity_error"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on their 32 largest principal components.

    Entries are rounded down to 64ths and counted from -1,000,000, so that all
    are positive whole numbers; exact sums lose nothing by it.
    """
    table = use_utc(spark).read.parquet(f"{folder}/embeddings.parquet").filter(finite("embedding"))
    return whiten(table.select("vec_id", whole_numbers("embedding", 64, 1_000_000).alias("x")))
