"""PCA whitening for embeddings, with a deterministic fit that is unaffected by rounding or partitioning.

Vectors are quantised so that tasks can sum the scatter matrix exactly. Tasks also compute its characteristic
polynomial, each modulo a few primes, and then the eigenvectors for each root. The driver only combines the residues
and isolates the roots, so its memory use depends on the number of dimensions and not on the number of rows.
"""

import json
from collections.abc import Callable, Iterable, Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    expr,
    lit,
    size,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)

from barflow.llm import spectrum
from barflow.llm.corpus import share
from barflow.models.arrays import sum_partition_arrays
from barflow.sources import files

COMPONENTS = 32

_MAX_ENTRY = 1 << 61
# Tasks emit partial sums as limbs of this many bits, which Spark can sum across 2 ** 31 tasks without overflow.
_LIMB_BITS = 32


@dataclass(frozen=True)
class WhiteningModel:
    """The vector ``count``, per-dimension ``sums``, and each component's variance, explained variance ratio and axis."""

    count: int
    sums: list[int]
    variances: np.ndarray
    explained: np.ndarray
    axes: np.ndarray

    def mean(self) -> tuple[list[int], list[int]]:
        """Return the exact mean vector as the quotients and remainders of ``sums`` divided by ``count``."""
        return [total // self.count for total in self.sums], [
            total % self.count for total in self.sums
        ]


def quantise(
    embeddings: DataFrame, scale: int = 64, offset: int = 0, width: int | None = None
) -> DataFrame:
    """Quantise ``embedding`` as ``floor(scale * x) + offset``, returning ``vec_id`` and an integer ``vector``.

    Rows with a null vector, or with a null or non-finite element, are dropped. Shorter vectors are zero-padded to
    ``width``, which defaults to the longest vector's length, and elements are clamped to within 2 ** 61 of the
    offset. Null ids and duplicate rows are kept, and other columns are ignored.
    """
    df = embeddings.select("vec_id", col("embedding").cast("array<double>"))
    df = df.filter("forall(embedding, x -> x is not null and abs(x) < double('inf'))")
    if width is None:
        width = df.agg(F.max(size("embedding"))).first()[0] or 0
    quantised_sql = f"greatest(least(floor({scale:d} * x), {_MAX_ENTRY}), -{_MAX_ENTRY}) + {offset:d}"
    padded_sql = f"concat(embedding, array_repeat(0D, {width} - size(embedding)))"
    return df.select(
        "vec_id", expr(f"transform({padded_sql}, x -> {quantised_sql})").alias("vector")
    )


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> WhiteningModel:
    """Fit the leading principal components of all rows from ``quantise``, in descending order of population variance.

    Zero-variance directions cannot be whitened, so rank-deficient input may yield fewer components, and identical
    vectors or empty input yield none. Components with equal variance form an arbitrary but deterministic orthonormal
    basis of their eigenspace. Rows are not deduplicated.
    """
    spark = vectors.sparkSession
    moments = _exact_moments(vectors)
    count, sums = moments[0, 0], moments[0, 1:]
    # The covariance matrix scaled by count ** 2.
    scatter = count * moments[1:, 1:] - np.outer(sums, sums)
    if not scatter.trace() or components < 1:
        return WhiteningModel(
            count, sums.tolist(), np.zeros(0), np.zeros(0), np.zeros((0, len(sums)))
        )

    broadcast_scatter = share(spark, scatter)
    moduli = spectrum.choose_moduli(scatter)
    residues = _parallel_map(
        spark,
        len(moduli),
        lambda i: spectrum.characteristic_polynomial_mod(
            broadcast_scatter.value, moduli[i]
        ),
        "long",
    )
    roots = spectrum.largest_roots(
        spectrum.chinese_remainder(moduli, residues), components
    )
    eigenspaces = _parallel_map(
        spark,
        len(roots),
        lambda i: spectrum.null_space(broadcast_scatter.value, roots[i]).ravel(),
        "double",
    )
    broadcast_scatter.destroy()

    eigenvalues = [root.value for root in roots for _ in range(root.multiplicity)]
    return WhiteningModel(
        count,
        sums.tolist(),
        variances=np.array([float(value / count**2) for value in eigenvalues]),
        explained=np.array([float(value / scatter.trace()) for value in eigenvalues]),
        axes=np.concatenate(eigenspaces).reshape(len(eigenvalues), -1),
    )


def save_whitening(spark: SparkSession, model: WhiteningModel, path: str) -> None:
    """Write a model to a new JSON file at full precision, so that later vectors are projected onto identical axes."""
    if files.exists(spark, path):
        raise FileExistsError(f"{path} exists already.")
    files.write_text(
        spark, path, json.dumps(asdict(model), default=lambda array: array.tolist())
    )


def load_whitening(spark: SparkSession, path: str) -> WhiteningModel:
    """Load a saved model. Input vectors must use the scale and offset it was fitted with, and match ``len(sums)``."""
    payload = json.loads(files.read_bytes(spark, path))
    axes = np.reshape(
        payload["axes"], (len(payload["variances"]), len(payload["sums"]))
    )
    return WhiteningModel(
        payload["count"],
        payload["sums"],
        np.array(payload["variances"]),
        np.array(payload["explained"]),
        axes,
    )


def whiten(vectors: DataFrame, model: WhiteningModel) -> DataFrame:
    """Add a ``whitened`` column: each ``vector`` centred, projected onto the model's axes and scaled to unit variance.

    The vectors need not be the training data, but a dimension mismatch raises an error.
    """
    if not len(model.axes):
        return vectors.withColumn("whitened", F.array().cast("array<double>"))
    mean_floor, remainders = map(np.array, model.mean())
    mean_fraction = remainders / model.count
    projection = share(vectors.sparkSession, model.axes.T / np.sqrt(model.variances))

    @arrow_udf("array<double>")
    def project(batch: pa.Array) -> pa.Array:
        if (batch.value_lengths().to_numpy() != len(mean_floor)).any():
            raise ValueError(f"The model takes vectors of {len(mean_floor)} entries.")
        values = (
            _lists_to_matrix(batch) - mean_floor - mean_fraction
        ) @ projection.value
        return pa.FixedSizeListArray.from_arrays(values.ravel(), values.shape[1]).cast(
            pa.list_(pa.float64())
        )

    # Mark the UDF as nondeterministic so that a downstream filter on the result does not evaluate it twice.
    return vectors.withColumn("whitened", project.asNondeterministic()("vector"))


def identity_error(whitened: DataFrame, model: WhiteningModel) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity, or 0 for empty input."""
    dim = len(model.axes)

    def compute_partition_moments(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        blocks = (
            np.insert(_lists_to_matrix(batch["whitened"]), 0, 1, axis=1)
            for batch in batches
        )
        return sum((block.T @ block for block in blocks), np.zeros((dim + 1, dim + 1)))

    moments = sum_partition_arrays(
        whitened.select("whitened"), compute_partition_moments, (dim + 1, dim + 1)
    )
    if not moments[0, 0]:
        return 0.0
    means = moments / moments[0, 0]
    return float(
        np.abs(
            means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:]) - np.identity(dim)
        ).max(initial=0)
    )


def scaled_squared_distance(model: WhiteningModel) -> Column:
    """Return the exact squared distance of ``vector`` from the mean times ``count ** 2``; null on 64-bit overflow."""
    mean_floor, remainders = (
        lit(values).cast("array<long>") for values in model.mean()
    )
    diffs = zip_with(
        "vector", mean_floor, lambda x, mean: try_multiply(x - mean, lit(model.count))
    )
    diffs = zip_with(
        diffs, remainders, lambda diff, remainder: try_subtract(diff, remainder)
    )
    return aggregate(
        diffs,
        lit(0).cast("long"),
        lambda acc, diff: try_add(acc, try_multiply(diff, diff)),
    )


def _exact_moments(vectors: DataFrame) -> np.ndarray:
    """Return the Gram matrix of the vectors, each prefixed with a constant 1, as exact Python integers."""

    def compute_partition_limbs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.triu(
            np.atleast_2d(
                sum(
                    _compute_batch_moments(_lists_to_matrix(batch["vector"]))
                    for batch in batches
                )
            )
        )
        row, column = np.nonzero(sums)
        signs = np.sign(sums[row, column])
        remaining = np.abs(sums[row, column])
        limb = 0
        while remaining.any():
            value = (signs * (remaining % (1 << _LIMB_BITS))).astype(np.int64)
            yield pa.record_batch(
                {
                    "row": row,
                    "column": column,
                    "limb": np.full(len(row), limb),
                    "value": value,
                }
            )
            remaining = remaining >> _LIMB_BITS
            limb = limb + 1

    limbs = vectors.select("vector").mapInArrow(
        compute_partition_limbs, "row long, column long, limb long, value long"
    )
    totals = limbs.groupBy("row", "column", "limb").agg(F.sum("value")).toArrow()
    row, column, limb, value = (values.to_numpy() for values in totals.columns)
    upper = np.zeros((column.max(initial=0) + 1,) * 2, object)
    np.add.at(
        upper, (row, column), value.astype(object) << (_LIMB_BITS * limb).astype(object)
    )
    return upper + np.triu(upper, 1).T


def _compute_batch_moments(matrix: np.ndarray) -> np.ndarray:
    """Compute a batch's exact moments. Shifting by the first row usually makes the products fit exactly in doubles."""
    rows = np.insert(matrix, 0, 1, axis=1)
    origin = rows[0].astype(object)
    shifted = rows - rows[0]
    if int(np.abs(shifted).max()) ** 2 * len(rows) < 1 << 53:
        doubles = shifted.astype(float)
        products = (doubles.T @ doubles).astype(np.int64).astype(object)
        sums = shifted.sum(axis=0).astype(object)
    else:
        shifted = shifted.astype(object)
        products = shifted.T @ shifted
        sums = shifted.sum(axis=0)
    return (
        products + np.outer(origin, sums) + np.outer(sums + len(rows) * origin, origin)
    )


def _lists_to_matrix(lists: pa.Array) -> np.ndarray:
    values = lists.flatten().to_numpy()
    return values.reshape(len(lists), len(values) // max(len(lists), 1))


def _parallel_map(
    spark: SparkSession, count: int, func: Callable[[int], Iterable], element_type: str
) -> list[list]:
    """Map ``func`` over ``range(count)`` on the cluster. Each call returns a list of SQL type ``element_type``."""

    @arrow_udf(f"array<{element_type}>")
    def apply_func(indices: pa.Array) -> pa.Array:
        return pa.array([func(i) for i in indices.to_pylist()])

    range_df = spark.range(
        count, numPartitions=min(count, spark.sparkContext.defaultParallelism)
    )
    return (
        range_df.withColumn("result", apply_func("id"))
        .toArrow()
        .sort_by("id")["result"]
        .to_pylist()
    )
