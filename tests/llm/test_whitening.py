"""Tests for whitening, checked against NumPy eigenvectors and, for the exact steps, integer arithmetic."""

import math
from fractions import Fraction

import numpy as np
import pytest
from pyspark.errors import PySparkException

from barflow.llm import queries, queries_sql, spectrum, whitening
from tests.compare import assert_same_columns
from tests.llm.corpora import run_duckdb_query, read_table_rows


def embeddings(spark, vectors, ids=None):
    """Build an embeddings DataFrame with extra columns whose names collide with the operator's own."""
    ids = ids or range(len(vectors))
    rows = [
        (vec_id, vector, "mine", "mine")
        for vec_id, vector in zip(ids, vectors, strict=True)
    ]
    return spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, vector string, whitened string"
    )


def fitted(spark, vectors, components=32, partitions=3, **options):
    quantised_df = whitening.quantise(
        embeddings(spark, vectors).repartition(partitions), **options
    )
    model = whitening.fit_whitening(quantised_df, components)
    return model, whitening.whiten(quantised_df, model)


def charpoly_faddeev_leverrier(matrix):
    """Compute the characteristic polynomial with the Faddeev-LeVerrier algorithm."""
    coefficients, power = [1], np.zeros_like(matrix)
    for step in range(1, len(matrix) + 1):
        power = matrix @ (power + coefficients[-1] * np.identity(len(matrix), object))
        coefficients.append(-power.trace() // step)
    return coefficients


def charpoly_chinese_remainder(matrix):
    moduli = spectrum.choose_moduli(matrix)
    return spectrum.chinese_remainder(
        moduli,
        [spectrum.characteristic_polynomial_mod(matrix, prime) for prime in moduli],
    )


@pytest.mark.parametrize("seed", range(12))
def test_characteristic_polynomial_is_exact(seed):
    rng = np.random.default_rng(seed)
    shape = rng.integers(1, 10, 2)
    matrix = (
        rng.integers(-(10**12), 10**12, shape) * (rng.random(shape) < 0.4)
    ).astype(object)
    assert charpoly_chinese_remainder(matrix.T @ matrix) == charpoly_faddeev_leverrier(
        matrix.T @ matrix
    )


def test_roots_are_sorted_descending_with_multiplicities():
    polynomial = [1]
    for root in [0, 0, 1, 4, 4, 4, 10**30, 10**30 + 1]:
        polynomial = [
            high - root * low for high, low in zip([*polynomial, 0], [0, *polynomial])
        ]
    roots = spectrum.largest_roots(polynomial, 32)
    assert [(round(value), multiplicity) for value, multiplicity in roots] == [
        (10**30 + 1, 1),
        (10**30, 1),
        (4, 3),
        (1, 1),
    ]
    assert all(
        abs(value / round(value) - 1) < Fraction(1, 2**spectrum.ROOT_BITS)
        for value, _ in roots
    )
    assert [
        multiplicity for _, multiplicity in spectrum.largest_roots(polynomial, 4)
    ] == [1, 1, 2]


def test_eigenvalues_closer_than_double_precision_have_distinct_eigenvectors():
    matrix = np.array([[10**25, 1], [1, 10**25]], object)
    first, second = (
        spectrum.null_space(matrix, root)[0]
        for root in spectrum.largest_roots(charpoly_chinese_remainder(matrix), 2)
    )
    np.testing.assert_allclose(
        [first, second], np.array([[1, 1], [1, -1]]) / math.sqrt(2), atol=1e-15
    )


def test_query_matches_numpy_and_reference_sql(spark, sample):
    result = queries.whitened_embeddings(spark, sample).toArrow()
    assert_same_columns(
        result, run_duckdb_query(sample, queries_sql.EMBEDDING_DEVIATIONS)
    )
    result = result.sort_by([("vec_id", "ascending"), ("component", "ascending")])
    rows = sorted(read_table_rows(sample, "embeddings", "vec_id", "embedding"))
    quantised = np.floor(64 * np.array([vector for _, vector in rows]))
    centred = quantised - quantised.mean(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / len(rows))
    expected = (centred @ eigenvectors / np.sqrt(eigenvalues))[:, :-33:-1]
    whitened = result["whitened"].to_numpy().reshape(-1, 32)
    np.testing.assert_allclose(
        whitened, expected * np.sign((whitened * expected).sum(axis=0)), atol=1e-9
    )
    np.testing.assert_allclose(
        result["explained"][:32], eigenvalues[:-33:-1] / eigenvalues.sum(), rtol=1e-12
    )
    (error,) = result["identity_error"].unique().to_pylist()
    assert error == pytest.approx(
        np.abs(np.cov(whitened.T, bias=True) - np.identity(32)).max(), abs=1e-13
    )
    assert error < 1e-12


def test_fit_is_bitwise_identical_across_partitioning_and_offset(spark):
    vectors = np.random.default_rng(0).normal(size=(60, 5)).tolist()
    baseline, _ = fitted(spark, vectors, partitions=1)
    repartitioned, _ = fitted(spark, vectors[::-1], partitions=7, offset=10**15)
    assert np.array_equal(baseline.axes, repartitioned.axes) and np.array_equal(
        baseline.variances, repartitioned.variances
    )


def test_components_with_equal_variance_are_orthonormal(spark):
    model, whitened_df = fitted(
        spark, [*np.identity(4).tolist(), *(-np.identity(4)).tolist()], components=3
    )
    assert model.explained.tolist() == [0.25] * 3
    np.testing.assert_allclose(model.axes @ model.axes.T, np.identity(3), atol=1e-15)
    assert whitening.identity_error(whitened_df, model) < 1e-14


def test_low_variance_components_are_preserved_with_extreme_outlier(spark):
    vectors = [
        *np.random.default_rng(0).normal(size=(40, 4)).tolist(),
        [3e9, -2e9, 1e9, 5e8],
    ]
    model, whitened_df = fitted(spark, vectors)
    assert len(model.axes) == 4 and model.explained[1] < 1e-16
    assert whitening.identity_error(whitened_df, model) < 1e-5
    assert (
        whitened_df.filter(whitening.scaled_squared_distance(model).isNotNull()).count()
        == 0
    )


def test_values_outside_int64_range_are_clamped(spark):
    model, whitened_df = fitted(spark, [[1e300], [-1e300]], partitions=1)
    assert model.sums == [0] and sorted(
        row.whitened for row in whitened_df.collect()
    ) == [[-1.0], [1.0]]


def test_edge_case_rows(spark):
    vectors = [
        None,
        [1.0, None],
        [math.nan, 0.0],
        [math.inf, 0.0],
        [],
        [2.0],
        [2.0],
        [0.0, 0.0],
    ]
    quantised_df = whitening.quantise(
        embeddings(spark, vectors, ids=[1, 2, 3, 4, 5, 6, 6, None]), scale=1, offset=7
    )
    model = whitening.fit_whitening(quantised_df)
    result = whitening.whiten(quantised_df, model).withColumn(
        "deviation", whitening.scaled_squared_distance(model)
    )
    assert [tuple(row) for row in result.orderBy("vec_id").collect()] == [
        (None, [7, 7], [-1.0], 16),
        (5, [7, 7], [-1.0], 16),
        (6, [9, 7], [1.0], 16),
        (6, [9, 7], [1.0], 16),
    ]


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_vectors_without_variance_have_no_components(spark, tmp_path, vectors):
    embeddings(spark, vectors).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert queries.whitened_embeddings(spark, str(tmp_path)).collect() == []


def test_loaded_model_whitens_new_vectors_consistently(spark, tmp_path):
    vectors = [[1.0], *np.random.default_rng(0).normal(size=(30, 4)).tolist()]
    path = str(tmp_path / "model.json")
    model, whitened_df = fitted(spark, vectors)
    whitening.save_whitening(spark, model, path)
    loaded = whitening.load_whitening(spark, path)
    np.testing.assert_equal(vars(loaded), vars(model))

    def whiten_vector(vector):
        return whitening.whiten(
            whitening.quantise(embeddings(spark, [vector]), width=len(loaded.sums)),
            loaded,
        ).first()

    assert whiten_vector([1.0]).whitened == pytest.approx(
        whitened_df.filter("vec_id = 0").first().whitened, abs=1e-12
    )
    with pytest.raises(PySparkException, match="vectors of 4 entries"):
        whiten_vector([1.0] * 5)
    with pytest.raises(FileExistsError):
        whitening.save_whitening(spark, model, path)


@pytest.mark.parametrize(
    "vectors", [[], [[1.0, 2.0]] * 3], ids=["no rows", "equal rows"]
)
def test_model_without_components_round_trips(spark, tmp_path, vectors):
    model, _ = fitted(spark, vectors)
    whitening.save_whitening(spark, model, str(tmp_path / "model.json"))
    np.testing.assert_equal(
        vars(whitening.load_whitening(spark, str(tmp_path / "model.json"))), vars(model)
    )
