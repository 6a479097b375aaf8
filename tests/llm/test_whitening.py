import numpy as np
import pytest

from shoplens.llm import whitening


@pytest.mark.parametrize("size, rank", [(1, 1), (7, 7), (12, 5), (64, 64)])
def test_components_equal_a_symmetric_eigensolver(size, rank):
    draw = np.random.default_rng(size)
    factor = draw.normal(size=(size, rank)) * 10.0 ** draw.uniform(-1, 1, rank)
    matrix = factor @ factor.T
    triangle = whitening.pivoted_cholesky(matrix)
    assert triangle.shape == (size, rank) and np.allclose(triangle @ triangle.T, matrix)
    values, vectors = whitening.principal_components(matrix)
    expected = np.linalg.eigvalsh(matrix)[::-1][:rank]
    assert np.allclose(values, expected, rtol=1e-9, atol=1e-12 * expected[0])
    assert np.allclose(vectors.T @ vectors, np.eye(rank), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-11 * values[0])


def test_small_variances_keep_their_digits():
    scales = 10.0 ** -np.arange(6.0)
    values, _ = whitening.principal_components(np.diag(scales) @ (np.eye(6) + 0.1) @ np.diag(scales))
    factor = np.diag(scales) @ np.linalg.cholesky(np.eye(6) + 0.1)
    assert np.allclose(values, np.linalg.svd(factor)[1] ** 2, rtol=1e-10)


def test_rows_equal_a_plain_calculation(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(300, 10)) @ draw.normal(size=(10, 10))
    vectors[5] = vectors[6]
    rows = [(i, v.tolist(), 1.0) for i, v in enumerate(vectors)]
    odd = [(1000, None, 1.0), (1001, [None] + [1.0] * 9, 1.0), (1002, [float("nan")] * 10, 1.0),
           (1003, [float("inf")] * 10, 1.0), (1004, [1.0] * 5, 1.0), (None, [0.5] * 10, 1.0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, whitened double").repartition(5)
    got = whitening.whiten_embeddings(table, components=3).collect()
    kept = np.vstack([vectors, np.full((1, 10), 0.5)]).astype(np.float32).astype(float)
    x = np.floor(1024 * kept).astype(int) + 100_000
    n, centred = len(x), x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    white = centred @ axes[:, ::-1] / np.sqrt(values[::-1])
    assert len(got) == 3 * n and {r.vec_id for r in got} == {*range(300), None}
    sign = {}
    for r in got:
        i, k = 300 if r.vec_id is None else r.vec_id, r.component - 1
        sign.setdefault(k, np.sign(r.whitened * white[i, k]))
        assert r.whitened == pytest.approx(sign[k] * white[i, k], rel=1e-8, abs=1e-9)
        assert r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], x.sum(0)))
        assert r.explained == pytest.approx(values[::-1][k] / values.sum()) and r.n == n and r.identity_error < 1e-10


def test_tables_without_variance(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, []), (4, None)], "vec_id long, embedding array<float>")
    columns = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    for few in (table, table.limit(0), table.where("vec_id = 1")):
        assert whitening.whiten_embeddings(few).columns == columns and whitening.whiten_embeddings(few).count() == 0
    line = table.where("vec_id < 3").union(spark.createDataFrame([(5, [3.0, 4.0])], table.schema))
    assert {r.component for r in whitening.whiten_embeddings(line).collect()} == {1}


def test_whitened_sample_table(spark, odd):
    rows = whitening.whitened_embeddings(spark, odd)
    assert rows.where("component = 1").count() == rows.first().n
    assert rows.first().identity_error < 1e-4
