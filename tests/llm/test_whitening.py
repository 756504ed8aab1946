from __future__ import annotations

import numpy as np
import pytest

from clicktrail.llm import whitening
from clicktrail.llm.jobs import whitened_vectors


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, component string").repartition(3)


def whitened(table):
    return whitening.whiten(whitening.finite_vectors(table).select("vec_id", whitening.whole_numbers("values").alias("x")))


def test_matches_numpy_with_copies_and_odd_rows(spark, tmp_path):
    rng = np.random.default_rng(5)
    x = (rng.normal(size=(60, 10)) @ rng.normal(size=(10, 10))).astype(np.float32)
    x[20:50] = x[7]  # half of all rows are copies of one vector
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    odd = [(90, None, None), (91, [None] + [0.5] * 9, None), (92, [float("nan")] * 10, None), (93, [float("-inf")] * 10, None), (94, [], None)]
    vectors(spark, rows + odd).write.parquet(f"{tmp_path}/embeddings.parquet")
    out = whitened_vectors(spark, str(tmp_path)).toPandas()
    assert len(out) == 60 * 8 and set(out.vec_id) == set(range(60)) and set(out.n) == {60}

    whole = np.floor(x.astype(float) * 1024) + 100_000
    values, axes = np.linalg.eigh(np.cov(whole.T, bias=True))
    for component in range(1, 9):
        own = out[out.component == component].sort_values("vec_id")
        expected = (whole - whole.mean(axis=0)) @ axes[:, -component] / np.sqrt(values[-component])
        got = own.whitened.to_numpy()
        assert np.allclose(got, expected * np.sign(got @ expected), atol=1e-9)
        assert own.explained.iloc[0] == pytest.approx(values[-component] / values.sum())
    exact = [sum((60 * int(c) - int(s)) ** 2 for c, s in zip(row, whole.sum(axis=0))) for row in whole]
    assert out.drop_duplicates("vec_id").sort_values("vec_id").deviation.tolist() == exact
    assert out.identity_error.max() < 1e-9


def test_repeated_ids_and_flat_components(spark):
    table = vectors(spark, [(1, [1.0, 2.0], None), (1, [1.0, 2.0], None), (2, [3.0, 2.0], None)])
    out = whitened(table).collect()
    assert sorted((r.vec_id, r.component, r.n) for r in out) == [(1, 1, 3), (1, 1, 3), (2, 1, 3)]


@pytest.mark.parametrize("rows", [[], [(1, None, None)], [(1, [1.0], None), (2, [1.0], None)]])
def test_nothing_to_whiten(spark, rows):
    assert whitened(vectors(spark, rows)).count() == 0


def test_deviations_beyond_a_long_are_exact(spark):
    table = spark.createDataFrame([(1, [2**40, 0]), (2, [-(2**40), 0]), (3, [0, 5])], "vec_id bigint, x array<bigint>")
    out = {r.vec_id: int(r.deviation) for r in whitening.whiten(table).where("component = 1").collect()}
    assert out == {1: (3 * 2**40) ** 2 + 25, 2: (3 * 2**40) ** 2 + 25, 3: 100}
