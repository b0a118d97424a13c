"""The block-wise decomposition against NumPy's, for one, two, an odd and an even number of blocks."""

from __future__ import annotations

import numpy as np
import pytest

from storelens.functions import decomposition


@pytest.mark.parametrize("width", [20, 10, 7, 5])
def test_eigenvectors_equal_numpy(spark, monkeypatch, width):
    monkeypatch.setattr(decomposition, "BLOCK_COLUMNS", width)
    table = np.random.default_rng(4).poisson(1.5, size=(12, 20)).astype(float)  # fewer rows than columns
    gram = table.T @ table
    entries = spark.createDataFrame([(i, j, float(gram[i, j])) for i in range(20) for j in range(i, 20) if gram[i, j]],
                                    "i int, j int, g double")
    blocks = decomposition.eigen_blocks(entries, table.mean(axis=0), len(table)).collect()
    found = sorted((c for b in blocks for c in decomposition.eigen_columns(b.data, 20)), key=lambda c: -c[0])
    values, vectors = (np.array(part) for part in zip(*found))
    centred = table - table.mean(axis=0)
    want = np.append(np.linalg.svd(centred)[1], np.zeros(8)) ** 2
    assert np.allclose(values, want, atol=1e-8 * want[0])
    assert np.allclose(vectors @ vectors.T, np.eye(20), atol=1e-8)
    assert np.allclose(centred.T @ centred @ vectors.T, vectors.T * values, atol=1e-6)
