"""Whitened vectors against numpy, with odd rows.  All vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest

from cdnpulse.llm import whitening

SCHEMA = "key long, vector array<long>, component string, n string, block string"


def _rows(spark, vectors):
    return spark.createDataFrame([(k, v, "c", "n", "b") for k, v in vectors], SCHEMA)


def test_whitened_rows_equal_numpy(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 16)  # so that there are many blocks
    monkeypatch.setattr(whitening, "BLOCKS_PER_TASK", 2)
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * 30 + 1000).astype(np.int64)
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(1000 + k, vectors[0].tolist()) for k in range(500)]
    rows += [(None, vectors[1].tolist()), (7, vectors[7].tolist()), (2000, None), (2001, []), (2002, [1, None, 3, 4, 5, 6]), (2003, [1, 2])]
    got = whitening.whiten(_rows(spark, rows), "key", "vector", 4).toPandas()
    assert len(got) == 802 * 4
    distinct = np.unique(vectors, axis=0)
    n = len(distinct)
    off = n * distinct - distinct.sum(axis=0)
    values, directions = np.linalg.eigh(off.T @ off / n**3)
    want = (n * vectors - distinct.sum(axis=0)) / n @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    first = got[got.key < 300].drop_duplicates(["key", "component"]).sort_values(["key", "component"])
    assert np.abs(np.abs(first.whitened.to_numpy().reshape(-1, 4)) - np.abs(want)).max() < 1e-9
    assert first.deviation[first.component == 1].tolist() == ((n * vectors - distinct.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert set(got.n) == {n} and got.identity_error.max() < 1e-9
    assert np.allclose(sorted(set(got.explained), reverse=True), values[::-1][:4] / values.sum())
    copies = got[(got.key >= 1000) | (got.key == 0)]
    assert copies.groupby("component").whitened.nunique().eq(1).all()


@pytest.mark.parametrize("vectors", [[], [(1, None)], [(1, [5, 5]), (2, [5, 5])]])
def test_without_variance_there_is_no_component(spark, vectors):
    assert whitening.whiten(_rows(spark, vectors), "key", "vector").collect() == []
