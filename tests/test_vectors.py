"""Vector search, cells, training and recommendations: laws and brute force."""

from __future__ import annotations

import numpy as np
import pytest
from reelflow.operators.events import training_ratings
from reelflow.plans import vectors


def _vectors(spark, n, dim, seed, id_name, dup_every=0):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        v = rng.normal(size=dim).astype(np.float32)
        if dup_every and i % dup_every == 0 and rows:
            v = np.asarray(rows[-1][1], dtype=np.float32)  # exact ties
        rows.append((i + 1, [float(x) for x in v]))
    return spark.createDataFrame(rows, f"{id_name} bigint, embedding array<float>")


def _brute(users, movies, k, metric):
    out = {}
    for uid, u in users:
        u = np.asarray(u, dtype=np.float32).astype(np.float64)
        scored = []
        for mid, m in movies:
            m = np.asarray(m, dtype=np.float32).astype(np.float64)
            s = float(np.sum((u - m) ** 2)) if metric == "l2" else -float(np.sum(u * m))
            scored.append((s, mid))
        scored.sort()
        out[uid] = [mid for _, mid in scored[:k]]
    return out


def test_an_empty_collection_has_an_empty_index(spark, tmp_dir):
    from reelflow.tables import SCHEMAS
    for name in ("user_factors", "movie_factors"):
        spark.createDataFrame([(1, [0.0] * 32)][:name == "user_factors"], SCHEMAS[name]).write.parquet(f"{tmp_dir}/{name}.parquet")
    assert vectors.nearest_movies_ivf(spark, tmp_dir, f"{tmp_dir}/index").count() == 0


def test_compared_lists_are_kept_by_ids_alone(spark, sf_small, monkeypatch):
    seen = {}
    monkeypatch.setattr(vectors.C, "click_through", lambda lists, *_: seen.update(lists))
    vectors.compare_recommenders(spark, sf_small)
    assert {name: rows.columns for name, rows in seen.items()} == {name: ["user_id", "movie_id"] for name in ("vector", "collaborative")}
