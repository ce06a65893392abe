"""Vector search against a brute-force NumPy answer, with ties, zero vectors and mixed lengths."""

from __future__ import annotations

import numpy as np

from clinlake.operators import vectors


def _data(spark, n_rows=300, n_queries=40, seed=7):
    rng = np.random.default_rng(seed)
    rows = rng.normal(size=(n_rows, 16)).astype(np.float32)
    rows[5] = rows[6]            # a repeated vector under another id
    rows[7] = 0.0                # a zero vector
    queries = rng.normal(size=(n_queries, 16)).astype(np.float32)
    corpus = [(i, rows[i].tolist()) for i in range(n_rows)] + [(10_000, [1.0] * 8), (10_001, None)]
    qs = [(i, queries[i].tolist()) for i in range(n_queries)] + [(999, [0.5] * 8), (998, None)]
    schema_c = "chunk_id long, embedding array<float>"
    schema_q = "request_id long, embedding array<float>"
    return spark.createDataFrame(corpus, schema_c), spark.createDataFrame(qs, schema_q), rows, queries


def _brute(rows, queries, k):
    out = {}
    for qi, q in enumerate(queries):
        d = ((rows.astype(np.float64) - q.astype(np.float64)) ** 2).sum(axis=1)
        order = sorted(range(len(rows)), key=lambda i: (d[i], i))[:k]
        out[qi] = [(i, d[i]) for i in order]
    return out


def test_exact_matches_brute_force(spark):
    corpus, qs, rows, queries = _data(spark)
    got = vectors.exact_nearest(qs, corpus, 4, block_rows=64).collect()
    by_q = {}
    for r in got:
        by_q.setdefault(r["request_id"], []).append((r["rank"], r["chunk_id"], r["distance"]))
    expect = _brute(rows, queries, 4)
    for qi, hits in expect.items():
        mine = sorted(by_q[qi])
        assert [c for _, c, _ in mine] == [i for i, _ in hits]
        assert np.allclose([d for _, _, d in mine], [d for _, d in hits], rtol=1e-12)
    assert [c for _, c, _ in sorted(by_q[999])] == [10_000]
    assert 998 not in by_q


def test_approx_recall(spark):
    corpus, qs, rows, queries = _data(spark, n_rows=2000, n_queries=100)
    got = vectors.approx_nearest(qs, corpus, 4, block_rows=256).collect()
    by_q = {}
    for r in got:
        by_q.setdefault(r["request_id"], set()).add(r["chunk_id"])
    expect = _brute(rows, queries, 4)
    recall = np.mean([len(by_q.get(qi, set()) & {i for i, _ in hits}) / 4 for qi, hits in expect.items()])
    assert recall >= 0.9
    assert all(len(by_q[qi]) == 4 for qi in expect)


def test_copies_for_exact_search_grow_with_the_rows():
    def copied(queries, rows):
        q_blocks, r_blocks = vectors.search_blocks(queries, rows, vectors.BLOCK_VALUES // 64, 12)
        return queries * r_blocks + rows * q_blocks

    assert copied(149_000, 80_000) <= 11 * copied(14_900, 8_000)
    assert copied(894_000, 480_000) <= 8 * copied(149_000, 80_000)
