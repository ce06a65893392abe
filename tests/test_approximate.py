"""Approximate jobs against their exact counterparts on the sf0.01 tables."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from clinlake import jobs
from clinlake.operators import vectors
from clinlake.plans import reports
from clinlake.plans.pipeline import Pipeline
from clinlake.sources.io import read_table

from conftest import data_dir


def test_approx_trends_within_tolerance(spark):
    facts = Pipeline(spark, data_dir("sf0.01")).fact_lab_results()
    keys = ["lab_quarter_start", "test_name", "unit", "hrt_category", "state"]
    exact = {tuple(r[k] for k in keys): r for r in reports.lab_trends(facts).collect()}
    approx = {tuple(r[k] for k in keys): r for r in reports.lab_trends_approx(facts).collect()}
    assert exact.keys() == approx.keys()
    within = 0
    for key, e in exact.items():
        a = approx[key]
        for col in ("lab_count", "in_target_count", "normal_count", "high_count", "low_count"):
            assert a[col] == e[col]
        for col in ("avg_result_value", "stddev_result_value", "therapeutic_target_rate"):
            if e[col] is not None:
                assert math.isclose(a[col], e[col], rel_tol=1e-9)
        assert a["unique_patients"] <= a["lab_count"]
        if e["unique_patients"] > 0:
            assert a["unique_patients"] >= 1
            within += abs(a["unique_patients"] - e["unique_patients"]) <= 0.05 * e["unique_patients"]
        else:
            within += 1
    assert within >= 0.95 * len(exact)


def test_approx_passages_recall_on_stored_vectors(spark):
    folder = data_dir("sf0.01")
    exact = {}
    for r in jobs.nearest_passages(spark, folder).collect():
        exact.setdefault(r["request_id"], set()).add(r["chunk_id"])
    got, distances = {}, {}
    for r in jobs.approx_nearest_passages(spark, folder).collect():
        got.setdefault(r["request_id"], set()).add(r["chunk_id"])
        distances[(r["request_id"], r["chunk_id"])] = r["distance"]
    recall = sum(len(got.get(q, set()) & ids) / len(ids) for q, ids in exact.items()) / len(exact)
    assert recall >= 0.9
    assert all(len(got.get(q, ())) == len(ids) for q, ids in exact.items())
    exact_dist = {(r["request_id"], r["chunk_id"]): r["distance"] for r in jobs.nearest_passages(spark, folder).collect()}
    for pair, d in distances.items():
        if pair in exact_dist:
            assert math.isclose(d, exact_dist[pair], rel_tol=1e-9, abs_tol=1e-12)


def clustered(spark, topics: int, each: int):
    """Vectors around made-up topics, as embeddings of texts lie."""
    draw = np.random.default_rng(topics)
    centres = np.repeat(draw.normal(size=(topics, 16)), each, axis=0)
    vectors = centres + draw.normal(scale=0.3, size=centres.shape)
    return spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, embedding array<float>")


def test_a_query_reads_a_smaller_share_of_a_larger_collection(spark, tmp_path):
    shares = []
    for topics in (4, 64):
        rows = clustered(spark, topics, 40)
        queries = rows.where("id % 9 = 0").select(F.col("id").alias("query"), "embedding")
        index = vectors.VectorIndex(rows, f"topics{topics}", str(tmp_path), "id")
        probes = index.probes_for(queries.selectExpr("query as qid", "embedding as vec", "size(embedding) as dim"), 4)
        shares.append(probes / len(index.centroids.value[16]))
        exact, found = ({(r.query, r.id) for r in search(queries, rows, 4, "query", "id", **options).collect()}
                        for search, options in ((vectors.exact_nearest, {}), (vectors.approx_nearest, {"root": str(tmp_path)})))
        assert len(exact & found) >= 0.9 * len(exact) and len(exact) == len(found)
    assert shares[1] < shares[0] / 2
    one_cell = index.rows.where("dim = 16 and cell = 3")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dim" in one_cell


def test_an_empty_collection_has_no_passages(spark, tmp_path):
    rows = clustered(spark, 1, 5)
    assert vectors.approx_nearest(rows, rows.limit(0).withColumnRenamed("id", "row"), 4, "id", "row", root=str(tmp_path)).collect() == []


def test_embeddings_are_unit_length_per_row(spark):
    folder = data_dir("sf0.01")
    chunks = jobs.embed_chunks(spark, folder).collect()
    assert len({r["chunk_id"] for r in chunks}) == len(chunks)
    for r in chunks:
        norm = math.sqrt(sum(x * x for x in r["embedding"]))
        assert len(r["embedding"]) == 64 and (math.isclose(norm, 1.0, rel_tol=1e-5) or norm == 0.0)
    questions = jobs.embed_questions(spark, folder)
    distinct = read_table(spark, folder, "patient_questions").select("request_id").distinct().count()
    assert questions.count() == distinct


def test_corpus_refresh_reports_the_stored_collection(spark):
    import tempfile
    folder = data_dir("sf0.01")
    root = tempfile.mkdtemp(prefix="corpus-")
    report = jobs.corpus_refresh(spark, folder, root=root).first()
    chunks = jobs.chunk_pages(spark, folder, root=root)
    assert report["chunk_count"] == chunks.count()
    assert report["pages"] == chunks.select("doc_id", "page").distinct().count()
