"""The entity tagger: held-out accuracy on marked questions, best paths, and odd texts."""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from clinlake.operators import entity_tagger as E
from clinlake.sources.io import read_table

from conftest import data_dir


def test_held_out_accuracy_for_every_entity(spark):
    folder = data_dir("sf0.1")
    marked = read_table(spark, folder, "annotated_questions").where("question is not null and spans is not null") \
        .select(F.col("annotation_id").alias("id"), F.col("question").alias("text"), "spans")
    held_out = F.pmod(F.xxhash64("text"), F.lit(4)) == 0
    tagger = E.EntityTagger.fit(marked.where(~held_out), read_table(spark, folder, "guideline_pages"))
    expected = {(r.id, *s) for r in marked.where(held_out).collect() for s in r.spans}
    got = {(r.id, *s) for r in tagger.tag(marked.where(held_out)).collect() for s in r.spans}
    for entity in E.ENTITIES:
        found, there = ({s for s in spans if s[3] == entity} for spans in (got, expected))
        assert len(there) > 20
        assert len(found & there) >= 0.85 * len(there), entity
        assert len(found & there) >= 0.85 * len(found), entity


def test_best_path_has_the_greatest_sum():
    draw = np.random.default_rng(5)
    emissions, steps = draw.normal(size=(5, 3)), draw.normal(size=(4, 3))

    def total(path):
        return sum(emissions[i, t] for i, t in enumerate(path)) + steps[-1, path[0]] + sum(steps[a, b] for a, b in zip(path, path[1:]))

    assert tuple(E.best_path(emissions, steps)) == max(product(range(3), repeat=5), key=total)
    assert E.best_path(emissions[:0], steps) == []


def test_spans_of_made_up_questions(spark):
    # Names, places and groups below are made up for the test.
    names, places = ["Avel Quenda", "Brin Rastel", "Corvi", "Dalmo Tamlor"], ["Port Alder", "New Harrow", "Linden"]
    marked = []
    for i in range(120):
        name, place = names[i % 4], places[i % 3]
        text = f"My name is {name}, living in {place}." if i % 2 else "How often should potassium be checked?"
        spans = [(text.index(w), text.index(w) + len(w), e) for w, e in ((name, "PERSON"), (place, "LOCATION")) if w in text]
        marked.append((i, text, spans))
    marked += [(200, None, []), (201, "Nobody has read this.", None)]
    marked = spark.createDataFrame(marked, E.T.StructType([
        E.T.StructField("annotation_id", E.T.LongType()), E.T.StructField("question", E.T.StringType()), E.T.StructField("spans", E.SPANS)]))
    questions = spark.createDataFrame(
        [(1, "🙂 My name is Esker Vestro, living in West Corby."), (1, "🙂 My name is Esker Vestro, living in West Corby."), (2, None), (3, ""), (4, " \n"),
         (5, "How often should potassium be checked? " * 300)], "request_id long, question string")
    pages = spark.createDataFrame([("Potassium should be checked often. My living name is in how.",), (None,)], "text string")
    got = sorted((r.request_id, r.start, r.end, r.entity, r.span_text) for r in E.detect_entities(questions, marked, pages).collect())
    assert got == [(1, 13, 25, "PERSON", "Esker Vestro"), (1, 37, 47, "LOCATION", "West Corby")]


def test_spans_are_found_a_few_texts_at_a_time():
    certain = lambda tag: [float(i == tag) for i in range(3)]
    token = lambda start, tag: {"start": start, "end": start + 2, "chances": certain(tag)}
    # A person of one token, one of two tokens, no person.
    kinds = [[token(0, 1)], [token(0, 0), token(3, 1), token(6, 2)], [token(4, 0)]]
    expected = [[(0, 2, "PERSON")], [(3, 8, "PERSON")], []]
    texts = pa.array([kinds[i % 3] for i in range(1000)])
    held = [*E.parts(iter([texts]))]
    assert max(map(len, held)) <= E.TEXTS_AT_ONCE
    found = [spans for part in held for spans in E.spans_of(part, np.log(np.full(3, 1 / 3)), np.zeros((4, 3))).to_pylist()]
    assert [[(s["start"], s["end"], s["entity"]) for s in spans] for spans in found] == [expected[i % 3] for i in range(1000)]
