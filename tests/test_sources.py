"""Source readers: declared schemas, the CSV seed and page text files (made-up content)."""

from __future__ import annotations

import os
import tempfile

import pytest

from clinlake.sources.io import read_page_files, read_seed, read_table

from conftest import data_dir


def test_declared_schema_is_enforced(spark):
    df = read_table(spark, data_dir("sf0.01"), "lab_results")
    assert dict(df.dtypes)["result_value"] == "float"
    assert dict(df.dtypes)["received_at"] == "timestamp"


def test_wrong_types_fail_the_read(spark):
    from clinlake.sources.io import read_source
    path = os.path.join(data_dir("sf0.01"), "patients.parquet")
    with pytest.raises(Exception):
        read_source(spark, path, "lab_results").collect()


def test_seed_and_page_files(spark):
    folder = tempfile.mkdtemp(prefix="sources-")
    seed = os.path.join(folder, "seed.csv")
    with open(seed, "w") as fh:
        fh.write("state,policy_status,restriction_type,effective_date,expiry_date,notes\n")
        fh.write("CO,Neutral,,2020-01-01,2023-01-01,\nCO,Protected,,2023-01-01,,\n")
    rows = read_seed(spark, seed).orderBy("effective_date").collect()
    assert [r["policy_status"] for r in rows] == ["Neutral", "Protected"]
    assert rows[1]["expiry_date"] is None
    doc = os.path.join(folder, "doc7")
    os.makedirs(doc)
    with open(os.path.join(doc, "page3.txt"), "w") as fh:
        fh.write("First line.\n\nSecond paragraph.")
    pages = read_page_files(spark, os.path.join(doc, "*.txt")).collect()
    assert [(r["doc_id"], r["page"], r["text"]) for r in pages] == [(7, 3, "First line.\n\nSecond paragraph.")]
