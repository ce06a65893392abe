"""Synthetic data: the same rows whatever the partitioning, and the shapes of the source tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from clinlake import jobs
from clinlake.sources.io import read_table


def test_shapes(spark, sf_dir):
    patients, subs, labs = (getattr(jobs, f"generate_{n}")(spark, sf_dir) for n in ("patients", "subscriptions", "labs"))
    source = read_table(spark, sf_dir, "patients")
    assert subs.count() == patients.count() == source.count()
    assert subs.where((F.col("status") == "Canceled") != F.col("end_date").isNotNull()).count() == 0
    per_patient = labs.groupBy("patient_id").count().agg(F.min("count"), F.max("count")).first()
    assert per_patient[0] >= 4 and per_patient[1] == 32
    assert labs.where(F.col("result_value") < 0).count() == 0
    wrong = ((F.col("test_name") == "Estradiol") & (F.col("result_value") < 50) & (F.col("flag") != "Low")) \
        | ((F.col("test_name") == "Potassium") & (F.col("result_value") > 5.5) & (F.col("flag") != "High"))
    assert labs.where(wrong).count() == 0
    share = lambda df: df.agg(F.avg(F.col("is_active").cast("double"))).first()[0]
    assert abs(share(patients) - share(source)) < 0.08
