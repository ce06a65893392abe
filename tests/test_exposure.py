"""What single patients and single providers can be seen by, on hand-worked rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from clinlake import jobs
from clinlake.plans import reports
from clinlake.sources.io import current_path

from conftest import data_dir


def test_a_providers_rows_lie_in_their_own_folder(spark, tmp_path):
    everyone = jobs.provider_dashboard(spark, data_dir("sf0.001"), root=str(tmp_path))
    provider = everyone.first().provider_id
    alone = spark.read.parquet(f"{current_path(spark, 'reports', 'provider_dashboard', str(tmp_path))}/provider_id={provider}")
    assert 0 < alone.count() == everyone.where(everyone.provider_id == provider).count()


def test_revenue_moves_from_month_to_month(spark):
    day = dt.date
    rows = [("a", "Monthly", day(2024, 1, 31), None, 10.0), ("a", "Monthly", day(2024, 1, 31), None, 10.0),
            ("b", "Monthly", day(2024, 4, 1), day(2024, 4, 1), float("nan")), ("c", "Monthly", day(2024, 1, 1), day(2024, 3, 1), 5.0),
            ("d", "Monthly", None, None, 7.0), ("e", "Monthly", day(2024, 2, 2), day(2024, 2, 1), 7.0), ("f", "Annual", day(2024, 5, 1), None, 7.0)]
    subscriptions = spark.createDataFrame(rows, "subscription_id string, plan_type string, start_date date, end_date date, mrr double")
    got = reports.mrr_movements(subscriptions, "2024-05-31").orderBy("month").collect()
    assert [tuple(r)[2:] for r in got] == [
        (0, 2, 0, 2, 0.0, 15.0, 0.0, 15.0), (2, 0, 0, 2, 15.0, 0.0, 0.0, 15.0), (2, 0, 1, 1, 15.0, 0.0, 5.0, 10.0), (1, 1, 1, 1, 10.0, 0.0, 0.0, 10.0)]
