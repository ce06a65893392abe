"""The layered build over one source folder.

``Pipeline`` wires the bronze, silver, gold and mart models to the sources
of a folder with one set of run parameters.  Each table is built once per
pipeline object and reused by everything downstream.  With ``root`` set,
every table is written to its layer under that warehouse root and read
back, so downstream steps start from stored data rather than re-running
the upstream plan; ``checks`` then counts its failures during the writes.
"""

from __future__ import annotations

import threading
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from clinlake.config import as_date, as_timestamp
from clinlake.operators.write_checks import WriteChecks
from clinlake.plans import bronze as B
from clinlake.plans import gold as G
from clinlake.plans import mart as M
from clinlake.plans import silver as S
from clinlake.sources.io import read_table, write_table

LAYER_OF = {
    "bronze_patients": "bronze", "bronze_subscriptions": "bronze",
    "bronze_lab_results": "bronze", "bronze_clinical_visits": "bronze",
    "silver_patients": "silver", "silver_subscriptions": "silver",
    "silver_lab_results": "silver", "silver_clinical_visits": "silver",
    "dim_patient": "gold", "dim_state_policy": "gold",
    "fact_lab_results": "gold", "fact_visits": "gold",
    "patient_context": "mart",
}


class Pipeline:
    """Layer tables for one source folder and one (as_of, loaded_at)."""

    def __init__(
        self,
        spark: SparkSession,
        sf_dir: str,
        as_of=None,
        loaded_at=None,
        root: str | None = None,
        sources: dict[str, DataFrame] | None = None,
        checks: WriteChecks | None = None,
    ):
        self.spark = spark
        self.sf_dir = sf_dir
        self.as_of = as_date(as_of)
        self.loaded_at = as_timestamp(loaded_at)
        self.root = root
        self.checks = checks
        self._sources = dict(sources or {})
        self._tables: dict[str, DataFrame] = {}
        self._lock = threading.RLock()

    # -- sources -----------------------------------------------------------
    def source(self, name: str) -> DataFrame:
        if name not in self._sources:
            self._sources[name] = read_table(self.spark, self.sf_dir, name)
        return self._sources[name]

    def _table(self, name: str, build) -> DataFrame:
        with self._lock:
            if name in self._tables:
                return self._tables[name]
        df = build()
        if self.root is not None:
            df = write_table(self.checks.watched(df, name) if self.checks else df, LAYER_OF[name], name, self.root)
        with self._lock:
            return self._tables.setdefault(name, df)

    # -- bronze ------------------------------------------------------------
    def bronze_patients(self) -> DataFrame:
        return self._table("bronze_patients", lambda: B.bronze_patients(self.source("patients"), self.loaded_at))

    def bronze_subscriptions(self) -> DataFrame:
        return self._table(
            "bronze_subscriptions", lambda: B.bronze_subscriptions(self.source("subscriptions"), self.loaded_at)
        )

    def bronze_lab_results(self) -> DataFrame:
        return self._table(
            "bronze_lab_results", lambda: B.bronze_lab_results(self.source("lab_results"), self.loaded_at)
        )

    def bronze_clinical_visits(self) -> DataFrame:
        return self._table(
            "bronze_clinical_visits",
            lambda: B.bronze_clinical_visits(self.source("clinical_visits"), self.loaded_at),
        )

    # -- silver ------------------------------------------------------------
    def silver_patients(self) -> DataFrame:
        return self._table(
            "silver_patients", lambda: S.silver_patients(self.bronze_patients(), self.as_of, self.loaded_at)
        )

    def silver_subscriptions(self) -> DataFrame:
        return self._table(
            "silver_subscriptions",
            lambda: S.silver_subscriptions(self.bronze_subscriptions(), self.as_of, self.loaded_at),
        )

    def silver_lab_results(self) -> DataFrame:
        return self._table(
            "silver_lab_results", lambda: S.silver_lab_results(self.bronze_lab_results(), self.loaded_at)
        )

    def silver_clinical_visits(self) -> DataFrame:
        return self._table(
            "silver_clinical_visits",
            lambda: S.silver_clinical_visits(self.bronze_clinical_visits(), self.loaded_at),
        )

    # -- gold --------------------------------------------------------------
    def dim_patient(self) -> DataFrame:
        return self._table(
            "dim_patient",
            lambda: G.dim_patient(self.silver_patients(), self.silver_subscriptions(), self.loaded_at),
        )

    def dim_state_policy(self) -> DataFrame:
        return self._table(
            "dim_state_policy", lambda: G.dim_state_policy(self.source("state_policy"), self.loaded_at)
        )

    def fact_lab_results(self) -> DataFrame:
        return self._table(
            "fact_lab_results", lambda: G.fact_lab_results(self.silver_lab_results(), self.dim_patient())
        )

    def fact_visits(self) -> DataFrame:
        return self._table(
            "fact_visits", lambda: G.fact_visits(self.silver_clinical_visits(), self.dim_patient())
        )

    # -- mart --------------------------------------------------------------
    def latest_lab_per_test(self) -> DataFrame:
        return M.latest_lab_per_test_from_silver(self.silver_lab_results(), self.dim_patient())

    def lab_summaries(self) -> DataFrame:
        return M.lab_summaries(self.latest_lab_per_test())

    def recent_visits(self, days: int | None = None) -> DataFrame:
        if days is None:
            return M.recent_visits(self.fact_visits(), self.as_of)
        return M.recent_visits(self.fact_visits(), self.as_of, days)

    def current_policies(self) -> DataFrame:
        return M.current_policies(self.dim_state_policy())

    def patient_context(self) -> DataFrame:
        return self._table(
            "patient_context",
            lambda: M.patient_context(
                self.dim_patient(), self.lab_summaries(), self.recent_visits(), self.current_policies(),
                self.loaded_at,
            ),
        )

    def build_all(self, parallel_jobs: int = 4) -> dict[str, DataFrame]:
        """Build (and, with a root, write) every layer table, level by level.

        Tables of one dependency level do not read each other, so their
        writes are submitted as concurrent Spark jobs from driver threads;
        the scheduler shares the executors among them.
        """
        levels = [
            [self.bronze_patients, self.bronze_subscriptions, self.bronze_lab_results, self.bronze_clinical_visits,
             self.dim_state_policy],
            [self.silver_patients, self.silver_subscriptions, self.silver_lab_results, self.silver_clinical_visits],
            [self.dim_patient],
            [self.fact_lab_results, self.fact_visits],
            [self.patient_context],
        ]
        with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
            for level in levels:
                for future in [pool.submit(step) for step in level]:
                    future.result()
        return {name: self._tables[name] for name in LAYER_OF if name in self._tables}
