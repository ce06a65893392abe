"""Column expressions shared by the jobs.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from clinlake.functions.scalar import (
    calendar_months_between,
    calendar_years_between,
    flag,
    number_text,
    round_half_away_int,
    tokenize,
    utc_date,
)
from clinlake.functions.latest import latest_by

__all__ = [
    "calendar_months_between",
    "calendar_years_between",
    "flag",
    "latest_by",
    "number_text",
    "round_half_away_int",
    "tokenize",
    "utc_date",
]
