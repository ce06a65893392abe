"""Scalar column helpers with the dialect rules the reports depend on."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tokenize(col: Column | str) -> Column:
    """Pseudonymous token: lower-case hex SHA-256 of the value's UTF-8 bytes.

    Unsalted, so the same id always gives the same token; NULL stays NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.sha2(c.cast("string"), 256)


def calendar_years_between(later: Column, earlier: Column) -> Column:
    """Calendar-year boundaries crossed (not birthdays), as bigint."""
    return (F.year(later) - F.year(earlier)).cast("long")


def calendar_months_between(later: Column, earlier: Column) -> Column:
    """Month boundaries crossed: 2024-01-31 to 2024-02-01 is 1; bigint."""
    return (
        F.lit(12) * (F.year(later) - F.year(earlier)) + F.month(later) - F.month(earlier)
    ).cast("long")


def flag(predicate: Column) -> Column:
    """A boolean that is FALSE, never NULL, when the predicate is unknown."""
    return F.coalesce(predicate, F.lit(False))


def round_half_away_int(col: Column) -> Column:
    """Round to an integer, halves away from zero (82.5 gives 83), as bigint."""
    return F.round(col, 0).cast("long")


def number_text(col: Column) -> Column:
    """Print a double the way the reports do: ``162.0`` as ``162``, ``4.1`` as ``4.1``, never with an exponent."""
    large = F.regexp_replace(col.cast("decimal(38,10)").cast("string"), r"\.?0+$", "")
    return F.when(F.abs(col) >= 1e7, large).otherwise(F.regexp_replace(col.cast("string"), r"\.0$", ""))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_midnight_micros(d: Column) -> Column:
    """Microseconds since the epoch of a date's UTC midnight."""
    return F.unix_date(d).cast("long") * F.lit(86_400_000_000)
