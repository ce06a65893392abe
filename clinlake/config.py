"""Run parameters shared by the jobs.

``as_of`` replaces every reading of the current date, so a build is
repeatable; ``loaded_at`` stamps the audit columns of a run.
"""

from __future__ import annotations

import datetime as _dt

# Report date used when a caller gives none.
DEFAULT_AS_OF = _dt.date(2025, 1, 1)

# Audit timestamp used when a caller gives none: the daily run's 06:00 UTC slot.
DEFAULT_LOADED_AT = _dt.datetime(2025, 1, 1, 6, 0, 0, tzinfo=_dt.timezone.utc)

# Look-back window of the recent-visit counts and the overdue-lab flag, in days.
LOOKBACK_DAYS = 90


def as_date(value) -> _dt.date:
    """Accept a date, a datetime or an ISO string and return a date."""
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def as_timestamp(value) -> _dt.datetime:
    """Accept a datetime or ISO string; naive values are taken as UTC."""
    if value is None:
        return DEFAULT_LOADED_AT
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if isinstance(value, _dt.date) and not isinstance(value, _dt.datetime):
        value = _dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return value
