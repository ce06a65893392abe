"""Latest row per key as an aggregate.

``max(struct(order..., payload...))`` picks the newest row of each group in
a hash aggregate with a map-side partial step, so a key holding a large share
of the rows (an integration account, say) is reduced inside each input
partition before the shuffle instead of being sorted in one task, as a
``row_number`` window would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    payload: Sequence[str] = (),
    smallest: bool = False,
) -> DataFrame:
    """One row per ``keys``: the row greatest in ``order`` (lexicographic).

    Ties on every ``order`` column fall to the greater ``payload`` values, so
    the choice is deterministic.  NULL sorts below every value.  With
    ``smallest`` the least row is taken instead.  Returns ``keys``, then
    ``order`` and ``payload`` columns (each once).
    """
    cols = list(dict.fromkeys([*order, *payload]))
    cols = [c for c in cols if c not in keys]
    agg = F.min if smallest else F.max
    picked = agg(F.struct(*[F.col(c) for c in cols])).alias("_latest")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in cols])
