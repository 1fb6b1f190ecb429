"""Pick one row per key by an ordering, without a sort of the whole group.

``latest_per_key`` is an aggregation of ``max(struct(order..., rest...))``
per key. Spark combines it map-side, so each task ships at most one row per
key to the shuffle, and a hot key costs no more than a cold one. Struct
ordering puts NULL below every value, which gives "nulls lowest" ties.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per distinct ``keys`` value: the row with the greatest ``order``
    tuple, remaining columns breaking any tie. Returns ``keys`` and ``columns``
    (default: all columns) in ``df``'s column order."""
    columns = list(columns) if columns is not None else list(df.columns)
    rest = [c for c in columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    packed = F.struct(
        *[o.alias(f"__o{i}") for i, o in enumerate(order_cols)],
        *[F.col(c).alias(c) for c in rest],
    )
    out = df.groupBy(*keys).agg(F.max(packed).alias("__best"))
    return out.select(*[F.col(k) for k in keys], *[F.col(f"__best.{c}").alias(c) for c in rest]).select(
        *[c for c in df.columns if c in set(keys) | set(columns)]
    )
