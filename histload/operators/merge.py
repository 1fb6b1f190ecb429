"""``MERGE INTO target USING updates ON key WHEN MATCHED THEN UPDATE`` as a
DataFrame transform: matched target rows take new values, nothing is
inserted or deleted, and a target row matched by more than one update is an
error, raised before anything is written."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class MergeMatchError(RuntimeError):
    """A target row is matched by more than one update row."""


def merge_update(
    target: DataFrame,
    updates: DataFrame,
    on: Sequence[str],
    assignments: Mapping[str, Column],
    condition: Column | None = None,
) -> DataFrame:
    """Update ``target`` rows whose ``on`` columns equal an update row's
    (NULL never matches) and that satisfy ``condition`` (a predicate over
    target columns). ``assignments`` map target columns to expressions over
    ``u.<column>`` (the update row) and target columns."""
    u = updates.select(*[F.col(c).alias(f"__on_{c}") for c in on], F.struct(*updates.columns).alias("u"))
    counts = updates.groupBy(*on).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    scope = target if condition is None else target.where(condition)
    multi = scope.join(counts, list(on), "left_semi").limit(1).collect()
    if multi:
        raise MergeMatchError(f"target rows matched by several updates on {list(on)}")
    cond = None
    for c in on:
        term = target[c] == u[f"__on_{c}"]
        cond = term if cond is None else cond & term
    j = target.join(u, cond, "left")
    hit = F.col("u").isNotNull() if condition is None else (F.col("u").isNotNull() & condition)
    out = [F.when(hit, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c) for c in target.columns]
    return j.select(*out)
