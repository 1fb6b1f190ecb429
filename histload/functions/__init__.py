"""Column expressions shared by the loads: history ids, day arithmetic and
"latest row wins" selection. All are built-in Spark expressions, so they stay
inside whole-stage code generation."""

from histload.functions.dates import END_OF_TIME, day_bounds, load_day, loaded_on, on_or_before_day
from histload.functions.ids import entity_id, version_id
from histload.functions.pick import latest_per_key

__all__ = [
    "END_OF_TIME",
    "day_bounds",
    "load_day",
    "loaded_on",
    "on_or_before_day",
    "entity_id",
    "version_id",
    "latest_per_key",
]
