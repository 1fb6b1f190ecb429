"""histload: daily batch loads and history tables on Spark DataFrames.

The library keeps three kinds of lake tables up to date from raw feeds:

* a date-partitioned fact table loaded by delete+insert on a business key
  (:mod:`histload.plans.incremental`),
* a type-2 slowly changing dimension keyed by an entity hash
  (:mod:`histload.plans.scd2_load`),
* a timestamp snapshot that versions rows whose ``updated_at`` grew and
  closes keys missing from a full extract (:mod:`histload.plans.snapshot_load`).

Pure transforms (DataFrames in, DataFrame out) live in
:mod:`histload.operators`; everything that reads or writes tables lives in
:mod:`histload.sources` and :mod:`histload.plans`; continuous versions of
the loads live in :mod:`histload.streaming`; ready-made jobs over the raw
feeds live in :mod:`histload.jobs`.
"""

__version__ = "0.1.0"
