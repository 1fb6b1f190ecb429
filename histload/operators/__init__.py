"""Pure DataFrame transforms: batches, delete+insert, type-2 history,
timestamp snapshots, history queries and feed checks. None of them reads or
writes a table; the plans in :mod:`histload.plans` do that."""
