"""History row identifiers.

* ``entity_id``: upper-case hex MD5 of the key's text. It names the entity,
  so every version of a key shares it (type-2 history).
* ``version_id``: lower-case hex MD5 of ``key|date`` (or ``key|timestamp``). It
  names one version of a key (timestamp snapshot).

Both are NULL for a NULL key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def entity_id(key: Column | str) -> Column:
    key = F.col(key) if isinstance(key, str) else key
    return F.upper(F.md5(key.cast("string")))


def version_id(key: Column | str, updated_at: Column | str) -> Column:
    key = F.col(key) if isinstance(key, str) else key
    updated_at = F.col(updated_at) if isinstance(updated_at, str) else updated_at
    return F.md5(F.concat(key.cast("string"), F.lit("|"), updated_at.cast("string")))
