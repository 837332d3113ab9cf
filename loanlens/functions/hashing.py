"""Repeatable per-key random numbers.

``rand()`` and ``sampleBy`` depend on partitioning and task order, so a rerun
after an executor loss may pick other rows.  A hash of (seed, purpose, key)
gives every key the same number on every run, on any cluster layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPAN = 1 << 52


def unit_hash(seed: int, purpose: str, *keys: Column | str) -> Column:
    """A number in [0, 1) fixed by the seed, the purpose text and the key columns."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(int(seed)), F.lit(purpose), *cols)
    return F.pmod(h, F.lit(_SPAN)).cast("double") / F.lit(float(_SPAN))
