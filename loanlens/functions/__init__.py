"""Column builders: null-aware flags, safe ratios, casts and seeded key hashes."""

from loanlens.functions.expressions import (
    flag_not_equal,
    flag_not_negative,
    qcol,
    replace_infinite,
    safe_ratio,
)
from loanlens.functions.hashing import unit_hash

__all__ = [
    "flag_not_equal", "flag_not_negative", "qcol", "replace_infinite", "safe_ratio", "unit_hash",
]
