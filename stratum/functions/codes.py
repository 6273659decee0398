"""Code-to-label decoding and ordered bucketing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode(col: Column | str, mapping: Mapping[object, str], default: str = "Unknown") -> Column:
    """Map codes to labels; an unmapped code or NULL gives ``default``."""
    c = F.col(col) if isinstance(col, str) else col
    out = None
    for code, label in mapping.items():
        out = F.when(c == F.lit(code), F.lit(label)) if out is None else out.when(c == F.lit(code), F.lit(label))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def first_match(rules: Sequence[tuple[Column, object]], default: object = None) -> Column:
    """Ordered conditions; the value of the first true condition wins."""
    out = None
    for cond, value in rules:
        v = value if isinstance(value, Column) else F.lit(value)
        out = F.when(cond, v) if out is None else out.when(cond, v)
    d = default if isinstance(default, Column) else F.lit(default)
    return d if out is None else out.otherwise(d)
