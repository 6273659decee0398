"""Text rules used by form validation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (?U) makes \s and \S follow the Unicode White_Space property, so a tab, a
# no-break space or an ideographic space all count as blank.
NON_BLANK_PATTERN = r"(?U)\S"

# One or more characters that are neither white space nor '@', an '@', then a
# domain of such characters with a '.' that is neither its first nor its last
# character. \z anchors at the true end, so a trailing newline fails.
EMAIL_PATTERN = r"(?U)^[^\s@]+@[^\s@]+\.[^\s@]+\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_blank(col: Column | str) -> Column:
    """True when the value is NULL or made only of Unicode white space."""
    c = _c(col)
    return c.isNull() | ~c.rlike(NON_BLANK_PATTERN)


def is_empty(col: Column | str) -> Column:
    """True when the value is NULL or the empty string."""
    c = _c(col)
    return c.isNull() | (c == F.lit(""))


def is_email(col: Column | str) -> Column:
    """True when the whole value is a well-formed e-mail address (NULL gives false)."""
    return F.coalesce(_c(col).rlike(EMAIL_PATTERN), F.lit(False))


def null_if_empty(col: Column | str) -> Column:
    """The empty string becomes NULL; anything else is kept."""
    c = _c(col)
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)
