"""Column expressions shared by the jobs. Every helper returns a built-in Spark
``Column`` so it stays inside whole-stage code generation."""

from stratum.functions.codes import decode, first_match
from stratum.functions.numeric import (
    half_up_ratio,
    mean_half_up,
    to_cents,
    to_money,
    units_to_double,
)
from stratum.functions.text import is_blank, is_email, is_empty, null_if_empty
from stratum.functions.timefn import (
    date_key,
    epoch_micros,
    minutes_between,
    month_start,
    parse_timestamp,
    ts_literal,
    week_start,
)

__all__ = [
    "decode",
    "first_match",
    "half_up_ratio",
    "mean_half_up",
    "to_cents",
    "to_money",
    "units_to_double",
    "is_blank",
    "is_email",
    "is_empty",
    "null_if_empty",
    "date_key",
    "epoch_micros",
    "minutes_between",
    "month_start",
    "parse_timestamp",
    "ts_literal",
    "week_start",
]
