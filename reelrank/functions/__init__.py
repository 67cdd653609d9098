"""Scalar column expressions: text parsing, vector math and UTC calendar."""

from reelrank.functions.calendar import (
    epoch_day,
    next_utc_midnight,
    utc_date,
    utc_date_of_seconds,
    utc_hour_start,
    utc_week_start,
)
from reelrank.functions.parsing import (
    parse_double,
    parse_int_id,
    parse_long,
    strip_space,
    text_key,
)
from reelrank.functions.vectors import (
    RANK,
    dot,
    is_usable_vector,
    mean_vector,
    pack_vector,
    sum_vector,
    vector_problem,
)

__all__ = [
    "RANK",
    "dot",
    "epoch_day",
    "is_usable_vector",
    "mean_vector",
    "next_utc_midnight",
    "pack_vector",
    "parse_double",
    "parse_int_id",
    "parse_long",
    "strip_space",
    "sum_vector",
    "text_key",
    "utc_date",
    "utc_date_of_seconds",
    "utc_hour_start",
    "utc_week_start",
    "vector_problem",
]
