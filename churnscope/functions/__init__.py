"""Column expressions shared by the operators."""

from churnscope.functions.text import is_blank, is_clean_user, short_label
from churnscope.functions.time import (
    utc_date,
    utc_hour,
    utc_timestamp,
    utc_datetime_text,
)
from churnscope.functions.hashing import hash_fraction_below, hash_mod, split_of
from churnscope.functions.numeric import round_quotient_half_up

__all__ = [
    "is_blank",
    "is_clean_user",
    "short_label",
    "utc_date",
    "utc_hour",
    "utc_timestamp",
    "utc_datetime_text",
    "hash_fraction_below",
    "hash_mod",
    "split_of",
    "round_quotient_half_up",
]
