"""Column expressions: integer time arithmetic, buckets, rates, visit flags."""

from shopflow.functions.columns import (
    EARLIEST,
    LATEST,
    buckets_apart,
    ceil_div,
    closed_buckets,
    first_closed_bucket,
    floor_div,
    floor_to,
    half_open_bucket,
    int_div,
    is_bounce,
    is_customer,
    is_deep,
    rounded_rate,
    seconds_between,
)

__all__ = [
    "EARLIEST",
    "LATEST",
    "buckets_apart",
    "ceil_div",
    "closed_buckets",
    "first_closed_bucket",
    "floor_div",
    "floor_to",
    "half_open_bucket",
    "int_div",
    "is_bounce",
    "is_customer",
    "is_deep",
    "rounded_rate",
    "seconds_between",
]
