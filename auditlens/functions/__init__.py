"""Column expressions shared by the datasets, all built from Spark built-ins."""

from auditlens.functions.text import domain_of, has_delimiter
from auditlens.functions.time import (
    day_of,
    epoch_micros,
    epoch_seconds_ceil,
    hour_start,
    micros_between,
    month_start,
    time_bucket,
    week_start,
)

__all__ = [
    "day_of", "domain_of", "epoch_micros", "epoch_seconds_ceil", "has_delimiter",
    "hour_start", "micros_between", "month_start", "time_bucket", "week_start",
]
