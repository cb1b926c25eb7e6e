"""Text helpers for names that follow ``<department> - <role>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_delimiter(name: str | Column, delimiter: str) -> Column:
    c = F.col(name) if isinstance(name, str) else name
    return F.instr(c, delimiter) > 0


def domain_of(name: str | Column, delimiter: str) -> Column:
    """Text before the first ``delimiter``, untrimmed; '' when the name starts with it."""
    c = F.col(name) if isinstance(name, str) else name
    return F.substring_index(c, delimiter, 1)
