"""Column-level building blocks shared by every operator."""

from cellscope.functions.rounding import exact_ratio, exact_ratio_sql
from cellscope.functions.measures import (
    BYTES_PER_GB,
    BYTES_PER_MB,
    total_bytes,
)

__all__ = ["exact_ratio", "exact_ratio_sql", "BYTES_PER_GB", "BYTES_PER_MB", "total_bytes"]
