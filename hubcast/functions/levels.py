"""Quantile levels: the hub's standard set and numeric identity of level text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 23 quantile levels a hub forecast carries: 0.01, 0.025, 0.05 to 0.95 by
# 0.05, 0.975 and 0.99.
STANDARD_LEVELS: tuple[float, ...] = (
    0.01, 0.025, 0.05, 0.1, 0.15, 0.2, 0.25, 0.3, 0.35, 0.4, 0.45, 0.5,
    0.55, 0.6, 0.65, 0.7, 0.75, 0.8, 0.85, 0.9, 0.95, 0.975, 0.99,
)


def level_number(output_type_id: Column) -> Column:
    """Numeric level of an ``output_type_id`` text; NULL when empty or unparseable.

    ``'0.5'`` and ``'0.500'`` give the same double, so they group together.
    """
    return F.trim(output_type_id).try_cast("double")


def level_text(level: Column) -> Column:
    """Level written with three decimals, NULL stays NULL."""
    return F.when(level.isNotNull(), F.format_string("%.3f", level))


def is_standard_level(level: Column, tolerance: float = 1e-9) -> Column:
    """True when ``level`` is numerically one of the standard levels."""
    levels = F.array(*[F.lit(x) for x in STANDARD_LEVELS])
    return F.coalesce(F.exists(levels, lambda x: F.abs(x - level) <= tolerance), F.lit(False))
