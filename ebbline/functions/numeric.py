"""Shared arithmetic helpers, and comparisons that tolerate floating-point error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Indicator values within this absolute tolerance are treated as equal.
TOLERANCE = 1e-9


def is_below(value: Column, threshold: Column | float) -> Column:
    """Return whether `value` is below `threshold` by more than the tolerance."""
    return value < threshold - TOLERANCE


def is_above(value: Column, threshold: Column | float) -> Column:
    """Return whether `value` is above `threshold` by more than the tolerance."""
    return value > threshold + TOLERANCE


def snap_to_zero(value: Column) -> Column:
    """Replace values within the tolerance of zero with exactly zero."""
    return F.when(F.abs(value) <= TOLERANCE, 0.0).otherwise(value)


def to_wide_decimal(value: Column) -> Column:
    """Cast a 64-bit integer to decimal, so that sums are exact and cannot overflow."""
    return value.cast("decimal(20,0)")


def exact_sum(column_name: str) -> Column:
    """Aggregate: sum 64-bit integers regardless of order; null if the final total overflows."""
    return F.sum(to_wide_decimal(F.col(column_name))).try_cast("bigint")


def truncated_mean(total: Column, count: Column) -> Column:
    """Return the exact `total / count`, truncated towards zero, or null if the count is 0."""
    return F.when(count > 0, F.call_function("div", total, count))


def span_decay(span: float) -> float:
    """Return the per-row decay factor of an exponential moving average (EMA) with this span."""
    return (span - 1) / (span + 1)


def com_decay(center_of_mass: float) -> float:
    """Return the per-row decay factor of an EMA with this center of mass."""
    return center_of_mass / (center_of_mass + 1)


def simple_return(start_price: Column, end_price: Column) -> Column:
    """Return the relative change between two prices, or null unless both are positive."""
    return F.when(
        (start_price > 0) & (end_price > 0), F.try_divide(end_price, start_price) - 1
    )


def fraction_true(condition: Column) -> Column:
    """Aggregate: return the fraction of rows where `condition` is true, ignoring nulls."""
    return F.avg(condition.cast("double"))
