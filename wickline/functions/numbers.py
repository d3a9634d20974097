"""Safe arithmetic and aggregates that return null instead of producing NaN or infinity or raising an error."""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, max_by, min_by, try_divide, when


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite. Returns false for NaN (Spark orders it above infinity) and null for null."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), col(value) if isinstance(value, str) else value)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning null on a null operand, division by zero or overflow."""
    return finite_or_null(try_divide(numerator, denominator))


def relative_change(new: Column | str, old: Column | str) -> Column:
    """Return the relative change from `old` to `new`, or null where `safe_divide` returns null."""
    return safe_divide(new, old) - 1


def to_indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def fraction_where(condition: Column) -> Column:
    """Aggregate: return the fraction of rows that meet the condition, ignoring rows where it is null."""
    return avg(condition.cast("double"))


def null_if_constant(value: str, dispersion_fn: Callable[[str], Column]) -> Column:
    """Aggregate: compute a variance or standard deviation, returning null if all values are equal.

    Merging partial aggregates introduces floating-point error, so constant input does not reliably give exactly 0.
    """
    return when(F.min(value) < F.max(value), dispersion_fn(value))


def first_present(value: str, order: str) -> Column:
    """Aggregate: return the first non-null value when sorted by `order`."""
    return min_by(value, when(col(value).isNotNull(), col(order)))


def last_present(value: str, order: str) -> Column:
    """Aggregate: return the last non-null value when sorted by `order`."""
    return max_by(value, when(col(value).isNotNull(), col(order)))
