"""Deterministic sums, means and rounding that do not depend on partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, try_divide

EXACT_SUM_TYPE = "decimal(38,12)"


def _as_decimal(column: str) -> str:
    return f"try_cast({column} AS decimal(28,12))"


def exact_sum(column: str) -> Column:
    """Sum a double column as decimals, so the result doesn't depend on the order of addition.

    NaN, infinities and magnitudes of 1e16 or more are not valid scores and are ignored like nulls.
    """
    return expr(f"sum({_as_decimal(column)})")


def exact_count(column: str) -> Column:
    """Count the values included in :func:`exact_sum`."""
    return expr(f"count({_as_decimal(column)})")


def safe_mean(total: Column | str, count: Column | str) -> Column:
    """Return ``total / count`` as a double, or null if ``count`` is 0."""
    total = col(total) if isinstance(total, str) else total
    return try_divide(total.cast("double"), count)


def exact_mean(column: str) -> Column:
    """Average the values included in :func:`exact_sum`, with enough precision for later rounding."""
    return safe_mean(exact_sum(column), exact_count(column))


def round_score(score: Column | str, digits: int = 3) -> Column:
    """Round a score of magnitude about 1, with ties rounded away from zero.

    Floating-point arithmetic can turn 0.4125 into 0.41249999999999998; the inner round removes that error.
    """
    return F.round(F.round(score, 13), digits)


def percent(count: Column | str, total: Column | str, digits: int = 2) -> Column:
    """Return ``100 * count / max(total, 1)``, rounded. Dividing only once preserves exact rounding ties."""
    count = col(count) if isinstance(count, str) else count
    return F.round(count * 100 / greatest(total, lit(1)), digits)
