"""Sums, means and ratios using exact decimal arithmetic and half-up rounding.

Amounts are stored as doubles, but floating-point sums depend on the order of addition, and therefore on
partitioning. Averages of cent amounts often fall exactly on a rounding tie, where that error flips the last digit.
Summing decimals makes results deterministic across runs and cluster sizes.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_TERM, _SUM = "decimal(28,10)", "decimal(38,10)"
# Values of this magnitude or more overflow the decimal type. They have no fractional part and are summed as doubles.
_DECIMAL_OVERFLOW_THRESHOLD = 1e18
# Every integer below this limit is exactly representable as a double.
_MAX_EXACT_INTEGER = 2.0**53


def decimal_sum(amount: Column | str) -> Column:
    """Aggregate function: return the unrounded decimal sum of amounts with magnitude below 1e18."""
    return F.sum(_to_column(amount).try_cast(_TERM))


def overflow_sum(amount: Column | str) -> Column:
    """Aggregate function: return the sum of amounts too large for `decimal_sum`, or null if there are none."""
    return F.sum(
        F.when(F.abs(amount) >= _DECIMAL_OVERFLOW_THRESHOLD, _to_column(amount))
    )


def total(amount: Column | str, scale: int = 2) -> Column:
    """Aggregate function: return the sum as a double, or null if there are no non-null amounts."""
    in_range = F.round(decimal_sum(amount), scale).cast("double")
    overflow = overflow_sum(amount)
    return F.coalesce(in_range + overflow, in_range, overflow)


def total_sql(amount: str, over_clause: str = "") -> str:
    """Build the SQL expression for `total`, with an optional window clause."""
    in_range = f"double(round(sum(try_cast({amount} AS {_TERM})) {over_clause}, 2))"
    return f"zeroifnull({in_range}) + sum(if(abs({amount}) >= {_DECIMAL_OVERFLOW_THRESHOLD}, {amount}, 0 * {amount})) {over_clause}"


def mean(amount: Column | str, scale: int = 2) -> Column:
    """Aggregate function: return the mean of the non-null amounts as a double."""
    value_count = F.count(amount)
    return F.when(
        overflow_sum(amount).isNull(), ratio(decimal_sum(amount), value_count, scale)
    ).otherwise(F.try_divide(total(amount), value_count))


def true_ratio(flag: Column | str, scale: int) -> Column:
    """Aggregate function: return the fraction of non-null flags that are true, or null without any non-null flags."""
    return ratio(F.count_if(flag), F.count(flag), scale)


def ratio(numerator: Column | str, denominator: Column | str, scale: int) -> Column:
    """Return the quotient as a double rounded to `scale` decimal places, or null if the denominator is 0."""
    numerator = _to_column(numerator)
    denominator = _to_column(denominator)
    multiplier = 10**scale
    approx = F.try_divide(numerator.cast("double"), denominator.cast("double"))
    abs_numerator = F.abs(numerator).try_cast(_SUM)
    abs_denominator = F.abs(denominator).try_cast(_SUM)
    # Use integer division to avoid rounding twice: decimal division would first round to its own scale.
    scaled_quotient = F.call_function(
        "div", abs_numerator * (2 * multiplier) + abs_denominator, abs_denominator * 2
    )
    exact = F.when(
        F.abs(approx) < _MAX_EXACT_INTEGER / multiplier,
        F.signum(approx) * scaled_quotient / multiplier,
    )
    return F.coalesce(exact, F.round(approx, scale))


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
