"""Column expressions for ratios, conditional sums and bucketing."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    floor,
    lit,
    regexp_replace,
    when,
)

# 2^14 buckets per sketch keep the standard error of an approximate distinct count below 1%.
SKETCH_BITS = 14


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Divide non-negative counts using integer division to avoid floating-point error."""
    return call_function("div", dividend, divisor)


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio rounded half up to two decimal places, or 0 if `denominator` is 0.

    Rounding uses integer arithmetic: as a double, 29/200 is just below 0.145 and would
    round down.
    """
    hundredths = integer_divide(numerator * 200 + denominator, denominator * 2)
    return when(denominator > 0, hundredths / 100).otherwise(0.0)


def format_rate(rate: Column) -> Column:
    """Format a rounded rate in fixed-point notation, omitting the second decimal if it is zero."""
    return regexp_replace(rate.cast("decimal(22,2)").cast("string"), "0$", "")


def sum_if(condition: Column, amount: Column | str) -> Column:
    """Sum `amount` over the rows matching `condition`, returning 0 if none match."""
    value = col(amount) if isinstance(amount, str) else amount
    return coalesce(F.sum(when(condition, value)), lit(0))


def age_band(age: Column) -> Column:
    """Round `age` down to a multiple of ten."""
    return floor(age / 10) * 10


def bucket_label(value: Column, buckets: Sequence[tuple[str, int]]) -> Column:
    """Return the label of the bucket containing `value`, or null if it is below the first bucket.

    `buckets` holds `(label, inclusive lower bound)` pairs in ascending order.
    """
    return coalesce(
        *[when(value >= lower_bound, label) for label, lower_bound in reversed(buckets)]
    )
