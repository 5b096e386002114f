"""Numeric expressions that tolerate invalid values and apply decimal rounding to monetary amounts."""

import sys
from collections.abc import Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_if, lit, nanvl, rint, try_divide, when

from cityloom.functions.columns import ColumnOrName, column, first_matching_label

INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# A double within this relative tolerance of a decimal with at most `_DECIMALS` places is treated as that decimal.
_ROUNDING_TOLERANCE = 2 * sys.float_info.epsilon
_DECIMALS = 8
_SCALE_FACTOR = 10.0**_DECIMALS


def is_finite(value: ColumnOrName) -> Column:
    """Return true for finite values. Uses a range check to allow Parquet predicate pushdown."""
    return column(value).between(-sys.float_info.max, sys.float_info.max)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), column(value))


def without_nan(value: ColumnOrName) -> Column:
    """Replace NaN with null, preserving infinite values."""
    return nanvl(column(value), lit(None))


def parse_number(text: ColumnOrName) -> Column:
    """Parse a decimal string as a double, returning null if it is invalid or non-finite."""
    return finite_or_null(
        when(column(text).rlike(DECIMAL_PATTERN), column(text).try_cast("double"))
    )


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient, or null if either operand is non-finite or the denominator is 0."""
    return try_divide(finite_or_null(numerator), finite_or_null(denominator))


def round_half_even(value: Column, digits: int) -> Column:
    """Round half to even, first removing floating-point error that would mask a decimal tie.

    Uses only floating-point arithmetic, so it is cheap enough to run on every row of a fact table.
    """
    rounded = (
        rint(rint(value * _SCALE_FACTOR) / 10.0 ** (_DECIMALS - digits)) / 10.0**digits
    )
    return when(F.abs(value) < 2.0**52, rounded).otherwise(value)


def band(
    value: ColumnOrName, upper_bounds: Sequence[float], labels: Sequence[str]
) -> Column:
    """Bin a value by inclusive upper bounds and return the first matching label, or null for values <= 0."""
    bins = zip(labels, [*upper_bounds, float("inf")], strict=True)
    return when(
        column(value) > 0,
        first_matching_label({label: column(value) <= bound for label, bound in bins}),
    )


class DecimalTotal(NamedTuple):
    """A fixed-point sum stored as an integer part, a fractional part in units of 1e-8, and a value count.

    For values with up to eight decimal places, both parts are integers stored as doubles, so summation is exact,
    order-independent and as fast as double arithmetic. Other values, and totals beyond 2^53, retain the precision
    of a regular sum instead of truncating or overflowing. Partial aggregates merge by adding their parts.
    """

    whole: Column
    fraction: Column
    values: Column

    @classmethod
    def of(cls, value: ColumnOrName) -> "DecimalTotal":
        """Build the aggregate expressions over the finite values of a column."""
        number, is_valid = column(value), is_finite(value)
        whole = rint(number)
        units = (number - whole) * _SCALE_FACTOR
        is_decimal = F.abs(units - rint(units)) <= F.abs(
            number * (_SCALE_FACTOR * _ROUNDING_TOLERANCE)
        )
        fraction = when(is_decimal, rint(units)).otherwise(units)
        return cls(
            F.sum(when(is_valid, whole)),
            F.sum(when(is_valid, fraction)),
            count_if(is_valid),
        )

    def divided_by(self, divisor: Column) -> Column:
        """Divide the total by ``divisor`` and return the double nearest to the exact quotient."""
        units = when(self.fraction % 1 == 0, self.fraction).cast("decimal(26,0)")
        total = self.whole.try_cast("decimal(20,0)") + units * lit(
            Decimal(1).scaleb(-_DECIMALS)
        )
        exact_quotient = try_divide(total.cast("decimal(38,17)"), divisor).cast(
            "double"
        )
        return coalesce(
            exact_quotient,
            try_divide(self.whole + self.fraction / _SCALE_FACTOR, divisor),
        )

    def mean(self) -> Column:
        """Return the double nearest to the exact mean."""
        return self.divided_by(self.values)


def exact_sum(value: ColumnOrName) -> Column:
    """Aggregate function: return the decimal sum of the finite values, or null if there are none."""
    return DecimalTotal.of(value).divided_by(lit(1))


def exact_mean(value: ColumnOrName) -> Column:
    """Aggregate function: return the decimal mean of the finite values, or null if there are none.

    The low-order bits of ``avg`` depend on row order, which affects how a mean ending in exactly 5 is
    rounded. This function preserves the exact tie for ``round`` and ``bround``.
    """
    return DecimalTotal.of(value).mean()


def has_variation(value: ColumnOrName) -> Column:
    """Aggregate function: return true if the values differ. Safer than comparing a computed variance to 0."""
    return F.min(column(value)) < F.max(column(value))
