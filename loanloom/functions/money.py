"""Monetary and ratio expressions. Amounts use decimals, and ties always round away from zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanloom.functions import ColumnOrName, as_column

MONEY = "decimal(15,2)"
TOTAL = "decimal(25,2)"

_HUNDREDTH = Decimal("0.01")


def zero_if_null(value: ColumnOrName) -> Column:
    """Return `value`, replacing nulls with 0."""
    return F.coalesce(value, F.lit(0))


def money_sum(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum `amount`, optionally filtered by `where`. Return 0 if there are no values."""
    return zero_if_null(
        F.sum(amount if where is None else F.when(where, as_column(amount)))
    ).cast(TOTAL)


def percent_sum(amount: ColumnOrName, percent: ColumnOrName) -> Column:
    """Sum the given percentage of `amount`, rounding only the total to cents."""
    return zero_if_null(
        F.sum(as_column(amount) * as_column(percent)) * _HUNDREDTH
    ).cast(TOTAL)


def ratio(
    dividend: ColumnOrName, divisor: ColumnOrName, precision: int, scale: int
) -> Column:
    """Divide counts or amounts, returning decimal(`precision`, `scale`) or null for a zero divisor.

    Spark rounds high-precision decimal division to six places, so rounding again can put the last
    digit off by one. Truncating at `scale + 1` places avoids double rounding for scales up to five.
    """
    scale_factor = 10 ** (scale + 1)
    numerator = as_column(dividend).cast("decimal(28,2)") * scale_factor
    denominator = as_column(divisor).cast("decimal(28,2)")
    truncated = F.try_divide(numerator - F.try_mod(numerator, denominator), denominator)
    return (truncated / scale_factor).cast(f"decimal({precision},{scale})")


def ratio_or_zero(
    dividend: ColumnOrName, divisor: ColumnOrName, precision: int, scale: int
) -> Column:
    """Compute `ratio`, returning 0 for a zero divisor or null input."""
    return zero_if_null(ratio(dividend, divisor, precision, scale)).cast(
        f"decimal({precision},{scale})"
    )


def rounded_mean(value: ColumnOrName, precision: int, scale: int) -> Column:
    """Return the mean of the non-null values, rounded once, or 0 if there are none."""
    return ratio_or_zero(F.sum(value), F.count(value), precision, scale)


def share(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `part / total` as an unrounded double, or 0 for a zero total or null input."""
    return zero_if_null(
        F.try_divide(as_column(part).cast("double"), as_column(total).cast("double"))
    )


def to_hundredths(value: ColumnOrName) -> Column:
    """Convert a two-place decimal to an integer: cents for amounts, basis points for rates."""
    return (as_column(value) * 100).cast("bigint")


def from_cents(cents: ColumnOrName) -> Column:
    """Convert integer cents to a decimal amount."""
    return (as_column(cents) * _HUNDREDTH).cast(TOTAL)


def to_usd(amount: ColumnOrName, units_per_usd: ColumnOrName) -> Column:
    """Convert `amount` to USD at an exchange rate quoted in currency units per dollar."""
    return F.try_divide(amount, units_per_usd).cast(TOTAL)


def simple_interest(
    principal: ColumnOrName, rate: ColumnOrName, months: ColumnOrName
) -> Column:
    """Compute simple interest over the full term, where `rate` is an annual percentage."""
    return (as_column(principal) * as_column(rate) * as_column(months) / 1200).cast(
        TOTAL
    )


def level_payment(
    principal: ColumnOrName, rate: ColumnOrName, months: ColumnOrName
) -> Column:
    """Compute the unrounded monthly payment that amortises `principal` at `rate` percent a year."""
    amount = as_column(principal).cast("double")
    term = as_column(months)
    monthly_rate = as_column(rate).cast("double") / 1200
    discount = -F.expm1(-F.log1p(monthly_rate) * term)
    return F.when(monthly_rate == 0, amount / term).otherwise(
        amount * monthly_rate / discount
    )
