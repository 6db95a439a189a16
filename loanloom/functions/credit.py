"""Column expressions for credit score bands, loan term categories and loan reporting dates."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanloom.domain import RISK_GRADES
from loanloom.functions import ColumnOrName, as_column
from loanloom.functions.dates import parse_date

# Minimum score (except for the lowest band), name and annual interest rate (%) of each band.
SCORE_FLOORS = (750, 650, 550)
BAND_NAMES = ("Excellent", "Good", "Fair", "Poor")
BAND_RATES = (5, 8, 12, 15)


def map_score_band(score: ColumnOrName, band_values: Sequence) -> Column:
    """Map a score to one of four `band_values`, ordered best first; null maps to the last."""
    column = as_column(score)
    result = F.lit(band_values[-1])
    for min_score, value in reversed(
        list(zip(SCORE_FLOORS, band_values[:-1], strict=True))
    ):
        result = F.when(column >= min_score, value).otherwise(result)
    return result


def credit_rating(score: ColumnOrName) -> Column:
    """Return the score band shown on profiles; a null score maps to Poor."""
    return map_score_band(score, BAND_NAMES)


def credit_tier(score: ColumnOrName) -> Column:
    """Return the score band stored in the warehouse; a null score maps to NO_SCORE."""
    return F.when(F.isnull(score), "NO_SCORE").otherwise(credit_rating(score))


def quoted_rate(score: ColumnOrName) -> Column:
    """Return the annual interest rate offered for a credit score."""
    return map_score_band(score, BAND_RATES).cast("decimal(5,2)")


def grade_rank(grade: ColumnOrName) -> Column:
    """Rank a risk grade from 1 (best) to 5 (worst); return null for unknown grades."""
    position = F.array_position(F.lit(list(RISK_GRADES)), as_column(grade))
    return F.nullif(position, F.lit(0)).cast("int")


def term_category(months: ColumnOrName) -> Column:
    """Classify a loan term as short (<= 6 months), medium (<= 24), long, or unknown if null."""
    term = as_column(months)
    return (
        F.when(term <= 6, "short")
        .when(term <= 24, "medium")
        .when(term > 24, "long")
        .otherwise("unknown")
    )


def loan_date() -> Column:
    """Return the loan's creation date, falling back to its disbursement date."""
    return parse_date(F.coalesce("created_at", "disbursed_at"))
