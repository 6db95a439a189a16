"""Normalisation and validation of user-entered text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from loanloom.functions import ColumnOrName, as_column

# Validation patterns for contact details: a LIKE pattern for stored email addresses, a stricter
# email regex for sign-up forms, and a phone number regex.
STORABLE_EMAIL = "%_@__%.__%"
FORM_EMAIL = r"\A[^\s@]+@[^\s@]+\.[^\s@]+\z"
PHONE = r"\A\+?[\d\s\-()]+\z"


def normalize_text(text: ColumnOrName) -> Column:
    """Trim and lowercase text for uniqueness comparisons."""
    return F.lower(F.trim(text))


def is_storable_email(email: ColumnOrName) -> Column:
    """Check whether the email is valid for account creation. Return null for null input."""
    return as_column(email).like(STORABLE_EMAIL)


def is_form_email(email: ColumnOrName) -> Column:
    """Check for a single @, a dotted domain and no whitespace. Return null for null input."""
    return as_column(email).rlike(FORM_EMAIL)


def is_phone(phone: ColumnOrName) -> Column:
    """Check that the value contains only phone number characters. Return null for null input."""
    return as_column(phone).rlike(PHONE)


def abbreviate(text: ColumnOrName, max_length: int) -> Column:
    """Truncate text to `max_length` characters for display, appending an ellipsis if truncated."""
    full_text = F.coalesce(text, F.lit(""))
    truncated = F.concat(F.substring(full_text, 1, max_length), F.lit("..."))
    return F.when(F.length(full_text) > max_length, truncated).otherwise(full_text)


def parse_strict(
    text: ColumnOrName, data_type: DataType, default: int | None = None
) -> Column:
    """Parse text as `data_type`, falling back to `default`. Never round or repair numbers."""
    value = as_column(text)
    if isinstance(data_type, NumericType):
        scale = getattr(data_type, "scale", 0)
        value = F.when(
            value.rlike(rf"\A[+-]?(?=\.?\d)\d*(\.\d{{0,{scale}}}0*)?\z"), value
        )
        value = value.try_cast(f"decimal(38,{scale})")
    return F.coalesce(value.try_cast(data_type), F.lit(default).cast(data_type))
