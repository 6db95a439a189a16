"""Marketplace domain constants and default job dates."""

from datetime import date

# Defaults for job arguments. Jobs never use the system clock to decide what is due or recent.
BUSINESS_DATE = date(2026, 2, 15)
HISTORY_START = date(2024, 1, 1)
CALENDAR_END = date(2026, 12, 31)

BASE_CURRENCY = "USD"
ROLES = ("borrower", "lender", "admin")
RISK_GRADES = ("A", "B", "C", "D", "E")
OPEN_APPLICATION_STATUSES = ("pending", "submitted", "under_review")

# Loan lifecycle statuses in display order: (code, name, category, is_terminal).
LOAN_STATUSES = (
    ("pending", "Pending Review", "application", False),
    ("approved", "Approved", "application", False),
    ("rejected", "Rejected", "application", True),
    ("withdrawn", "Withdrawn", "application", True),
    ("active", "Active", "loan", False),
    ("paid_off", "Paid Off", "loan", True),
    ("defaulted", "Defaulted", "loan", True),
    ("cancelled", "Cancelled", "loan", True),
)
LOAN_STATUS_CODES = tuple(code for code, *_ in LOAN_STATUSES)
