"""Loan lifecycle: application, review, origination, scheduling and repayment."""
