"""Credit risk, delinquency and fraud."""
