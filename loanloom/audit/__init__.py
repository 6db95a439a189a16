"""Audit trail: derive entries from data changes and query audit history."""
