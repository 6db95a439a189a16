"""Batch processing of user accounts: onboarding, KYC, profiles, closure and erasure."""
