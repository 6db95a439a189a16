"""Wallet and ledger processing: posting, transfers, consistency checks and statements."""
