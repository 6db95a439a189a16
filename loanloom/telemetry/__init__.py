"""Telemetry from the operations feed: ETL steps, log lines and cache calls."""
