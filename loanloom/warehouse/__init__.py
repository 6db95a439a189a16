"""The star schema: staging, dimensions, facts and daily snapshots."""
