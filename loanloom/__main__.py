"""CLI entry point for `python -m loanloom` and spark-submit."""

from loanloom.cli import main

main()
