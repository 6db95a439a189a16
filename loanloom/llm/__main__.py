"""Run one corpus job on a directory of tables."""

import argparse
from collections.abc import Sequence

from loanloom import cli
from loanloom.llm.jobs import JOBS


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="python -m loanloom.llm", description=__doc__)
    cli.add_job_commands(parser, JOBS)
    cli.execute(parser, argv)


if __name__ == "__main__":
    main()
