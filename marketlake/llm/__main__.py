"""Run a corpus query over a folder of tables."""

import argparse
import sys
from collections.abc import Sequence

from marketlake.cli import add_commands, run_command
from marketlake.llm import queries
from marketlake.named_queries import get_public_functions


def main(argv: Sequence[str] | None = None) -> int:
    """Run one query and return the exit status."""
    parser = argparse.ArgumentParser(prog="marketlake.llm", description=__doc__)
    add_commands(parser, get_public_functions(queries))
    return run_command(parser, argv)


if __name__ == "__main__":
    sys.exit(main())
