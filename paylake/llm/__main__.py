"""Run a corpus operator with its production settings on a data folder."""

import argparse
from collections.abc import Sequence

from paylake.cli import add_query_commands
from paylake.llm.queries import NAMED_QUERIES


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected command."""
    parser = argparse.ArgumentParser(prog="python -m paylake.llm", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    add_query_commands(parser, NAMED_QUERIES)
    args = parser.parse_args(argv)
    args.command(args)


if __name__ == "__main__":
    main()
