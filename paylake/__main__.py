"""Entry point for ``python -m paylake`` and ``spark-submit``."""

from paylake.cli import main

main()
