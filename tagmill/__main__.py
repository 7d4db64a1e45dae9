"""CLI entry point for ``python -m tagmill`` and ``spark-submit``."""

from tagmill.cli import main

main()
