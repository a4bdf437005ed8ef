"""CLI entry point for ``python -m flamewatch`` and ``spark-submit``."""

from flamewatch.cli import main

if __name__ == "__main__":
    main()
