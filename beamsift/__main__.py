"""CLI entry point for ``python -m beamsift`` and ``spark-submit``."""

from beamsift.cli import main

if __name__ == "__main__":
    main()
