"""CLI entry point for both ``python -m quayflow`` and ``spark-submit``."""

from quayflow.cli import main

if __name__ == "__main__":
    main()
