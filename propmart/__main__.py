"""CLI entry point for ``python -m propmart`` and ``spark-submit``."""

from propmart.cli import main

if __name__ == "__main__":
    main()
