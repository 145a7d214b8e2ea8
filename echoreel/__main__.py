"""CLI entry point for ``python -m echoreel`` and ``spark-submit``."""

from echoreel.cli import main

if __name__ == "__main__":
    main()
