"""CLI entry point for ``python -m lossrun`` and ``spark-submit``."""

from lossrun.cli import main

if __name__ == "__main__":
    main()
