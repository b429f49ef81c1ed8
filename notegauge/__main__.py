"""CLI entry point for ``python -m notegauge`` and ``spark-submit``."""

from notegauge.cli import main

if __name__ == "__main__":
    main()
