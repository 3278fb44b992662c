"""Entry point for ``python -m sectorstats`` and ``spark-submit``."""

from sectorstats.cli import main

if __name__ == "__main__":
    main()
