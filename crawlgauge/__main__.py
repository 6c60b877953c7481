"""Entry point for ``python -m crawlgauge`` and for ``spark-submit``."""

from crawlgauge.cli import main

if __name__ == "__main__":
    main()
