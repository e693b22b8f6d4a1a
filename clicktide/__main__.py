"""Entry point for ``python -m clicktide`` and ``spark-submit``."""

from clicktide.cli import main

if __name__ == "__main__":
    main()
