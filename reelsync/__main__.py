"""Entry point for ``python -m reelsync`` and ``spark-submit``."""

from reelsync.cli import main

if __name__ == "__main__":
    main()
