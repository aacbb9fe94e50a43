"""CLI entry point for ``python -m crustline`` and ``spark-submit``."""

from crustline.cli import main

if __name__ == "__main__":
    main()
