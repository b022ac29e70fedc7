"""CLI entry point for ``python -m citytraits`` and ``spark-submit``."""

from citytraits.cli import main

if __name__ == "__main__":
    main()
