"""CLI entry point for ``python -m bugmart`` and ``spark-submit``."""

from bugmart.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
