"""CLI entry point. Run with ``python -m crosstide`` or pass this file to ``spark-submit``."""

from crosstide.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
