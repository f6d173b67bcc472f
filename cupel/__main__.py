"""Entry point for ``python -m cupel`` and ``spark-submit``."""

from cupel.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
