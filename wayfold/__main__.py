"""CLI entry point for ``python -m wayfold``."""

from wayfold.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
