"""CLI entry point for ``python -m metercast``."""

from metercast.cli import main

if __name__ == "__main__":
    main()
