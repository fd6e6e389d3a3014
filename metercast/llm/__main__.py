"""CLI entry point for the corpus reports: ``python -m metercast.llm COMMAND``."""

from metercast.cli import main
from metercast.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
