"""Command-line entry point for the corpus reports."""

from tallyframe.cli import main
from tallyframe.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
