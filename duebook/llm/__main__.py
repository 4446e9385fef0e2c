"""Command-line entry point for :mod:`duebook.llm.cli`."""

from duebook.llm.cli import main

if __name__ == "__main__":
    main()
