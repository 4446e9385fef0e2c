"""Run with ``python -m duebook``, or pass this file to ``spark-submit``."""

from duebook.cli import main

if __name__ == "__main__":
    main()
