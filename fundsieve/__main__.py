"""CLI entry point for `python -m fundsieve` and `spark-submit`."""

from fundsieve.cli import main

if __name__ == "__main__":
    main()
