"""CLI entry point for `python -m hooplake` and spark-submit."""

from hooplake.cli import main

if __name__ == "__main__":
    main()
