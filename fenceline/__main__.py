"""CLI entry point. Run `python -m fenceline`, or pass this file to spark-submit."""

from fenceline.cli import main

if __name__ == "__main__":
    main()
