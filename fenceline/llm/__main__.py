"""CLI entry point. Run `python -m fenceline.llm`, or pass this file to spark-submit."""

from fenceline.llm.cli import main

if __name__ == "__main__":
    main()
