"""CLI entry point. Run `python -m thermotide` or pass this file to spark-submit."""

from thermotide.cli import main

if __name__ == "__main__":
    main()
