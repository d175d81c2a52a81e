"""CLI entry point for ``python -m tapewise`` and ``spark-submit``."""

from tapewise.cli import main

if __name__ == "__main__":
    main()
