"""CLI entry point. Run with ``python -m terrace``, or pass this file to ``spark-submit``."""

from terrace.cli import main

if __name__ == "__main__":
    main()
