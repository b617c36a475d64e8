"""CLI entry point for ``python -m thermotel`` and ``spark-submit``."""

from thermotel.cli import main

if __name__ == "__main__":
    main()
