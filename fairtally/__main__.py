"""Entry point for ``python -m fairtally`` and ``spark-submit``."""

from fairtally.cli import main

if __name__ == "__main__":
    main()
