"""Entry point for ``python -m fairtally.llm`` and ``spark-submit``."""

from fairtally.llm.cli import main

if __name__ == "__main__":
    main()
