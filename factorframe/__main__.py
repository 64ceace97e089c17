"""Entry point for ``python -m factorframe`` and ``spark-submit``."""

from factorframe.cli import main

if __name__ == "__main__":
    main()
