"""Entry point for ``spark-submit`` and ``python -m filmstrata``."""

from filmstrata.cli import main

if __name__ == "__main__":
    main()
