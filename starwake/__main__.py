"""Entry point for ``python -m starwake`` and ``spark-submit``."""

from starwake.cli import main

if __name__ == "__main__":
    main()
