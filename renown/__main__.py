"""Entry point for ``python -m renown`` and spark-submit."""

from renown.cli import main

if __name__ == "__main__":
    main()
