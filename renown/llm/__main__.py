"""Entry point for running the corpus jobs with ``python -m renown.llm`` or spark-submit."""

from renown.llm.cli import main

if __name__ == "__main__":
    main()
