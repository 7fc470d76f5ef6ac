"""Entry point for ``python -m cohortlab`` and for ``spark-submit``."""

from cohortlab.cli import main

if __name__ == "__main__":
    main()
