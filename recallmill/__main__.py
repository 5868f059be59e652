"""Entry point for ``python -m recallmill`` and for ``spark-submit``."""

from recallmill.cli import main

if __name__ == "__main__":
    main()
