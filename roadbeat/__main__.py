"""Entry point for ``python -m roadbeat`` and for spark-submit."""

from roadbeat.cli import main

if __name__ == "__main__":
    main()
