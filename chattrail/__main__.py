"""Entry point for ``python -m chattrail`` and for spark-submit."""

from chattrail.cli import main

if __name__ == "__main__":
    main()
