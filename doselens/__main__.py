"""Entry point for ``python -m doselens`` and spark-submit."""

from doselens.cli import main

if __name__ == "__main__":
    main()
