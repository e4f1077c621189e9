"""Entry point for ``python -m samefirm`` and spark-submit."""

from samefirm.cli import main

if __name__ == "__main__":
    main()
