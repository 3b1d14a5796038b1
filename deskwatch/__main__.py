"""CLI entry point for ``python -m deskwatch`` and ``spark-submit``."""

import sys

from deskwatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
