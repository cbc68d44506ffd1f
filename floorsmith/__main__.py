"""CLI entry point for ``python -m floorsmith`` and ``spark-submit``."""

import sys

from floorsmith.cli import main

if __name__ == "__main__":
    sys.exit(main())
