"""CLI entry point for ``python -m millplan`` and ``spark-submit``."""

import sys

from millplan.cli import main

if __name__ == "__main__":
    sys.exit(main())
