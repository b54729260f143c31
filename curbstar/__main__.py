"""CLI entry point for ``python -m curbstar`` and ``spark-submit``."""

import sys

from curbstar.cli import main

if __name__ == "__main__":
    sys.exit(main())
