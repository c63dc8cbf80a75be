"""CLI entry point for ``python -m castlake`` and ``spark-submit``."""

import sys

from castlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
