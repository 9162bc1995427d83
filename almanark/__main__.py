"""CLI entry point for ``python -m almanark`` and ``spark-submit``."""

import sys

from almanark.cli import main

if __name__ == "__main__":
    sys.exit(main())
