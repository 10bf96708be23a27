"""CLI entry point for ``python -m watchmill`` and ``spark-submit``."""

import sys

from watchmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
