"""Entry point for ``python -m smelthouse`` and for ``spark-submit``."""

import sys

from smelthouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
