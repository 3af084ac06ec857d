"""The entry point for ``python -m hitboard`` and ``spark-submit``."""

import sys

from hitboard.cli import main

if __name__ == "__main__":
    sys.exit(main())
