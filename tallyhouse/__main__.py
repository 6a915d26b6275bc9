"""Entry point for ``python -m tallyhouse`` and ``spark-submit``."""

import sys

from tallyhouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
