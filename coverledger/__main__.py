"""CLI entry point for ``python -m coverledger`` and ``spark-submit``."""

import sys

from coverledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
