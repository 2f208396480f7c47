"""Entry point for ``python -m plumecast`` and for ``spark-submit``."""

import sys

from plumecast.cli import main

if __name__ == "__main__":
    sys.exit(main())
