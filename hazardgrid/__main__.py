"""Entry point for ``python -m hazardgrid`` and for ``spark-submit``."""

import sys

from hazardgrid.cli import main

if __name__ == "__main__":
    sys.exit(main())
