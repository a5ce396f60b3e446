"""Entry point for ``python -m lakemetrics`` and spark-submit."""

import sys

from lakemetrics.cli import main

if __name__ == "__main__":
    sys.exit(main())
