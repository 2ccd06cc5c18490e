"""Entry point for ``python -m feedmill`` and for ``spark-submit``."""

import sys

from feedmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
