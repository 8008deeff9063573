"""Entry point for ``python -m tillsight`` and for ``spark-submit``."""

import sys

from tillsight.cli import main

if __name__ == "__main__":
    sys.exit(main())
