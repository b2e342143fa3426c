"""Entry point for ``python -m accountlens`` and for ``spark-submit``."""

import sys

from accountlens.cli import main

if __name__ == "__main__":
    sys.exit(main())
