"""Entry point for ``python -m riskfuse`` and ``spark-submit``."""

import sys

from riskfuse.cli import main

if __name__ == "__main__":
    sys.exit(main())
