"""CLI entry point. Run ``python -m eventlake`` or pass this file to ``spark-submit``."""

import sys

from eventlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
