"""CLI entry point for both `python -m ledgerwood` and spark-submit."""

import sys

from ledgerwood.cli import main

if __name__ == "__main__":
    sys.exit(main())
