"""CLI entry point for ``python -m registry_lake`` and spark-submit."""

import sys

from registry_lake.cli import main

if __name__ == "__main__":
    sys.exit(main())
