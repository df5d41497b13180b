"""Command-line entry point: ``python -m shelfhouse --help``."""

import sys

from shelfhouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
