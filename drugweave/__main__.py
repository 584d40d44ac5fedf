"""CLI entry point for `python -m drugweave` and `spark-submit`."""

import sys

from drugweave.cli import main

if __name__ == "__main__":
    sys.exit(main())
