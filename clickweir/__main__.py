"""CLI entry point: run `python -m clickweir`, or pass this file to `spark-submit`."""

import sys

from clickweir.cli import main

if __name__ == "__main__":
    sys.exit(main())
