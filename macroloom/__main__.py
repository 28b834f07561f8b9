"""CLI entry point. Run `python -m macroloom` or pass this file to `spark-submit`."""

import sys

from macroloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
