"""Entry point for `python -m duewatch` and for `spark-submit`."""

import sys

from duewatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
