"""Entry point for `python -m duewatch.llm` and for `spark-submit`."""

import sys

from duewatch.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
