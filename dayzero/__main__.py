"""Entry point for `python -m dayzero` and `spark-submit`."""

import sys

from dayzero.cli import main

if __name__ == "__main__":
    sys.exit(main())
