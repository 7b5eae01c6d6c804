"""Entry point for `python -m panelspark` and for spark-submit."""

import sys

from panelspark.cli import main

if __name__ == "__main__":
    sys.exit(main())
