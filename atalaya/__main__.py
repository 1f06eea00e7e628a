"""Entry point for ``python -m atalaya`` and for spark-submit."""

import sys

from atalaya.cli import main

if __name__ == "__main__":
    sys.exit(main())
