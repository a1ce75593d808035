"""CLI entry point for ``python -m payrisk`` and ``spark-submit``."""

import sys

from payrisk.cli import main

if __name__ == "__main__":
    sys.exit(main())
