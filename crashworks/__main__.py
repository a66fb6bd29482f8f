"""Entry point for ``python -m crashworks``."""

import sys

from crashworks.cli import main

if __name__ == "__main__":
    sys.exit(main())
