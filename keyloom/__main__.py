"""CLI entry point for ``python -m keyloom`` and ``spark-submit``."""

import sys

from keyloom.cli import main

sys.exit(main())
