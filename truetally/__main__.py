"""CLI entry point for `python -m truetally`."""

import sys

from truetally.cli import main

sys.exit(main())
