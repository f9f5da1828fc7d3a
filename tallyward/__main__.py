"""Entry point for ``python -m tallyward`` and ``spark-submit``."""

import sys

from tallyward.cli import main

sys.exit(main())
