"""Entry point for ``python -m tonegauge`` and ``spark-submit``."""

import sys

from tonegauge.cli import main

sys.exit(main())
