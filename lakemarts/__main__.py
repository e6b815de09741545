"""Entry point for ``python -m lakemarts`` and for ``spark-submit``."""

import sys

from lakemarts.cli import main

sys.exit(main())
