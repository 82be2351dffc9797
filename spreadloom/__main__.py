"""Entry point for ``python -m spreadloom`` and ``spark-submit``."""

import sys

from spreadloom.cli import main

sys.exit(main())
