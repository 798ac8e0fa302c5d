"""Entry point for ``python -m matchspark``."""

import sys

from matchspark.cli import main

sys.exit(main())
