"""Entry point for ``python -m modelkeel`` and spark-submit."""

import sys

from modelkeel.cli import main

sys.exit(main())
