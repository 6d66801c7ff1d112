"""Run one corpus operator on Parquet tables: ``python -m modelkeel.llm --help``."""

import sys

from modelkeel.llm.commands import main

sys.exit(main())
