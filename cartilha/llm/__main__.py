"""Entry point for ``python -m cartilha.llm``."""

import sys

from cartilha.llm.cli import main

sys.exit(main())
