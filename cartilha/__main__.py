"""Entry point for ``python -m cartilha``."""

import sys

from cartilha.cli import main

sys.exit(main())
